"""Byte-level BPE encoding and decoding.

To encode, each task concatenates the distinct pre-tokens of its documents and builds an inverted index from every
mergeable pair to its positions. Merges are then applied in ascending rank order. Each merge is vectorized over all
of its positions, and the pairs it creates are added to the index. There is no shuffle, and partitions of any size
are processed in bounded batches.
"""

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from zonesift.llm.arrays import (
    as_lists,
    flatten_bytes,
    item_lengths,
    offsets_of,
    split_batches,
)
from zonesift.llm.pre_tokens import PreTokenizer, pre_tokenizer
from zonesift.llm.text import text_or_empty
from zonesift.llm.vocabulary import Vocabulary

# Batch sizes: pre-tokens (including duplicates) per pair index, and list elements per output batch.
_LOAD = 2_000_000
_HANDED_ON_AT_ONCE = 200_000


def _drop_overlapping_pairs(positions: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs in each run of a repeated symbol, keeping every other pair from the left."""
    positions = np.sort(positions)
    indices = np.arange(len(positions))
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = following[positions[:-1]] != positions[1:]
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


class _PairIndex:
    """Pre-token symbols stored as doubly linked lists, with pair positions indexed by merge rank.

    A trailing sentinel is the neighbour of every pre-token's first and last symbol and never merges.
    """

    def __init__(self, pre_tokens: pa.Array, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.nothing = len(vocabulary.tokens)
        data, self.offsets = flatten_bytes(pre_tokens)
        sentinel = self.offsets[-1]
        self.symbols = np.append(vocabulary.byte_ids[data], np.int32(self.nothing))
        for text, special_id in vocabulary.special_ids.items():
            for index in np.flatnonzero(pc.equal(pre_tokens, text)):
                self.symbols[self.offsets[index] : self.offsets[index + 1]] = (
                    self.nothing
                )
                self.symbols[self.offsets[index]] = special_id

        all_positions = np.arange(sentinel + 1, dtype=np.int32)
        self.following = all_positions + 1
        self.preceding = all_positions - 1
        self.following[self.offsets - 1] = self.preceding[self.offsets] = sentinel
        self.positions: dict[int, np.ndarray] = {}
        self.active_ranks: list[int] = []
        self._add_pairs_at(all_positions)

    def _add_pairs_at(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions``.

        A pair only appears when the newer of its two tokens is created, so each rank's entry is written once.
        """
        ranks = self.vocabulary.ranks(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        # A narrow dtype enables radix sort, and a stable sort keeps positions in order for memory locality.
        order = ranks.astype(np.min_scalar_type(len(self.vocabulary.merges))).argsort(
            kind="stable"
        )
        ranks, positions = ranks[order], positions[order]
        boundaries = ((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()
        for start, end in pairwise([0, *boundaries, len(ranks)]):
            if (rank := int(ranks[start])) >= 0:
                self.positions[rank] = positions[start:end]
                heappush(self.active_ranks, rank)

    def _apply(self, rank: int) -> None:
        symbols = self.symbols
        following = self.following
        preceding = self.preceding
        left, right, merged = self.vocabulary.merges[rank].tolist()
        candidates = self.positions.pop(rank)
        matches = candidates[
            (symbols[candidates] == left) & (symbols[following[candidates]] == right)
        ]
        if not len(matches):
            return
        if left == right:
            matches = _drop_overlapping_pairs(matches, following)
        right_positions = following[matches]
        symbols[matches], symbols[right_positions] = merged, self.nothing
        following[matches] = next_positions = following[right_positions]
        preceding[next_positions] = matches
        prev_positions = preceding[matches]
        self._add_pairs_at(
            np.concatenate([matches, prev_positions[symbols[prev_positions] != merged]])
        )

    def merge_all(self) -> pa.ListArray:
        """Apply all matching merges in ascending rank order and return the token ids of each pre-token."""
        while self.active_ranks:
            self._apply(heappop(self.active_ranks))
        remaining = np.flatnonzero(self.symbols != self.nothing)
        return as_lists(remaining.searchsorted(self.offsets), self.symbols[remaining])


def pieces_of(pre_tokens: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each pre-token. Pre-tokens must be non-empty."""
    return _PairIndex(pre_tokens, vocabulary).merge_all()


def _encode_batches(
    batches: Iterator[pa.Array], splitter: PreTokenizer, vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    for batch in splitter.loads(batches, _LOAD):
        distinct = batch.values.dictionary_encode()
        pieces = pieces_of(distinct.dictionary, vocabulary)
        for texts in split_batches(
            [pa.ListArray.from_arrays(batch.offsets, distinct.indices)],
            _HANDED_ON_AT_ONCE,
        ):
            expanded = pieces.take(texts.flatten())
            yield pa.ListArray.from_arrays(
                expanded.offsets.take(offsets_of(item_lengths(texts))), expanded.values
            )


def _decode_sequences(sequences: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = sequences.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    pieces = as_lists(
        offsets_of(item_lengths(sequences)),
        vocabulary.tokens.take(valid_ids).fill_null(b""),
    )
    return pa.array(
        [
            data.decode(errors="replace")
            for data in pc.binary_join(pieces, b"").to_pylist()
        ],
        pa.string(),
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Tokenize each full text into an ``ids`` array, matching the ``tokenizers`` library without added tokens.

    Special token strings are encoded as their special ids. Null or empty text gives an empty array. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output. An existing column with the output
    name is overwritten; all other columns are preserved.
    """
    splitter = pre_tokenizer(vocabulary.special_ids)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, splitter, vocabulary)

    return documents.withColumn(ids, encode_udf(text_or_empty(text)))


def decode(
    documents: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode each array of token ids into a ``text`` column, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8, such as at the ends
    of a truncated sequence, is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _decode_sequences(sequences, vocabulary)
            for sequences in split_batches(batches, _HANDED_ON_AT_ONCE)
        )

    return documents.withColumn(text, decode_udf(ids))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` as ``encode`` does and decode them into ``decoded``, using one Python worker instead of two."""
    splitter = pre_tokenizer(vocabulary.special_ids)

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, splitter, vocabulary):
            yield pa.StructArray.from_arrays(
                [ids, _decode_sequences(ids, vocabulary)], ["ids", "decoded"]
            )

    result = documents.withColumn("ids", round_trip_udf(text_or_empty("text")))
    return result.withColumns({"ids": col("ids.ids"), "decoded": col("ids.decoded")})
