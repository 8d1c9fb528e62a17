"""Align tokens between two vocabularies using an inverted index of token pairs.

Each text is encoded with a byte-level BPE vocabulary (A) and a SentencePiece model (B), and split into groups at
shared token boundaries. Every A token is linked to every B token in its group. Tasks number their documents within
blocks, and store for each id pair a compressed bitmap of the block's documents that link it. Counting set bits gives
each pair's corpus-wide count, and the same bitmaps map those counts back to the documents.

Texts are read once and never shuffled, and links are never exploded into rows. However frequent a pair is, it has one
posting per block, and bitmaps are shuffled only by block, which is bounded in size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length, when
from pyspark.sql.pandas.types import from_arrow_schema

from zonesift.llm.aligned_words import Tokenized, align_words
from zonesift.llm.arrays import (
    as_lists,
    item_lengths,
    list_member_indices,
    offsets_of,
    split_batches,
    rebatch_rows,
)
from zonesift.llm.pair_bitmaps import (
    DOCUMENTS_PER_BLOCK,
    encode_cells,
    merge_cells,
    build_postings,
    iter_set_bits,
    weighted_sums,
)
from zonesift.llm.piece_model import PieceModel
from zonesift.llm.spaced_words import (
    BATCH_BYTES,
    WORD_BATCH_SIZE,
    WordEncoder,
    dictionary_encode_words,
)
from zonesift.llm.text import text_or_empty
from zonesift.llm.vocabulary import Vocabulary
from zonesift.operators.joins import broadcast_if_small, skew_join
from zonesift.operators.screen import bloom_semi_join
from zonesift.sources.generations import GenerationStore
from zonesift.sources.scratch import materialize

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups")
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
# Each task emits its documents and postings in a single table, so that a retry cannot number them inconsistently.
_DOCUMENT_FIELDS = {
    "slot": pa.int64(),
    "doc_id": pa.int64(),
    **dict.fromkeys(_SIZE_COLUMNS, pa.int64()),
    "groups": pa.string(),
}
_POSTING_FIELDS = {
    "a": pa.int32(),
    "b": pa.int32(),
    "documents": pa.int64(),
    "links": pa.int64(),
    "bitmap": pa.binary(),
}
_INDEX_SCHEMA = pa.schema({"block": pa.int64()} | _DOCUMENT_FIELDS | _POSTING_FIELDS)


def _build_index_batch(block_id: int, num_rows: int, columns: dict) -> pa.RecordBatch:
    columns |= {"block": np.full(num_rows, block_id)}
    return pa.record_batch(
        {name: columns.get(name, pa.nulls(num_rows)) for name in _INDEX_SCHEMA.names}
    ).cast(_INDEX_SCHEMA)


def _index_block(
    block_id: int, batch: pa.RecordBatch, encoder: WordEncoder, model: PieceModel
) -> Iterator[pa.RecordBatch]:
    """Yield a block's document rows, followed by its postings. Each distinct word is aligned once."""
    texts, words = dictionary_encode_words(batch["text"])
    tokens_a = Tokenized(encoder.ids(words), encoder.vocabulary.tokens)
    tokens_b = Tokenized(model.ids(words), model.tokens)
    aligned = align_words(words, tokens_a, tokens_b)
    bitmaps = []
    next_slot = 0
    for chunk in split_batches([texts], WORD_BATCH_SIZE):
        slots, word_counts, word_ids = (
            np.arange(next_slot, next_slot + len(chunk)),
            item_lengths(chunk),
            chunk.flatten().to_numpy(),
        )
        is_lossless = (
            np.diff(offsets_of(~aligned.is_spelled[word_ids])[offsets_of(word_counts)])
            == 0
        )
        word_ids, offsets = word_ids[np.repeat(is_lossless, word_counts)], offsets_of(
            word_counts * is_lossless
        )

        link_indices, links_per_word = list_member_indices(
            aligned.link_offsets, word_ids
        )
        link_slots = np.repeat(slots, np.diff(offsets_of(links_per_word)[offsets]))
        bitmaps.append(
            encode_cells(
                aligned.links[link_indices], link_slots, aligned.times[link_indices]
            )
        )

        sizes = {
            name: np.diff(offsets_of(size[word_ids])[offsets])
            for name, size in zip(_SIZE_COLUMNS, aligned.sizes)
        }
        groups = pc.binary_join(as_lists(offsets, aligned.groups.take(word_ids)), ";")
        yield _build_index_batch(
            block_id,
            len(chunk),
            dict(sizes, slot=slots, doc_id=batch["doc_id"].take(slots), groups=groups),
        )
        next_slot += len(chunk)
    pair_ids, postings = build_postings(merge_cells(bitmaps))
    yield _build_index_batch(
        block_id,
        len(pair_ids),
        dict(postings, a=aligned.pairs[pair_ids, 0], b=aligned.pairs[pair_ids, 1]),
    )


def _score_block(postings: pa.Table, counts: pa.Table) -> pa.Table:
    postings, counts = (
        table.sort_by([("a", "ascending"), ("b", "ascending")])
        for table in (postings, counts)
    )
    weights = np.array(
        [np.ones(len(counts), bool), counts["is_best"], counts["documents"]], np.int64
    )
    sums = weighted_sums(postings["bitmap"].combine_chunks(), weights)
    slots = np.flatnonzero(sums[0])
    keys = {"block": pa.repeat(postings["block"][0], len(slots)), "slot": slots}
    return pa.table(keys | dict(zip(_SCORE_COLUMNS, sums[:, slots], strict=True)))


def _expand_postings(postings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in postings:
        for row_indices, slots, link_counts in iter_set_bits(batch["bitmap"]):
            keys = {name: batch[name].take(row_indices) for name in ("block", "a", "b")}
            yield pa.record_batch(keys | {"slot": slots, "links": link_counts})


@dataclass(frozen=True)
class TokenAlignment:
    """The result of ``align_tokens``.

    ``documents`` holds each row's ``block``, ``slot``, ``doc_id``, token and group counts (``n_a``,
    ``n_b``, ``n_groups``) and ``groups``. ``postings`` holds a ``bitmap`` for each block and id pair (``a``,
    ``b``). ``pairs`` holds each pair's document frequency (``documents``), its total ``links``, and
    ``is_best``, which is true if no pair with the same A id has a higher document frequency.
    """

    documents: DataFrame
    postings: DataFrame
    pairs: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Load the most recently saved alignment under ``root``."""
        if not (folder := GenerationStore(spark, root).current()):
            raise FileNotFoundError(f"{root} holds no finished alignment")
        return cls(
            *(spark.read.parquet(f"{folder}/{table.name}") for table in fields(cls))
        )

    def save(self, root: str) -> None:
        """Save the index so that it outlives this application, atomically replacing all three tables of an earlier one.

        Postings are sorted by pair, so a filter on an A id reads few row groups. The blocks of
        a frequent pair are still distributed across tasks.
        """
        sort_cols = ("a", "b", "block")
        with GenerationStore(self.documents.sparkSession, root).writing() as folder:
            self.documents.write.parquet(f"{folder}/documents")
            self.postings.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            ).write.parquet(f"{folder}/postings")
            self.pairs.write.parquet(f"{folder}/pairs")

    def scored_documents(self) -> DataFrame:
        """Return the documents with ``n_links``, ``n_best`` (best links) and ``count_sum`` (summed document frequency)."""
        # Join only the narrow posting keys to the counts, so a hot pair's bitmaps never land in a single partition.
        pairs = broadcast_if_small(self.pairs.drop("links"), self.pairs, growth=4)
        counts = skew_join(
            self.postings.select("block", "a", "b"), pairs, "a", "b", how="inner"
        )
        blocks = self.postings.groupBy("block").cogroup(
            counts.toDF(*counts.columns).groupBy("block")
        )
        scores = blocks.applyInArrow(
            _score_block,
            ", ".join(f"{name} long" for name in ("block", "slot", *_SCORE_COLUMNS)),
        )
        return (
            self.documents.join(scores, ["block", "slot"], "left")
            .fillna(0, _SCORE_COLUMNS)
            .drop("block", "slot")
        )

    def documents_linking(self, pairs: DataFrame) -> DataFrame:
        """For each distinct requested pair (``a``, ``b``), return the ``doc_id`` and ``links`` of matching documents.

        Only the bitmaps of the requested pairs are decoded. Null or unmatched pairs produce no rows.
        """
        matched_postings = bloom_semi_join(self.postings, pairs.select("a", "b"))
        expanded = matched_postings.mapInArrow(
            _expand_postings, "block long, a int, b int, slot long, links long"
        )
        link_counts = expanded.groupBy("block", "slot", "a", "b").agg(
            F.sum("links").alias("links")
        )
        return link_counts.join(self.documents, ["block", "slot"]).select(
            "a", "b", "doc_id", "links"
        )


def align_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    model: PieceModel,
    transform_groups: Callable[[Column], Column] = lambda groups: groups,
    block_bytes: int = BATCH_BYTES,
) -> TokenAlignment:
    """Prefix each full ``text`` with a space and align its vocabulary (A) tokens with its model (B) tokens.

    Special-token strings are treated as plain text. A document's ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. That
    is several times the size of the text, so ``transform_groups`` can shrink it, e.g. to a digest, before it is stored.
    ``block_bytes``, the amount of text a task indexes at a time, does not affect the results.

    A text that is null or empty, or that fails to round-trip through either tokenizer, has no tokens, no groups and scores
    of 0. Each row is a separate document, even if it is a duplicate or its id is null. Tied pairs are all marked best.
    Empty input gives empty results. Columns other than ``doc_id`` and ``text`` are ignored, regardless of their names.
    """
    encoder = WordEncoder.of(replace(vocabulary, special_ids={}))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(
            rebatch_rows(batches, block_bytes, DOCUMENTS_PER_BLOCK)
        ):
            yield from _index_block(
                TaskContext.get().partitionId() << 32 | batch_index,
                batch,
                encoder,
                model,
            )

    prefixed_text = when(
        octet_length("text") > 0, concat(lit(" "), text_or_empty("text"))
    ).otherwise("")
    texts = documents.select(col("doc_id").cast("long"), prefixed_text.alias("text"))
    indexed = texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
    materialized = materialize(
        indexed.withColumn("groups", transform_groups(col("groups"))), "alignment"
    )

    postings = materialized.where("a IS NOT NULL")
    counts = postings.groupBy("a", "b").agg(
        F.sum("documents").alias("documents"), F.sum("links").alias("links")
    )
    counts_with_max = skew_join(
        counts,
        counts.groupBy("a").agg(F.max("documents").alias("highest")),
        "a",
        how="inner",
    )
    return TokenAlignment(
        materialized.where("slot IS NOT NULL").select("block", *_DOCUMENT_FIELDS),
        postings.select("block", "a", "b", "bitmap"),
        materialize(
            counts_with_max.selectExpr(
                *counts.columns, "documents = highest AS is_best"
            ),
            "pairs",
        ),
    )
