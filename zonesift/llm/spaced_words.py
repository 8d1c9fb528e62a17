"""Dictionary-encode texts by word, so that each distinct word in a batch is tokenized once.

A word includes its leading spaces. Neither byte-level BPE nor SentencePiece produces a token that spans a visible
character and a following space, so a text's tokens are exactly the concatenation of its words' tokens.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from zonesift.llm.arrays import (
    as_lists,
    array_from_bytes,
    flatten_bytes,
    item_lengths,
    list_member_indices,
    offsets_of,
    split_batches,
)
from zonesift.llm.bpe import pieces_of
from zonesift.llm.pre_tokens import PreTokenizer, pre_tokenizer
from zonesift.llm.vocabulary import Vocabulary

# Bytes of text that share one word dictionary, and the number of words expanded into tokens at a time.
BATCH_BYTES = 16 << 20
WORD_BATCH_SIZE = 100_000

_SPLIT_BYTES = 1 << 20


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Losslessly encode non-null texts, returning each text's word indices and the dictionary of distinct words.

    A text is never split just before its last byte, or after a character that may be whitespace.
    """
    data, text_offsets = flatten_bytes(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[text_offsets] = True
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    maybe_whitespace = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_word_start[spaces[~maybe_whitespace & ~is_word_start[spaces + 1]]] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = array_from_bytes(data, word_offsets, pa.large_string()).dictionary_encode()
    return (
        as_lists(word_offsets.searchsorted(text_offsets), words.indices),
        words.dictionary,
    )


def expand_sequences(sequences: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each index in ``sequences`` with the elements of the corresponding list in ``lookup``."""
    indices, sizes = list_member_indices(
        lookup.offsets.to_numpy(), sequences.flatten().to_numpy()
    )
    return as_lists(
        offsets_of(sizes)[offsets_of(item_lengths(sequences))],
        lookup.values.to_numpy()[indices],
    )


@dataclass(frozen=True)
class WordEncoder:
    """Encodes words as token ids from a byte-level BPE vocabulary."""

    vocabulary: Vocabulary
    splitter: PreTokenizer

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> Self:
        """Create an encoder that maps each special-token string to its special token."""
        if any(" " in text for text in vocabulary.special_ids):
            raise ValueError("special tokens must not hold spaces")
        return cls(vocabulary, pre_tokenizer(vocabulary.special_ids))

    def ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        pre_tokenized = pa.concat_arrays(
            [*map(self.splitter.split, split_batches([words], _SPLIT_BYTES))]
        )
        pre_tokens = pre_tokenized.values.dictionary_encode()
        token_ids = pieces_of(pre_tokens.dictionary, self.vocabulary)
        return expand_sequences(
            pa.ListArray.from_arrays(pre_tokenized.offsets, pre_tokens.indices),
            token_ids,
        )
