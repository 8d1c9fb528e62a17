r"""Split texts into pre-tokens, the spans within which byte-level BPE applies merges.

The splits are equivalent to those of the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each split point depends only on a few adjacent characters, so batches of texts are processed with vectorized array
operations, without allocating a Python object per pre-token.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from zonesift.llm.arrays import (
    as_lists,
    array_from_bytes,
    flatten_bytes,
    coalesce_batches,
    split_batches,
)

# Bytes of text to split per batch. Splitting uses about twenty times this much memory.
_SPLIT_BYTES = 1 << 20

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of every code point, using ``tokenizers`` so that the Unicode versions match."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    for code_points in np.array_split(
        np.r_[:0xD800, 0xE000 : len(classes)].astype("<u4"), 17
    ):
        chars = code_points.tobytes().decode("utf-32-le")
        for char_class, exclude_pattern in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_SPACE, r"\S+"),
        ):
            classes[
                _code_points(
                    normalizers.Replace(Regex(exclude_pattern), "").normalize_str(chars)
                )
            ] = char_class
    return classes


@dataclass(frozen=True)
class PreTokenizer:
    """Splits texts by character class (``classes``) and around special tokens (matches of ``special``)."""

    classes: np.ndarray
    special: re.Pattern

    def _starts(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token. Pre-tokens never cross a marked boundary."""
        char_classes = self.classes[code_points]
        is_start = is_boundary.copy()
        is_start[1:] |= char_classes[1:] != char_classes[:-1]
        # Split off the last character of a whitespace run. If it is a plain space, attach it to the next pre-token.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & is_start[1:] & ~is_boundary[1:]
        )
        is_start[last_spaces] = True
        is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start)
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _special_spans(
        self, joined: str, text_starts: np.ndarray
    ) -> list[tuple[int, int]]:
        """Find special token spans. One scan of the joined texts selects the few candidates to search individually."""
        text_ranges = (
            text_starts.searchsorted(match.span(), side="right")
            for match in self.special.finditer(joined)
        )
        candidates = {
            bounds
            for first, last in text_ranges
            for bounds in pairwise(text_starts[first - 1 : last + 1])
        }
        return [
            match.span()
            for bounds in candidates
            for match in self.special.finditer(joined, *bounds)
        ]

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens that concatenate back to the original. Texts must not be null."""
        data, offsets = flatten_bytes(texts)
        # Append a sentinel so that the end of the last text needs no special handling.
        data = np.append(data, np.uint8(0))
        joined = str(data, "utf-8")
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        text_starts = char_offsets.searchsorted(offsets)
        special_spans = self._special_spans(joined, text_starts)
        is_boundary = np.zeros(len(joined), bool)
        is_boundary[text_starts] = is_boundary[
            [position for span in special_spans for position in span]
        ] = True

        is_start = self._starts(_code_points(joined), is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        token_starts = np.flatnonzero(is_start)
        return as_lists(
            token_starts.searchsorted(text_starts),
            array_from_bytes(data, char_offsets[token_starts], pa.large_string()),
        )

    def loads(
        self, batches: Iterable[pa.Array], batch_size: int
    ) -> Iterator[pa.ListArray]:
        """Pre-tokenize all texts in order, yielding batches of about ``batch_size`` pre-tokens."""
        return coalesce_batches(
            map(self.split, split_batches(batches, _SPLIT_BYTES)), batch_size
        )


def pre_tokenizer(special_tokens: Iterable[str]) -> PreTokenizer:
    """Create a pre-tokenizer that treats every occurrence of a special token as a separate pre-token."""
    longest_first = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    return PreTokenizer(
        _character_classes(), re.compile(f"({longest_first or '(?!)'})")
    )
