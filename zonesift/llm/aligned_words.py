"""Align two tokenizations of the same words by splitting them into groups at shared byte boundaries."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonesift.llm.arrays import (
    as_lists,
    item_lengths,
    list_member_indices,
    offsets_of,
    split_batches,
)

# Alignment needs roughly 50x the input size in working memory, so words are processed in batches of this many bytes.
_ALIGN_BATCH_BYTES = 1 << 18


class Tokenized(NamedTuple):
    """Token IDs for each word (``ids``) and the bytes of every token in the vocabulary (``tokens``)."""

    ids: pa.ListArray
    tokens: pa.Array

    def spells(self, words: pa.Array) -> np.ndarray:
        """Check whether each word's tokens decode back to that word."""
        token_bytes = pa.ListArray.from_arrays(
            self.ids.offsets, self.tokens.take(self.ids.values)
        )
        return np.asarray(
            pc.equal(pc.binary_join(token_bytes, b""), words.cast(pa.binary()))
        )


class AlignedWords(NamedTuple):
    """Per-word alignment: whether both sides round-trip, the A token, B token and group counts, and serialized groups.

    ``link_offsets`` delimits each word's slice of ``links``. Each link is an index into ``pairs``, the distinct
    (A, B) token ID pairs, and ``times`` holds the number of occurrences of that pair within one group.
    """

    is_spelled: np.ndarray
    sizes: tuple[np.ndarray, np.ndarray, np.ndarray]
    groups: pa.Array
    link_offsets: np.ndarray
    links: np.ndarray
    times: np.ndarray
    pairs: np.ndarray


def _count_distinct_ids(
    groups: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count token IDs within each group, returning group offsets, distinct IDs and their frequencies."""
    keys, freqs = np.unique(
        groups.value_parent_indices().to_numpy() << 32 | groups.values,
        return_counts=True,
    )
    return (
        offsets_of(np.bincount(keys >> 32, minlength=len(groups))),
        keys & 0xFFFFFFFF,
        freqs,
    )


def _count_token_pairs(
    a_groups: pa.ListArray, b_groups: pa.ListArray
) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Count (A, B) token ID pairs within each group, returning group offsets, pairs and their frequencies.

    Duplicate IDs are aggregated first to keep the cross product small for long runs of a repeated character.
    """
    (a_offsets, a_ids, a_freqs), (b_offsets, b_ids, b_freqs) = _count_distinct_ids(
        a_groups
    ), _count_distinct_ids(b_groups)
    b_indices, counts = list_member_indices(
        b_offsets, np.repeat(np.arange(len(a_groups)), np.diff(a_offsets))
    )
    links = pa.array(
        np.repeat(a_ids << 32, counts) | b_ids[b_indices]
    ).dictionary_encode()
    return (
        offsets_of(counts)[a_offsets],
        links,
        np.repeat(a_freqs, counts) * b_freqs[b_indices],
    )


def _align_batch(words: pa.Array, sides: list[Tokenized]) -> tuple:
    """Return ``AlignedWords`` fields through ``times``, but with per-word link counts and links as encoded pairs."""
    round_trips = np.logical_and(*(side.spells(words) for side in sides))
    flat_ids = [side.ids.filter(round_trips).flatten() for side in sides]
    offsets = [
        offsets_of(item_lengths(side.tokens)[ids.to_numpy()])
        for side, ids in zip(sides, flat_ids, strict=True)
    ]
    boundaries = [
        np.flatnonzero(np.isin(left, right, kind="table"))
        for left, right in (offsets, offsets[::-1])
    ]
    grouped_ids = [*map(as_lists, boundaries, flat_ids)]
    word_offsets = offsets[0][boundaries[0]].searchsorted(
        offsets_of(item_lengths(words) * round_trips)
    )

    serialized = (
        pc.binary_join(groups.cast(pa.list_(pa.string())), ",")
        for groups in grouped_ids
    )
    groups = pc.binary_join(
        as_lists(word_offsets, pc.binary_join_element_wise(*serialized, "|")), ";"
    )
    sizes = (
        *(item_lengths(side.ids) * round_trips for side in sides),
        np.diff(word_offsets),
    )
    group_offsets, links, freqs = _count_token_pairs(*grouped_ids)
    return (
        round_trips,
        sizes,
        groups,
        np.diff(group_offsets[word_offsets]),
        links,
        freqs,
    )


def align_words(
    words: pa.Array, *sides: Tokenized, batch_bytes: int = _ALIGN_BATCH_BYTES
) -> AlignedWords:
    """Align tokenizations A and B of each word. Words that fail to round-trip on either side get no tokens."""
    results, start = [], 0
    for batch in [*split_batches([words], batch_bytes)] or [words]:
        indices = np.arange(start, start + len(batch))
        results.append(
            _align_batch(
                batch, [side._replace(ids=side.ids.take(indices)) for side in sides]
            )
        )
        start += len(batch)
    round_trips, sizes, groups, link_counts, links, freqs = zip(*results, strict=True)
    links = pa.concat_arrays(links)
    return AlignedWords(
        is_spelled=np.concatenate(round_trips),
        sizes=tuple(np.hstack(sizes)),
        groups=pa.concat_arrays(groups),
        link_offsets=offsets_of(np.concatenate(link_counts)),
        links=links.indices.to_numpy(),
        times=np.concatenate(freqs),
        pairs=np.column_stack(divmod(links.dictionary.to_numpy(), 1 << 32)),
    )
