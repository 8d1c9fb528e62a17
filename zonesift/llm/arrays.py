"""Arrow arrays inside tasks: portions of bounded size, and ragged data as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_of(lengths: Iterable[int]) -> np.ndarray:
    """Where each of some items starts if they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def item_lengths(items: pa.Array) -> np.ndarray:
    """The bytes of each string, or the entries of each list; 0 for null."""
    is_list = pa.types.is_list(items.type) or pa.types.is_large_list(items.type)
    return (
        (pc.list_value_length(items) if is_list else pc.binary_length(items))
        .fill_null(0)
        .to_numpy()
    )


def as_lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """The values cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches(batches: Iterable[pa.Array], length: int) -> Iterator[pa.Array]:
    """The strings or lists of the batches, in order and whole, in slices of about that total length."""
    for batch in batches:
        _, starts = np.unique(
            offsets_of(item_lengths(batch))[:-1] // length, return_index=True
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch[start:end]


def coalesce_batches(batches: Iterable[pa.Array], length: int) -> Iterator[pa.Array]:
    """The batches of strings or lists, with neighbours joined until they reach that total length."""
    held, held_length = [], 0
    for batch in batches:
        held.append(batch)
        held_length += np.maximum(item_lengths(batch), 1).sum()
        if held_length >= length:
            load = pa.concat_arrays(held)
            held = []
            held_length = 0
            yield load
    if held:
        yield pa.concat_arrays(held)


def rebatch_rows(
    batches: Iterable[pa.RecordBatch], text_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """All rows, in order and whole, in loads that end on reaching so many bytes of ``text`` or so many rows."""
    held = []
    bytes_left = text_bytes
    rows_left = max_rows
    for batch in batches:
        while len(batch):
            ends = offsets_of(item_lengths(batch["text"][:rows_left]))
            taken = min(ends.searchsorted(bytes_left), len(ends) - 1)
            held.append(batch[:taken])
            batch = batch[taken:]
            bytes_left = bytes_left - ends[taken]
            rows_left = rows_left - taken
            if bytes_left <= 0 or not rows_left:
                load = pa.concat_batches(held)
                held = []
                bytes_left = text_bytes
                rows_left = max_rows
                yield load
    if held:
        yield pa.concat_batches(held)


def flatten_bytes(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some strings, none of them null, end to end; and their offsets."""
    _, offsets, data = (wide := items.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The bytes cut at the offsets, without a copy, into items of the large string or the large binary type."""
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def list_member_indices(
    offsets: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Of lists that lie end to end, the places of all members of the chosen ones; and the sizes of those lists."""
    starts = offsets[chosen]
    sizes = np.diff(offsets)[chosen]
    laid_out = offsets_of(sizes)
    return np.repeat(starts - laid_out[:-1], sizes) + np.arange(laid_out[-1]), sizes


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)
