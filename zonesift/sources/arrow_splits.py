"""Divide an Arrow IPC stream into splits that tasks can read independently.

Every message records its header and body lengths, so a file can be indexed by seeking from header to header.
A split is a contiguous range of messages, prefixed with the schema and the dictionaries in effect at its start.
Concatenated, those bytes form a valid standalone stream.
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa

ByteRange = tuple[int, int]

# From the Arrow IPC specification: the file format's magic bytes, the continuation marker and the message header types.
_FILE_MAGIC = b"ARROW1\0\0"
_CONTINUATION_MARKER = -1
_SCHEMA, _DICTIONARY, _RECORD_BATCH = 1, 2, 3

# Large enough to fetch the header of a batch with a few dozen columns in a single read.
_READ_AHEAD_BYTES = 4096


class _Message(NamedTuple):
    kind: int
    start: int
    end: int
    dictionary_id: int = 0
    is_delta: bool = False


def _unpack_number(data: bytes, offset: int, fmt: str) -> int:
    return struct.unpack_from(f"<{fmt}", data, offset)[0]


def _get_field_offset(header: bytes, table: int, field_id: int) -> int | None:
    """Return the byte offset of a FlatBuffers table field, or None if the field is omitted and uses its default."""
    vtable = table - _unpack_number(header, table, "i")
    entry = 4 + 2 * field_id
    offset = (
        _unpack_number(header, vtable + entry, "H")
        if entry < _unpack_number(header, vtable, "H")
        else 0
    )
    return table + offset if offset else None


def _read_field(header: bytes, table: int, field_id: int, fmt: str) -> int:
    offset = _get_field_offset(header, table, field_id)
    return _unpack_number(header, offset, fmt) if offset else 0


def _read_message(file: pa.NativeFile, start: int) -> _Message | None:
    """Parse the message header at offset ``start``. Return None at the end-of-stream marker."""
    buffer = file.read_at(_READ_AHEAD_BYTES, start)
    prefix_len = 8 if _unpack_number(buffer, 0, "i") == _CONTINUATION_MARKER else 4
    header_len = _unpack_number(buffer, prefix_len - 4, "i")
    if not header_len:
        return None
    if not 0 < header_len <= file.size() - start - prefix_len:
        raise EOFError
    header = (
        buffer[prefix_len:]
        if prefix_len + header_len <= len(buffer)
        else file.read_at(header_len, start + prefix_len)
    )
    root = _unpack_number(header, 0, "I")
    message_type = _read_field(header, root, 1, "B")
    body_len = _read_field(header, root, 3, "q")
    if not 0 <= body_len <= file.size() - start - prefix_len - header_len:
        raise EOFError
    message = _Message(message_type, start, start + prefix_len + header_len + body_len)
    if message_type != _DICTIONARY:
        return message
    dict_table = _get_field_offset(header, root, 2) + _read_field(header, root, 2, "I")
    return message._replace(
        dictionary_id=_read_field(header, dict_table, 0, "q"),
        is_delta=_read_field(header, dict_table, 2, "?"),
    )


def _iter_messages(file: pa.NativeFile, file_name: str) -> Iterator[_Message]:
    offset = stream_start = (
        len(_FILE_MAGIC) if file.read_at(len(_FILE_MAGIC), 0) == _FILE_MAGIC else 0
    )
    while offset < file.size() or offset == stream_start:
        try:
            message = _read_message(file, offset)
        except (EOFError, struct.error):
            raise ValueError(
                f"{file_name} is cut short, or is no Arrow stream, at byte {offset}"
            ) from None
        if (offset == stream_start) != (
            message is not None and message.kind == _SCHEMA
        ):
            raise ValueError(
                f"{file_name} is no Arrow stream: it must have one schema, at its start"
            )
        if message is None:
            return
        yield message
        offset = message.end


def plan_splits(
    file: pa.NativeFile, split_bytes: int, file_name: str
) -> Iterator[list[ByteRange]]:
    """Yield the byte ranges of each split. A split ends after the record batch that brings it to ``split_bytes``."""
    messages = _iter_messages(file, file_name)
    schema = next(messages)
    dictionaries: dict[int, list[ByteRange]] = {}
    preamble = [(schema.start, schema.end)]
    start = schema.end
    end = schema.end
    for message in messages:
        if message.kind == _DICTIONARY:
            if not message.is_delta:
                dictionaries[message.dictionary_id] = []
            dictionaries[message.dictionary_id].append((message.start, message.end))
        elif message.kind == _RECORD_BATCH:
            end = message.end
            if end - start >= split_bytes:
                yield [*preamble, (start, end)]
                preamble[1:] = sorted(
                    byte_range
                    for ranges in dictionaries.values()
                    for byte_range in ranges
                )
                start = end
    if end > start:
        yield [*preamble, (start, end)]


def read_split(
    file: pa.NativeFile,
    ranges: Sequence[ByteRange],
    column_filter: Callable[[str], bool] = lambda name: True,
) -> Iterator[pa.RecordBatch]:
    """Read a split's record batches, keeping columns whose names pass ``column_filter``, or all columns if none do."""
    stream = b"".join(file.read_at(end - start, start) for start, end in ranges)
    field_indices = [
        index
        for index, name in enumerate(pa.ipc.open_stream(stream).schema.names)
        if column_filter(name)
    ]
    return iter(
        pa.ipc.open_stream(
            stream, options=pa.ipc.IpcReadOptions(included_fields=field_indices)
        )
    )
