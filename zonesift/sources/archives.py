"""Readers for text and CSV members of ZIP archives."""

import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import takewhile
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, posexplode_outer, regexp_replace, split
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from zonesift.sources.files import list_files, resolve_arrow_filesystem, qualify_path

BLOCK_BYTES = 1 << 20

# RFC 4180 quoting. Only an unquoted empty field is null, so "" is preserved as an empty string.
CSV_OPTIONS = {"escape": '"', "nullValue": "\0"}

_BLOCK_TYPE = pa.struct(
    {"lines_before": pa.int64(), "text": pa.string(), "garbled": pa.list_(pa.int32())}
)
# Raised for a truncated, corrupt or encrypted archive, or a missing member. Storage errors propagate and are retried.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    KeyError,
    ValueError,
)


def _resolve_member_name(archive: zipfile.ZipFile, member: str | None) -> str:
    if member is not None:
        return member
    files = [entry.filename for entry in archive.infolist() if not entry.is_dir()]
    if len(files) != 1:
        raise ValueError(
            f"name the member to read: the archive holds {len(files)} files"
        )
    return files[0]


def _is_utf8(data: bytes) -> bool:
    return data.isascii() or data.decode(errors="ignore").encode() == data


def _iter_line_blocks(
    uri: str, member: str | None, block_bytes: int
) -> Iterator[tuple[int, str, list[int]]]:
    """Yield a member's line-aligned blocks as (preceding line count, text, indices of lines with invalid UTF-8)."""
    file_system, fs_path = resolve_arrow_filesystem(uri)
    with file_system.open_input_file(fs_path) as file, zipfile.ZipFile(file) as archive:
        stream, lines_before = archive.open(_resolve_member_name(archive, member)), 0
        while block := stream.read(block_bytes) + stream.readline():
            decoded = block.decode(
                "utf-8" if lines_before else "utf-8-sig", errors="replace"
            )
            lines_to_check = block.split(b"\n") if "\ufffd" in decoded else []
            invalid_indices = [
                index for index, line in enumerate(lines_to_check) if not _is_utf8(line)
            ]
            yield lines_before, decoded.replace("\r\n", "\n").removesuffix(
                "\n"
            ), invalid_indices
            lines_before += block.count(b"\n")


def _relative_file_name(spark: SparkSession, root: str) -> Column:
    """Return an archive's ``path`` relative to the non-glob prefix of ``root``, without the ``.zip`` extension."""
    prefix_parts = takewhile(
        lambda part: not re.search(r"[*?\[{]", part),
        qualify_path(spark, root).split("/"),
    )
    relative_path = regexp_replace(
        "path", rf"\A(?:[^/]*/){{0,{len([*prefix_parts])}}}", ""
    )
    return regexp_replace(relative_path, r"\.zip\z", "").alias("file_name")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List ZIP archives under a path by ``file_name``. ``has_bytes`` is false for empty files, which Spark skips."""
    nonempty_files = list_files(spark, path, "*.zip")
    paths = [
        unquote(uri).replace(":///", ":/", 1) for uri in nonempty_files.inputFiles()
    ]
    all_files = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    flagged = all_files.join(
        nonempty_files.selectExpr("path", "true AS has_bytes"), "path", "left"
    ).fillna(False)
    return flagged.select(_relative_file_name(spark, path), "has_bytes")


def read_zipped_lines(
    spark: SparkSession,
    path: str,
    member: str | None = None,
    block_bytes: int = BLOCK_BYTES,
    with_faults: bool = False,
) -> DataFrame:
    """Read the lines of one UTF-8 member from every ZIP archive under a path. Defaults to the archive's only member.

    Returns ``file_name`` (the archive's relative path without ``.zip``), ``line_id`` (1-based per archive), ``line``
    and any ``name=value`` partition columns. A member is not splittable, so one task decompresses it in constant
    memory. That task only emits blocks of lines, which are repartitioned across the cluster for parsing.

    Invalid UTF-8 bytes are replaced with U+FFFD, and a corrupt archive fails the job. ``with_faults`` adds an
    ``is_faulty`` flag for such lines, and ends a corrupt archive with a flagged null line instead of failing.
    """
    archives = list_files(spark, path, "*.zip")

    def read_blocks(uri: str) -> Iterator[tuple]:
        try:
            yield from _iter_line_blocks(uri, member, block_bytes)
        except _CORRUPT_ARCHIVE_ERRORS:
            if not with_faults:
                raise
            yield None, None, None

    def decompress_archives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, uri in enumerate(batch["path"].to_pylist()):
                for block in read_blocks(uri):
                    yield batch.slice(index, 1).append_column(
                        "block", pa.array([block], _BLOCK_TYPE)
                    )

    schema = StructType(
        [*archives.schema, StructField("block", from_arrow_type(_BLOCK_TYPE))]
    )
    blocks = archives.mapInArrow(decompress_archives, schema).repartition(
        "path", "block.lines_before"
    )
    flattened = blocks.select("*", _relative_file_name(spark, path), "block.*").drop(
        "path", "block"
    )
    lines = flattened.select(
        "*", posexplode_outer(split("text", "\n")).alias("at", "line")
    )
    partition_cols = [name for name in archives.columns if name != "path"]
    fault_exprs = (
        ["line IS NULL OR array_contains(garbled, at) AS is_faulty"]
        if with_faults
        else []
    )
    return lines.selectExpr(
        *partition_cols,
        "file_name",
        "lines_before + at + 1 AS line_id",
        "line",
        *fault_exprs,
    )


def read_zipped_csv(
    spark: SparkSession, path: str, schema: StructType, member: str | None = None
) -> DataFrame:
    """Read a headerless CSV member from every ZIP archive under a path, one row per line."""
    lines = read_zipped_lines(spark, path, member).where(col("line") != "")
    return lines.select(
        from_csv("line", schema.toDDL(), CSV_OPTIONS).alias("row")
    ).select("row.*")
