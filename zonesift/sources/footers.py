"""Group Parquet files by their footer schemas.

Small sets of footers are read concurrently on the driver. Larger sets are faster to read in a Spark job, where each
task returns its distinct schemas along with the indices of the matching files.
"""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from zonesift.sources.files import resolve_arrow_filesystem, read_parquet_schema_text

logger = logging.getLogger(__name__)

MAX_DRIVER_FOOTER_READS = 512
_FOOTERS_AT_ONCE, _FOOTERS_PER_TASK = 16, 256

# Matches a top-level nanosecond timestamp column in a footer schema, capturing its name and isAdjustedToUTC flag.
_NANOSECOND_COLUMN_PATTERN = re.compile(
    r"^  \w+ int64 (.+) \(TIMESTAMP\(NANOS,(true|false)\)\)", re.MULTILINE
)
_UNTYPED_COLUMN_PATTERN = re.compile(r"^  \w+ int32 (.+) \(UNKNOWN\)", re.MULTILINE)


class Footer(NamedTuple):
    """A Parquet file's ``schema`` as text, and the top-level columns that Spark cannot read natively.

    ``in_nanoseconds`` pairs each nanosecond timestamp column with its isAdjustedToUTC flag. ``untyped`` lists the
    null-typed columns, which were written with only nulls.
    """

    schema: str
    in_nanoseconds: tuple[tuple[str, bool], ...]
    untyped: tuple[str, ...]


def _read_footer_with_hadoop(spark: SparkSession, path: str) -> Footer:
    schema = read_parquet_schema_text(spark, path)
    nanos_columns = tuple(
        (name, utc == "true")
        for name, utc in _NANOSECOND_COLUMN_PATTERN.findall(schema)
    )
    return Footer(schema, nanos_columns, tuple(_UNTYPED_COLUMN_PATTERN.findall(schema)))


def _read_footer_with_arrow(path: str) -> Footer:
    file_system, fs_path = resolve_arrow_filesystem(path)
    schema = pq.read_metadata(fs_path, filesystem=file_system).schema
    types = {
        column.name: json.loads(column.logical_type.to_json())
        for column in schema
        if column.path == column.name
    }
    nanos_types = {
        name: dtype
        for name, dtype in types.items()
        if dtype.get("timeUnit") == "nanoseconds"
    }
    return Footer(
        repr(schema).partition("\n")[2],
        tuple(
            (name, dtype["isAdjustedToUTC"])
            for name, dtype in nanos_types.items()
            if dtype["Type"] == "Timestamp"
        ),
        tuple(name for name, dtype in types.items() if dtype["Type"] == "Null"),
    )


def _is_arrow_accessible(path: str) -> bool:
    try:
        _read_footer_with_arrow(path)
    except (OSError, pa.ArrowException) as error:
        logger.warning(
            "Reading all footers without a job, because Arrow cannot read %s: %s",
            path,
            error,
        )
        return False
    return True


def _group_by_footer_in_task(
    listings: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    indices_by_footer = defaultdict(list)
    for file in (file for batch in listings for file in batch.to_pylist()):
        indices_by_footer[json.dumps(_read_footer_with_arrow(file["path"]))].append(
            file["number"]
        )
    if indices_by_footer:
        yield pa.record_batch(
            {"footer": [*indices_by_footer], "numbers": [*indices_by_footer.values()]}
        )


def _read_footers_on_executors(spark: SparkSession, files: list[str]) -> list[Footer]:
    files_df = spark.createDataFrame(
        pa.table({"number": range(len(files)), "path": files})
    )
    repartitioned_df = files_df.repartition(len(files) // _FOOTERS_PER_TASK + 1)
    footers = {}
    for footer_json, indices in repartitioned_df.mapInArrow(
        _group_by_footer_in_task, "footer string, numbers array<long>"
    ).collect():
        schema, nanos_columns, untyped_columns = json.loads(footer_json)
        footers |= dict.fromkeys(
            indices,
            Footer(schema, tuple(map(tuple, nanos_columns)), tuple(untyped_columns)),
        )
    return [footers[index] for index in range(len(files))]


def group_files_by_footer(
    spark: SparkSession, files: list[str]
) -> dict[Footer, list[str]]:
    """Group fully qualified paths by footer, preserving input order. A corrupt file raises an error."""
    if len(files) > MAX_DRIVER_FOOTER_READS and _is_arrow_accessible(files[0]):
        footers = _read_footers_on_executors(spark, files)
    else:
        with ThreadPoolExecutor(_FOOTERS_AT_ONCE) as pool:
            footers = [
                *pool.map(lambda file: _read_footer_with_hadoop(spark, file), files)
            ]
    files_by_footer = defaultdict(list)
    for file, footer in zip(files, footers, strict=True):
        files_by_footer[footer].append(file)
    return dict(files_by_footer)
