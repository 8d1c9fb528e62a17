"""Read and write Arrow IPC stream files, the format in which scanners deliver their shards."""

import json
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import PurePosixPath
from typing import Literal, NamedTuple, get_args
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from zonesift.schemas import conform_to_schema
from zonesift.sources.arrow_splits import plan_splits, read_split
from zonesift.sources.files import (
    get_file_sizes,
    exists,
    list_files,
    resolve_arrow_filesystem,
    qualify_path,
    read_text,
)
from zonesift.sources.generations import COMPLETE_MARKER, GenerationStore

Codec = Literal["lz4", "zstd"]

SPLIT_BYTES = 32 << 20

_MANIFEST_FILE = "_files.json"
_MAX_CONCURRENT_MOVES = 32
_SHARD_FIELD = StructField("shard", StringType())
_SPLITS_SCHEMA = pa.schema(
    {"path": pa.string(), "ranges": pa.list_(pa.list_(pa.int64()))}
)

_sessions_with_sink: WeakSet[SparkSession] = WeakSet()


def _with_nanosecond_timestamps(schema: pa.Schema) -> pa.Schema:
    def to_nanoseconds(field: pa.Field) -> pa.Field:
        return (
            field.with_type(pa.timestamp("ns", field.type.tz))
            if pa.types.is_timestamp(field.type)
            else field
        )

    return pa.schema(map(to_nanoseconds, schema))


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at shard boundaries. The input must be sorted by shard."""
    for batch in batches:
        runs = pc.run_end_encode(batch["shard"])
        ends = runs.run_ends.to_pylist()
        for shard, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield shard, batch.slice(start, end - start)


class _FileKey(NamedTuple):
    """Identifies a task's output file by its shard and its 0-based sequence number within that shard."""

    shard: str | None
    number: int


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], max_rows: int | None
) -> Iterator[tuple[_FileKey, pa.RecordBatch]]:
    """Split batches at shard boundaries and at the per-file row limit. The input must be sorted by shard."""
    for shard, shard_batches in groupby(
        _split_batches_by_shard(batches), key=itemgetter(0)
    ):
        rows_written = 0
        for _, batch in shard_batches:
            while len(batch):
                file_index, rows_in_file = (
                    divmod(rows_written, max_rows) if max_rows else (0, 0)
                )
                chunk = batch[: max_rows - rows_in_file] if max_rows else batch
                yield _FileKey(shard, file_index), chunk
                batch = batch[len(chunk) :]
                rows_written = rows_written + len(chunk)


@dataclass
class _StagedFiles(WriterCommitMessage):
    """Commit message for one task attempt. Maps staged paths to final names, and final names to sizes in bytes."""

    names: dict[str, str]
    sizes: dict[str, int]


@dataclass
class _ShardWriter(DataSourceArrowWriter):
    """Writes hidden staging files and renames them on job commit, publishing only one attempt per task."""

    folder: str
    drafts: str
    schema: pa.Schema
    compression: Codec | None
    max_rows: int | None

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        file_system, folder = resolve_arrow_filesystem(self.folder)
        names = {}
        sizes = {}
        options = pa.ipc.IpcWriteOptions(compression=self.compression)
        for index, ((shard, _), chunks) in enumerate(
            groupby(_split_batches_by_file(iterator, self.max_rows), key=itemgetter(0))
        ):
            staged_path = f"{self.drafts}/{uuid.uuid4().hex}"
            names[staged_path] = (
                f"part-{TaskContext.get().partitionId():05d}-{index:04d}.arrow"
            )
            schema = self.schema.with_metadata(
                {} if shard is None else {"shard": shard}
            )
            with file_system.open_output_stream(f"{folder}/{staged_path}") as file:
                with pa.ipc.new_stream(file, schema, options=options) as stream:
                    for _, batch in chunks:
                        stream.write_batch(batch.select(schema.names).cast(schema))
                sizes[names[staged_path]] = file.tell()
        return _StagedFiles(names, sizes)

    def commit(self, messages: list[_StagedFiles]) -> None:
        file_system, folder = resolve_arrow_filesystem(self.folder)
        # Publish the manifest first so that readers can detect a partial commit.
        with file_system.open_output_stream(
            f"{folder}/{self.drafts}/{_MANIFEST_FILE}"
        ) as file:
            file.write(
                json.dumps(
                    {name: size for msg in messages for name, size in msg.sizes.items()}
                ).encode()
            )
        file_system.move(
            f"{folder}/{self.drafts}/{_MANIFEST_FILE}", f"{folder}/{_MANIFEST_FILE}"
        )
        moves = [
            (f"{folder}/{src}", f"{folder}/{dst}")
            for msg in messages
            for src, dst in msg.names.items()
        ]
        # Move files concurrently, since every move is a copy on an object store.
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            for future in [pool.submit(file_system.move, *move) for move in moves]:
                future.result()
        file_system.delete_dir(f"{folder}/{self.drafts}")
        file_system.open_output_stream(f"{folder}/{COMPLETE_MARKER}").close()

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        file_system, folder = resolve_arrow_filesystem(self.folder)
        # If the commit itself failed, some files may already be at their final paths.
        for name in [
            *(name for msg in messages if msg for name in msg.names.values()),
            _MANIFEST_FILE,
        ]:
            with suppress(FileNotFoundError):
                file_system.delete_file(f"{folder}/{name}")
        # A terminating task may still stage a file. It stays hidden, and failed cleanup must not mask the job's error.
        with suppress(OSError):
            file_system.delete_dir(f"{folder}/{self.drafts}")


class ArrowShardSink(DataSource):
    """The ``arrow_shards`` sink: writes a new folder with one stream file per task and run of equal ``shard`` values.

    The folder must not already exist. A failed job leaves it empty; a successful job also writes a ``_files.json``
    manifest of file names and sizes. The options are ``compression`` (``lz4`` or ``zstd``) and ``maxRecordsPerFile``.
    """

    @classmethod
    def name(cls) -> str:
        return "arrow_shards"

    def writer(self, schema: StructType, overwrite: bool) -> _ShardWriter:
        compression = self.options.get("compression")
        max_rows_option = self.options.get("maxRecordsPerFile")
        max_rows = None if max_rows_option is None else int(max_rows_option)
        if compression not in (None, *get_args(Codec)):
            raise ValueError(
                f"the compression must be one of {', '.join(get_args(Codec))}"
            )
        if max_rows is not None and max_rows < 1:
            raise ValueError("a file must be allowed at least one row")
        file_system, folder = resolve_arrow_filesystem(self.options["path"])
        if file_system.get_file_info(folder).type != pa.fs.FileType.NotFound:
            raise FileExistsError(self.options["path"])
        staging_dir = f"_drafts-{uuid.uuid4().hex}"
        file_system.create_dir(f"{folder}/{staging_dir}")
        data_schema = StructType(
            [field for field in schema if field.name != _SHARD_FIELD.name]
        ).toNullable()
        arrow_schema = _with_nanosecond_timestamps(to_arrow_schema(data_schema))
        return _ShardWriter(
            self.options["path"], staging_dir, arrow_schema, compression, max_rows
        )


def register_sink(spark: SparkSession) -> None:
    """Register the ``arrow_shards`` format with the session and make it available in the current thread."""
    if spark not in _sessions_with_sink:
        spark.dataSource.register(ArrowShardSink)
        _sessions_with_sink.add(spark)
    # Spark resolves Python data sources through the thread's active session, which is unset in a new thread.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


def write_arrow_shards(
    rows: DataFrame,
    root: str,
    schema: StructType,
    compression: Codec | None = None,
    max_rows_per_file: int | None = None,
) -> str:
    """Write a new generation of stream files with a fixed schema and nanosecond timestamps, and return its folder.

    Each task writes one file per ``shard`` value, so a large shard is written by many tasks without a shuffle.
    The shard name is stored in the file metadata. The new files replace the previous generation once all tasks have
    succeeded; a failed job publishes no files and leaves earlier generations unchanged.

    ``compression`` is applied within each record batch, so the files remain standard, splittable Arrow streams.
    """
    spark = rows.sparkSession
    register_sink(spark)
    folder = GenerationStore(spark, root).next_folder()
    sorted_df = conform_to_schema(
        rows, StructType([_SHARD_FIELD, *schema])
    ).sortWithinPartitions("shard")
    raw_options = {"compression": compression, "maxRecordsPerFile": max_rows_per_file}
    options = {name: value for name, value in raw_options.items() if value is not None}
    sorted_df.write.format(ArrowShardSink.name()).mode("append").save(
        qualify_path(spark, folder), **options
    )
    return folder


def _validate_export_complete(spark: SparkSession, folder: str) -> None:
    """Raise if a file in the manifest is missing or has the wrong size. Exports without a manifest are not checked."""
    if exists(spark, f"{folder}/{_MANIFEST_FILE}"):
        expected = json.loads(read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
        actual = get_file_sizes(qualify_path(spark, folder))
        if invalid := sorted(
            name for name, size in expected.items() if actual.get(name) != size
        ):
            raise ValueError(
                f"{folder} is incomplete: {len(invalid)} missing or altered files, such as {invalid[0]}"
            )


def build_split_index(
    spark: SparkSession,
    path: str,
    pattern: str = "*.arrow",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return the ``path`` and byte ``ranges`` of each independently readable split in the matching files.

    The input path can point to delivered files or a ``write_arrow_shards`` root. Tasks read only message headers.
    """

    def index_files(path_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (
            uri for path_batch in path_batches for uri in path_batch["path"].to_pylist()
        ):
            file_system, fs_path = resolve_arrow_filesystem(uri)
            with file_system.open_input_file(fs_path) as file:
                splits = [*plan_splits(file, split_bytes, uri)]
            yield pa.record_batch(
                {"path": [uri] * len(splits), "ranges": splits}, _SPLITS_SCHEMA
            )

    folder = GenerationStore(spark, path).current() or path
    _validate_export_complete(spark, folder)
    return (
        list_files(spark, folder, pattern)
        .select("path")
        .mapInArrow(index_files, from_arrow_schema(_SPLITS_SCHEMA))
    )


def read_arrow_shards(
    spark: SparkSession,
    path: str,
    schema: StructType,
    pattern: str = "*.arrow",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all record batches from the matching stream files, splitting large files across tasks.

    Only the index from ``build_split_index`` is shuffled. Columns are matched by name, with ``-`` read as ``_``, and
    missing ones are null. Timestamps are truncated to microseconds. ``shard`` comes from the file metadata, falling
    back to the file name. Columns outside the schema are not decoded. The job fails if a file ends mid-message, or
    if a ``write_arrow_shards`` export has a missing or truncated file, for example after an incomplete copy.
    """
    output_schema = StructType([_SHARD_FIELD, *schema])
    arrow_schema = to_arrow_schema(output_schema)

    def conform_batch(batch: pa.RecordBatch, file_name: str) -> pa.RecordBatch:
        columns = {name.replace("-", "_"): batch[name] for name in batch.schema.names}
        shard = (batch.schema.metadata or {}).get(b"shard")
        columns["shard"] = pa.repeat(
            PurePosixPath(file_name).stem if shard is None else shard.decode(),
            len(batch),
        )
        nulls = pa.nulls(len(batch))
        casts = {
            field.name: pc.CastOptions(field.type, allow_time_truncate=True)
            for field in arrow_schema
        }
        return pa.record_batch(
            [
                columns.get(name, nulls).cast(options=opts)
                for name, opts in casts.items()
            ],
            arrow_schema,
        )

    def read_splits(
        split_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in (
            split for split_batch in split_batches for split in split_batch.to_pylist()
        ):
            file_system, fs_path = resolve_arrow_filesystem(split["path"])
            with file_system.open_input_file(fs_path) as file:
                batches = read_split(
                    file,
                    split["ranges"],
                    lambda name: name.replace("-", "_") in arrow_schema.names,
                )
                yield from (conform_batch(batch, fs_path) for batch in batches)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        build_split_index(spark, path, pattern, split_bytes)
        .repartition(num_partitions)
        .mapInArrow(read_splits, output_schema)
    )
