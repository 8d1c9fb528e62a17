"""File system helpers, using Hadoop on the driver and Arrow on the executors."""

import uuid
from collections.abc import Callable, Iterable
from contextlib import closing
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _hadoop_path(spark: SparkSession, path: str):
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, jvm_path = _hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves to the same location on the executors."""
    file_system, jvm_path = _hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def list_child_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the directory does not exist."""
    file_system, jvm_path = _hadoop_path(spark, directory)
    if not file_system.exists(jvm_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(jvm_path, glob_filter)
    )


def get_total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of the given files or directories."""
    resolved_paths = (_hadoop_path(spark, path) for path in paths)
    return sum(
        file_system.getContentSummary(jvm_path).getLength()
        for file_system, jvm_path in resolved_paths
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    file_system, source_path = _hadoop_path(spark, source)
    _, target_path = _hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    file_system, jvm_path = _hadoop_path(spark, temp_path)
    with closing(file_system.create(jvm_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, jvm_path = _hadoop_path(spark, path)
    with closing(file_system.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()


def read_parquet_schema_text(spark: SparkSession, path: str) -> str:
    """Read the schema from a Parquet file's footer, in Parquet's message type notation."""
    _, jvm_path = _hadoop_path(spark, path)
    schema_only = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), jvm_path, schema_only)
    return footer.getFileMetaData().getSchema().toString()


def create_temp_folder(spark: SparkSession, directory: str) -> Callable[[], None]:
    """Create a new directory and return a callback that deletes it. Otherwise it is deleted on application exit."""
    file_system, jvm_path = _hadoop_path(spark, directory)
    if file_system.exists(jvm_path):
        raise FileExistsError(directory)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)

    def cleanup() -> None:
        file_system.cancelDeleteOnExit(jvm_path)
        file_system.delete(jvm_path, True)

    return cleanup


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return one row per matching file, with its ``path`` and any partition columns.

    File contents are not read. Spark bin-packs the rows into tasks by file size.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    )
    return files_df.drop("content", "length", "modificationTime")


def resolve_arrow_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and a path within it, for tasks that stream files directly."""
    scheme, _, rest = path.partition(":")
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def get_file_sizes(directory: str) -> dict[str, int]:
    """Return the size in bytes of each file in a fully qualified directory, using a single Arrow listing."""
    file_system, fs_path = resolve_arrow_filesystem(directory)
    children = file_system.get_file_info(arrow_fs.FileSelector(fs_path))
    return {child.base_name: child.size for child in children if child.is_file}
