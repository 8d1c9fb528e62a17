"""Shared streaming utilities for landing folder I/O and running queries with the ``availableNow`` trigger."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from zonesift.sources.files import rename
from zonesift.sources.scratch import scratch_scope

MAX_BATCH_BYTES = 64 << 30

# State can far exceed the heap, so keep it on disk in RocksDB and checkpoint only each batch's changes. Disabling row
# count tracking avoids a read on every write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def write_to_landing(df: DataFrame, landing: str, prefix: str) -> None:
    """Write ``df`` to a new subfolder of ``landing`` that stays hidden from readers until all files are written."""
    subfolder = f"{prefix}-{uuid.uuid4().hex}"
    df.write.parquet(f"{landing}/_{subfolder}")
    rename(df.sparkSession, f"{landing}/_{subfolder}", f"{landing}/{subfolder}")


def create_landing_reader(
    spark: SparkSession, batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that scans a landing folder recursively and processes each file path once."""
    # Renamed files keep their modification time, and by default Spark ignores files over a week older than the newest.
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def read_landing_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Recursively read the ``.parquet`` files under a landing folder as a stream.

    Names starting with ``_`` or ``.`` and files with other extensions are treated as in-progress writes and
    ignored until they are renamed.
    """
    return (
        create_landing_reader(spark, batch_bytes)
        .schema(schema)
        .option("pathGlobFilter", "*.parquet")
        .parquet(landing)
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` on each micro-batch of new or updated rows until all available files are processed.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    Its scratch tables are scoped to a single batch. Raises if the query fails.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(scratch_scope()(process_batch))
        .trigger(availableNow=True)
    )
    with _temporary_conf_defaults(stream_df.sparkSession, _STATE_STORE_DEFAULTS):
        query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    query.awaitTermination()
