"""Batching for large sets of network requests, to limit the work lost when a job is interrupted."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from zonesift.sources.parquet import write_parquet
from zonesift.sources.scratch import (
    materialize,
    materialize_and_count,
    create_scratch_dir,
)

# Minimum number of requests that justifies a separate task.
_REQUESTS_PER_PARTITION = 2_000


def iter_batches(
    requests: DataFrame, key: str, batch_size: int | None, total: int | None = None
) -> Iterator[DataFrame]:
    """Hash-partition requests by ``key`` into batches of about ``batch_size`` rows; None yields a single batch.

    Batches are materialized before the first is yielded, so writing responses during iteration does not change them.
    A small Parquet file is read by a single task, so each batch is written in partitions, up to one per core.
    If ``total`` is omitted, the requests are materialized an extra time up front to count them.
    """
    if batch_size is None:
        yield requests
        return
    has_total = total is not None
    pending, total = (
        (requests, total) if has_total else materialize_and_count(requests, "pending")
    )
    spark = requests.sparkSession
    num_batches = math.ceil(total / batch_size)
    partitions_per_batch = min(
        spark.sparkContext.defaultParallelism,
        max(1, min(total, batch_size) // _REQUESTS_PER_PARTITION),
    )
    if num_batches * partitions_per_batch <= 1:
        if num_batches:
            yield materialize(pending, "pending") if has_total else pending
        return
    bucket = pmod(xxhash64(key), lit(num_batches * partitions_per_batch))
    partition_cols = {
        "_batch": bucket % num_batches,
        "_part": floor(bucket / num_batches),
    }
    partitioned = pending.withColumns(partition_cols).repartition(*partition_cols)
    staged = write_parquet(
        partitioned, create_scratch_dir(spark, "batches"), [*partition_cols]
    )
    for batch_id in range(num_batches):
        yield staged.filter(col("_batch") == batch_id).drop(*partition_cols)
