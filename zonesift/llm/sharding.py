"""Split rows into contiguous shards of roughly equal byte size.

Rows are range-partitioned by sort key. Per-partition totals give each partition its offset, so every task can compute
its rows' global byte offsets without reading other partitions. Shard boundaries are evenly spaced over those offsets.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from zonesift.functions.values import ColumnOrName, as_column
from zonesift.llm.rows import unnest_row
from zonesift.llm.text import text_or_empty
from zonesift.sources.scratch import materialize


def stored_size_bytes(text: ColumnOrName = "text") -> Column:
    """Return the UTF-8 byte length of a text (0 for null), plus one for the trailing separator."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def _lookup_literal(values: Iterable[int], index_col: str) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")[col(index_col)]


def _partition_by_range(
    df: DataFrame, order_by: Sequence[ColumnOrName], size: Column, num_partitions: int
) -> DataFrame:
    """Return each ``row`` struct with its ``range`` partition id and the inclusive running row and byte totals in it."""
    sort_key = struct(
        *(
            as_column(column).alias(f"key_{i}")
            for i, column in enumerate([*order_by, size])
        )
    )
    nested = df.select(
        struct("*").alias("row"), sort_key.alias("key"), size.alias("size")
    )
    # A materialized row id is the final tiebreaker, so that many equal rows can be split across partitions.
    with_ids = materialize(
        nested.withColumn("serial", monotonically_increasing_id()), "rows"
    )
    partitioned = with_ids.repartitionByRange(
        num_partitions, "key", "serial"
    ).withColumn("range", spark_partition_id())
    window = (
        Window.partitionBy("range")
        .orderBy("key", "serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        "rows_so_far": count("*").over(window),
        "bytes_so_far": F.sum("size").over(window),
    }
    # Range boundaries come from sampling, and must not be resampled once the totals are known.
    return materialize(
        partitioned.repartitionById(num_partitions, "range")
        .withColumns(running_totals)
        .drop("key", "serial"),
        "ranges",
    )


def assign_shards(
    df: DataFrame,
    shards: int,
    order_by: Sequence[ColumnOrName] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot`` in that shard, numbered consecutively from 0.

    Reading by shard and then by slot gives the rows sorted by ``order_by``: nulls first, ties broken by size,
    and remaining ties adjacent. A row is assigned to the shard containing its middle byte, so a shard's size
    deviates from the mean by at most its largest row, and a shard is empty only if a row is larger than the mean.
    ``size`` must be positive and defaults to ``stored_size_bytes()``, which is 1 for a null or empty text. Empty
    input gives empty output. Existing ``shard`` or ``slot`` columns are replaced; all others are preserved.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = _partition_by_range(
        df, order_by, stored_size_bytes() if size is None else size, num_partitions
    )

    row_counts = [0] * num_partitions
    byte_counts = [0] * num_partitions
    for partition_id, *totals in (
        partitioned.groupBy("range").agg(count("*"), F.sum("size")).collect()
    ):
        row_counts[partition_id], byte_counts[partition_id] = totals
    with_offsets = partitioned.withColumns(
        {
            "position": _lookup_literal(accumulate(row_counts, initial=0), "range")
            + col("rows_so_far")
            - 1,
            "end": _lookup_literal(accumulate(byte_counts, initial=0), "range")
            + col("bytes_so_far"),
        }
    )
    shard_expr = f"int(CAST(2 * end - size AS decimal(20)) * {shards} DIV {2 * max(sum(byte_counts), 1)})"
    sharded = with_offsets.withColumn("shard", expr(shard_expr))

    # Small enough to broadcast: one row per shard.
    shard_starts = broadcast(
        sharded.groupBy("shard").agg(F.min("position").alias("first"))
    )
    return unnest_row(
        sharded.join(shard_starts, "shard").withColumn(
            "slot", expr("position - first")
        ),
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder as Parquet, partitioned into ``shard=<n>`` subfolders.

    A large shard is written by several tasks. Reading its files in task-number order gives the rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
