"""Window operations and row numbering that avoid shuffling an entire key, or the entire table, into one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from zonesift.functions.times import time_bucket
from zonesift.functions.values import ColumnOrName
from zonesift.sources.scratch import materialize

# Functions that merge two partial results of a running aggregate. Either input may be null.
_COMBINERS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}

# A hot key spanning this interval is split into as many chunks as there are shuffle partitions.
_SPREAD_INTERVAL = timedelta(weeks=1)


@dataclass(frozen=True)
class ChunkedTimelines:
    """Time-ordered windows per key, split into time chunks to distribute hot keys across tasks.

    ``order`` lists the non-null timestamp column followed by its tie-breakers. Windows are first evaluated within
    each chunk. Only a chunk's boundary rows, two at most, are then shuffled together with those of the key's
    other chunks. Results do not depend on ``chunk_width``, whose default is based on the shuffle partition count.
    """

    keys: Sequence[str]
    order: Sequence[str]
    backwards: bool = False
    chunk_width: timedelta | None = None

    def with_chunk(self, df: DataFrame) -> DataFrame:
        """Add ``_chunk``, the index of the time chunk containing each row."""
        num_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        width = self.chunk_width or max(
            _SPREAD_INTERVAL / int(num_partitions), timedelta(minutes=1)
        )
        return df.withColumn("_chunk", time_bucket(self.order[0], width))

    def _window(self, partition_col: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, partition_col).orderBy(
            *map(desc if self.backwards else asc, self.order)
        )

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of ``columns`` from the preceding row; null for the first row of each key."""
        values = struct(*columns)
        chunk_window = self._window("_chunk")
        lagged = self.with_chunk(df).withColumns(
            {
                "previous": lag(values).over(chunk_window),
                "_lane": lead("_chunk").over(chunk_window),
            }
        )
        # Each chunk's first and last rows get a null ``_lane``, so they share a window partition and lag crosses chunks.
        with_boundaries = lagged.withColumn(
            "_lane", when(isnotnull("previous"), col("_lane"))
        )
        previous = coalesce("previous", lag(values).over(self._window("_lane")))
        return with_boundaries.withColumn("previous", previous).drop("_chunk", "_lane")

    def with_running(
        self, df: DataFrame, aggregates: Mapping[str, tuple[Callable, ColumnOrName]]
    ) -> DataFrame:
        """Add running aggregates per key, covering all rows up to and including the current row.

        ``aggregates`` maps each output column name to a function (``F.sum``, ``F.min`` or ``F.max``) and its input.
        """
        chunk_window = self._window("_chunk")
        running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
        partial_aggs = self.with_chunk(df).withColumns(
            {
                name: agg_func(value).over(running_window)
                for name, (agg_func, value) in aggregates.items()
            }
            | {"_lane": lead("_chunk").over(chunk_window)}
        )
        # Each chunk's last row (null ``_lane``) holds the chunk total and receives the carry from preceding chunks.
        agg_funcs = {name: agg_func for name, (agg_func, _) in aggregates.items()}
        carry_window = self._window("_lane").rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = {
            f"_carry_{name}": when(isnull("_lane"), f(name).over(carry_window))
            for name, f in agg_funcs.items()
        }
        full_chunk_window = Window.partitionBy(*self.keys, "_chunk")
        totals = {
            name: _COMBINERS[agg_func](
                col(name), F.max(f"_carry_{name}").over(full_chunk_window)
            )
            for name, agg_func in agg_funcs.items()
        }
        return (
            partial_aggs.withColumns(carry_cols)
            .withColumns(totals)
            .drop("_chunk", "_lane", *carry_cols)
        )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number following the total order ``order_by``; also return the row count.

    Each range partition is numbered locally, then offset using the per-partition counts. The partitions are
    materialized in between, because recomputing them could produce different range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "numbered"
    )
    # The ID holds the partition ID in its upper bits and the row index within the partition in its lower 33 bits.
    partition_id = shiftright("_id", 33).cast("int")
    row_index = col("_id").bitwiseAND((1 << 33) - 1)
    counts = dict(materialized.groupBy(partition_id).count().collect())
    *offsets, total = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0) + 1)), initial=0
    )
    offset = get(expr(f"array({', '.join(f'{n}L' for n in offsets)})"), partition_id)
    return (
        materialized.withColumn(output_col, offset + row_index + 1).drop("_id"),
        total,
    )
