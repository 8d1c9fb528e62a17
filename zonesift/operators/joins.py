"""Join helpers for skewed keys."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, greatest

from zonesift.sources.files import get_total_bytes

BROADCAST_BYTES = 16 << 20
_BROADCAST_FILES = 64


def is_broadcastable(table: DataFrame, growth: int = 1) -> bool:
    """Return whether the table's input file size times ``growth`` is small enough to broadcast. Runs no Spark job."""
    files = table.inputFiles()
    if not 0 < len(files) <= _BROADCAST_FILES:
        return False
    return (
        growth * get_total_bytes(table.sparkSession, map(unquote, files))
        <= BROADCAST_BYTES
    )


def broadcast_if_small(
    lookup: DataFrame, source: DataFrame, growth: int = 1
) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if its ``source`` is small; otherwise fall back to a shuffle join.

    ``growth`` is the maximum size of the lookup as a multiple of its source. Spark's size estimate misses this
    growth, so when it exceeds 1 the fallback uses a sort-merge hint to prevent an automatic broadcast.
    """
    if is_broadcastable(source, growth):
        return broadcast(lookup)
    return lookup.hint("merge") if growth > 1 else lookup


def allow_skew_split(df: DataFrame, *keys: str) -> DataFrame:
    """Hide the existing partitioning from the planner by wrapping ``keys`` in a no-op expression.

    Adaptive query execution splits skewed join partitions only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A lookup that was just grouped by the keys breaks
    the first condition, and a later grouping by them breaks the second. Broadcast joins are not affected.
    """
    return df.withColumns({key: greatest(key, key) for key in keys})


def skew_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join on keys that may be skewed in ``df``, using a broadcast or a shuffle that splits skewed partitions."""
    return allow_skew_split(
        df.join(allow_skew_split(lookup, *keys), list(keys), how), *keys
    )
