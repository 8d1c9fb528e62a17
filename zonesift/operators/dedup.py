"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number

from zonesift.functions.values import ColumnOrName

# Columns that order a domain's scans from oldest to newest.
PROFILE_RECENCY = ("refresh_date", "profile_id")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle (a partial ``WindowGroupLimit``, for ``n``
    up to 1,000), so even a heavily skewed key shuffles only ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key. Like ``top_n_per_key``, this is safe for skewed keys."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *recency_cols: ColumnOrName
) -> DataFrame:
    """Return the latest row per key by ``recency_cols``, treating nulls as oldest."""
    return first_per_key(df, keys, *map(desc, recency_cols))


def dedup_domains(df: DataFrame) -> DataFrame:
    """Deduplicate a table without IDs by domain. The result does not depend on partitioning.

    Keeps the latest ``refresh_date``, breaking ties by earliest ``create_date``, then the other columns ascending.
    """
    tiebreak_cols = [
        name for name in df.columns if name not in ("domain", "refresh_date")
    ]
    tiebreak_cols.sort(key=lambda name: name != "create_date")
    return first_per_key(
        df, ["domain"], desc("refresh_date"), *map(asc_nulls_last, tiebreak_cols)
    )


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each domain, breaking ties in favor of the one written last."""
    if "profile_id" not in profiles.columns:
        return dedup_domains(profiles)
    return latest_per_key(profiles, ["domain"], *PROFILE_RECENCY)
