"""Reports for maintaining the lookup tables: entry usage and conflicting keys."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, isnotnull, lit


def with_usage_count(
    entries: DataFrame, key: str, current: DataFrame, join_column: str
) -> DataFrame:
    """Add a ``domains`` column counting the profiles whose ``join_column`` matches each lookup entry's key."""
    usage_counts = current.groupBy(col(join_column).alias(key)).count()
    return entries.join(usage_counts, key, "left").selectExpr(
        *entries.columns, "coalesce(count, 0) AS domains"
    )


def lookup_conflicts(
    lookups: dict[str, tuple[DataFrame, str]], current: DataFrame
) -> DataFrame:
    """Find duplicate keys in each lookup table and count their distinct values and affected domains.

    ``lookups`` maps each table name to its DataFrame (key column first) and the profile column it joins on.
    """

    def select_entries(name: str, lookup: DataFrame, join_column: str) -> DataFrame:
        key, *value_columns = lookup.columns
        return lookup.filter(isnotnull(key)).select(
            lit(name).alias("lookup"),
            lit(join_column).alias("joined_on"),
            col(key).alias("lookup_key"),
            array(*(col(column).cast("string") for column in value_columns)).alias(
                "variant"
            ),
        )

    all_entries = reduce(
        DataFrame.union,
        (select_entries(name, *source) for name, source in lookups.items()),
    )
    counts = all_entries.groupBy("lookup", "joined_on", "lookup_key").agg(
        count("*").alias("entries"), count_distinct("variant").alias("variants")
    )
    join_keys = current.unpivot(
        [],
        sorted({column for _, column in lookups.values()}),
        "joined_on",
        "lookup_key",
    )
    duplicates = counts.filter("entries > 1").join(
        join_keys.groupBy(*join_keys.columns).count(), join_keys.columns, "left"
    )
    return duplicates.selectExpr(
        "lookup",
        "lookup_key",
        "entries",
        "variants",
        "coalesce(count, 0) AS domains_affected",
    )
