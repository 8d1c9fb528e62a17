"""Time-partitioned history for incremental jobs, so that each load reads only the periods it affects."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, hour, unix_date
from pyspark.sql.types import StructType

from zonesift.functions.times import day_of
from zonesift.functions.values import ColumnOrName
from zonesift.schemas import conform_to_schema, extend_schema
from zonesift.sources.files import list_child_names


def to_epoch_day(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to the number of days since 1970-01-01."""
    return unix_date(day_of(timestamp))


def expand_days(days: Iterable[int], before: int, after: int) -> list[int]:
    """Return the sorted, distinct epoch days from ``before`` days before to ``after`` days after each given day."""
    return sorted(
        {day + offset for day in days for offset in range(-before, after + 1)}
    )


@dataclass(frozen=True)
class HistoryTable:
    """A table partitioned by the day of its non-null ``stamp`` column. A period is a day, or an hour if ``hourly``.

    Re-adding rows appends duplicates, so a job that counts distinct rows can safely rerun any load.
    """

    spark: SparkSession
    path: str
    schema: StructType
    stamp: str
    hourly: bool = False

    @property
    def period(self) -> Column:
        """A row's epoch day, or its epoch hour if ``hourly``."""
        return (
            to_epoch_day(self.stamp) * 24 + hour(self.stamp)
            if self.hourly
            else to_epoch_day(self.stamp)
        )

    def days(self) -> set[int]:
        """Return the epoch days that have a partition, without opening any files."""
        return {
            int(name.removeprefix("day="))
            for name in list_child_names(self.spark, self.path, "day=*[0-9]")
        }

    def add(self, df: DataFrame, distinct: bool = True) -> list[int]:
        """Append the rows and return the affected periods.

        Deduplicating with ``distinct`` costs a second shuffle, which is worthwhile when there are many duplicates.
        """
        observation = Observation()
        time_columns = {"day": to_epoch_day(self.stamp), "period": self.period}
        conformed_df = conform_to_schema(df, self.schema)
        output_df = (conformed_df.distinct() if distinct else conformed_df).withColumns(
            time_columns
        )
        observed_df = output_df.hint("rebalance", "day").observe(
            observation, collect_set("period").alias("periods")
        )
        # Sort by period so that reads can use Parquet page statistics to skip the other hours of the day.
        observed_df.sortWithinPartitions("day", "period").write.mode(
            "append"
        ).partitionBy("day").parquet(self.path)
        return [*observation.get["periods"]]

    def read(self, periods: Iterable[int]) -> DataFrame:
        """Read the rows for the given periods, listing and scanning only the matching day partitions."""
        periods = sorted(periods)
        partitions = {
            f"day={period // 24 if self.hourly else period}" for period in periods
        }
        paths = [
            f"{self.path}/{name}"
            for name in list_child_names(self.spark, self.path, "day=*")
            if name in partitions
        ]
        reader = self.spark.read.schema(
            extend_schema(self.schema, "period:int")
        ).option("recursiveFileLookup", True)
        return (
            reader.parquet(*paths)
            .filter(f"period IN ({', '.join(map(str, periods)) or 'NULL'})")
            .drop("period")
        )
