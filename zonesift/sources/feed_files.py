"""Readers for the domain feed's landed text files."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

FEED_DATE_PARTITION_PATTERN = r"/feed_date=(\d{4}-\d\d-\d\d)/"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into ``file_name``, ``position`` and ``line`` columns, plus any partition columns.

    Large files are split across tasks, so ``position`` is a sort key within a file, not a line number.
    Use ``archives.read_zipped_lines`` for zipped files.
    """
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    lines = spark.read.text(path).withColumns(
        {"file_name": col("_metadata.file_name"), "position": position}
    )
    return lines.withColumnRenamed("value", "line")


def list_feed_dates(lines: DataFrame) -> set[date]:
    """Return the ``feed_date`` partition values of the DataFrame's input files, including empty files."""
    return {
        date.fromisoformat(day)
        for path in lines.inputFiles()
        for day in re.findall(FEED_DATE_PARTITION_PATTERN, path)
    }
