"""Parse feed lines and extract the domain names to scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, substring_index, when
from pyspark.sql.types import StructType

from zonesift.functions import feed_lines
from zonesift.functions.names import normalize_name
from zonesift.functions.values import with_pushdown_barrier
from zonesift.operators.ordered import number_rows
from zonesift.schemas import FEED_SCHEMA


def classify_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Parse and classify each ``line``, returning the ``keep`` columns, ``state`` and the ``schema`` columns.

    ``state`` is ``valid``, ``blank`` or ``bad``. The schema columns are populated only for valid lines.
    """
    with_fields = lines.withColumn(
        "_fields", with_pushdown_barrier(feed_lines.split_fields("line", schema.names))
    )
    state = when(feed_lines.has_fields("_fields"), "valid").when(
        feed_lines.is_blank("line"), "blank"
    )
    field_cols = (
        feed_lines.field("_fields", position).alias(name)
        for position, name in enumerate(schema.names, 1)
    )
    return with_fields.select(*keep, state.otherwise("bad").alias("state"), *field_cols)


def parse_feed(
    lines: DataFrame,
    schema: StructType = FEED_SCHEMA,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Parse each valid ``line`` into a row with the ``keep`` columns followed by the ``schema`` columns.

    Blank lines are skipped. Any malformed line is dropped, or fails the job if ``strict`` is set.
    The error message includes only the first field, because the others may contain contact details.
    """
    on_malformed = (
        "raise_error('malformed feed line for ' || _start)" if strict else "false"
    )
    classified = classify_lines(
        lines.withColumn("_start", substring_index("line", ";", 1)),
        schema,
        [*keep, "_start"],
    )
    return classified.filter(
        f"IF(state = 'bad', {on_malformed}, state = 'valid')"
    ).drop("state", "_start")


def with_normalized_domain(df: DataFrame) -> DataFrame:
    """Normalize the ``domain`` column."""
    return df.withColumn("domain", with_pushdown_barrier(normalize_name("domain")))


def filter_nonempty_domains(df: DataFrame) -> DataFrame:
    """Normalize ``domain`` and keep the rows where it is non-empty."""
    return with_normalized_domain(df).filter("domain != ''")


def distinct_domains(df: DataFrame) -> DataFrame:
    """Return the distinct, non-empty normalized ``domain`` values."""
    return filter_nonempty_domains(df.select("domain")).distinct()


def assign_slices(df: DataFrame, order_by: Sequence[str], num_slices: int) -> DataFrame:
    """Add ``slice_no``, splitting the ordered rows into equal contiguous slices. The last slice gets the remainder."""
    if num_slices < 1:
        raise ValueError("there must be at least one slice")
    numbered, row_count = number_rows(df, order_by, "_number")
    slice_no = expr(
        f"int(least((_number - 1) DIV nullif({row_count // num_slices}, 0) + 1, {num_slices}))"
    )
    return numbered.withColumn("slice_no", slice_no).drop("_number")
