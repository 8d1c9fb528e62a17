from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, create_map, lit

from tests.llm.corpus import table
from tests.support import collect_rows
from zonesift.llm.rows import deduplicate_by_key, repeat_rows


@pytest.mark.parametrize("texts", [*permutations("abc")])
def test_deduplication_is_independent_of_row_order(spark, texts):
    input_df = table(
        spark,
        "key long, rows long, text string",
        [*((1, 3, text) for text in texts), (2, 1, None)],
    )
    with_map_column_df = input_df.coalesce(1).withColumn(
        "tags", create_map(lit("text"), "text")
    )
    deduplicated_df = deduplicate_by_key(with_map_column_df, ["key"], "rows")
    assert collect_rows(deduplicated_df, "key", "text", "tags.text") == [
        (1, "a", "a"),
        (2, None, None),
    ]


def test_repeat_rows_assigns_contiguous_indexes_for_any_count(spark):
    repeated_df = repeat_rows(
        table(spark, "times long", [None, 0, 1, 10_000, 25_001]), "times", "number"
    )
    counts_df = repeated_df.groupBy("times").agg(
        count("*"), count_distinct("number"), F.max("number") + 1
    )
    assert collect_rows(counts_df) == [(times,) * 4 for times in (1, 10_000, 25_001)]
