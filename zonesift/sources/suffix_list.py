"""Reader for the Public Suffix List in its published text format."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    pandas_udf,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import StringType

_PRIVATE_SECTION_MARKER = "// ===BEGIN PRIVATE DOMAINS==="


@pandas_udf(StringType())
def _to_punycode(names: pd.Series) -> pd.Series:
    def encode_label(label: str) -> str:
        return label if label.isascii() else "xn--" + label.encode("punycode").decode()

    return names.map(lambda name: ".".join(map(encode_label, name.split("."))))


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Parse the suffix list file (a few hundred kilobytes) into ``rule``, ``kind`` and ``is_private`` columns.

    Non-ASCII rules are also emitted in Punycode, the encoding DNS uses for such names.
    """
    raw_df = spark.read.text(path, wholetext=True)
    sections_df = raw_df.select(
        posexplode(split("value", _PRIVATE_SECTION_MARKER)).alias("section", "text")
    )
    entries = explode(regexp_extract_all("text", lit(r"(?m)^(?!//)\S+"), 0))
    entry = col("entry")
    rules_df = sections_df.select("section", entries.alias("entry")).select(
        regexp_replace(entry, r"\A(!|\*\.)", "").alias("rule"),
        when(entry.startswith("!"), "exception")
        .when(entry.startswith("*."), "wildcard")
        .otherwise("exact")
        .alias("kind"),
        (col("section") > 0).alias("is_private"),
    )
    rule_variants = array_distinct(array("rule", "encoded"))
    return rules_df.withColumn("encoded", _to_punycode("rule")).select(
        explode(rule_variants).alias("rule"), "kind", "is_private"
    )
