"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table of 64-bit words.

Each name sets six bits in one word, so building takes one aggregation and probing takes one join; no node has to
hold the whole filter. At four names per word it uses three bytes per name, with a false positive rate of about
0.4% and no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
)

from zonesift.functions.values import is_true
from zonesift.operators.joins import skew_join
from zonesift.schemas import conform_to_schema
from zonesift.sources.scratch import materialize, materialize_and_count

_NAMES_PER_WORD = 4
_SPARE_WORDS = 128
_BITS_PER_NAME = 6
_WORDS_PER_FILE = 1 << 22
_ROW_COUNT = "row_count"

# Maximum size, in words, of a filter that is sent to every task (8 MB).
MAX_TRAVELLING_WORDS = 1 << 20


def _word_index(num_words: int, keys: Sequence[str] = ("domain",)) -> Column:
    return pmod(xxhash64(*keys), lit(num_words)).cast("int")


def _bits(keys: Sequence[str] = ("domain",)) -> Column:
    hash_sql = f"xxhash64(1, {', '.join(keys)})"
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
            for n in range(_BITS_PER_NAME)
        )
    )


def build_bloom_filter(members: DataFrame, member_count: int) -> DataFrame:
    """Build a Bloom filter for ``member_count`` distinct ``domain`` values, partitioned into files of up to 50 MB.

    Each row has a ``word_no``, its ``bits`` and the total number of ``words`` in the filter.
    """
    num_words = member_count // _NAMES_PER_WORD + _SPARE_WORDS
    filter_words = members.groupBy(_word_index(num_words).alias("word_no")).agg(
        bit_or(_bits()).alias("bits")
    )
    return filter_words.withColumn("words", lit(num_words)).repartition(
        num_words // _WORDS_PER_FILE + 1, "word_no"
    )


def apply_bloom_filter(names: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a ``suspect`` flag indicating whether the filter might contain the ``domain``."""
    size_row = bloom_filter.select("words").first()
    if size_row is None:
        return names.withColumn("suspect", lit(False))
    joined = names.withColumn("word_no", _word_index(size_row.words)).join(
        bloom_filter, "word_no", "left"
    )
    return joined.select(
        *names.columns,
        is_true(col("bits").bitwiseAND(_bits()) == _bits()).alias("suspect"),
    )


def _bloom_might_contain(members: DataFrame, member_count: int) -> Column:
    """Build a membership predicate on the members' columns. A scalar subquery sends the filter array to every task."""
    keys = members.columns
    num_words = min(member_count + _SPARE_WORDS, MAX_TRAVELLING_WORDS)
    zero_words = members.sparkSession.range(num_words).selectExpr(
        "int(id) AS word_no", "0L AS bits"
    )
    bitmasks = zero_words.union(
        members.select(_word_index(num_words, keys), _bits(keys))
    )
    filter_words = bitmasks.groupBy("word_no").agg(bit_or("bits").alias("bits"))
    bloom_filter = materialize(
        filter_words.agg(
            expr("sort_array(collect_list(struct(word_no, bits))).bits AS words")
        ),
        "filter",
    )
    return (
        bitwise_not(
            get(bloom_filter.scalar(), _word_index(num_words, keys))
        ).bitwiseAND(_bits(keys))
        == 0
    )


def with_row_count(df: DataFrame, key: str, count: int) -> DataFrame:
    """Record the row count in the first key column's metadata. It is used only to size a Bloom filter."""
    return df.withMetadata(key, {_ROW_COUNT: count})


def bloom_prefilter(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the ``bloom_semi_join`` rows plus some false positives, without shuffling ``df``. Use before an exact join.

    ``wanted`` should be materialized. It is scanned once if annotated by ``with_row_count``, and twice otherwise.
    """
    members = conform_to_schema(wanted, df.select(*wanted.columns).schema)
    count = wanted.schema[0].metadata.get(_ROW_COUNT) or members.count()
    return df.filter(_bloom_might_contain(members, count // _NAMES_PER_WORD))


def bloom_semi_join(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Perform an exact semi-join on all columns of ``wanted``, optimized for selecting a few rows from a large table.

    A Bloom filter on the join keys drops nearly all non-matching rows at scan time, so the shuffle scales with the
    result rather than the table. The filter size is capped, so false positives increase beyond a few million keys.
    """
    keys = wanted.columns
    members, count = materialize_and_count(
        conform_to_schema(wanted, df.select(*keys).schema).distinct(), "wanted"
    )
    candidates = df.filter(_bloom_might_contain(members, count))
    return skew_join(candidates, members, *keys, how="left_semi").select(df.columns)
