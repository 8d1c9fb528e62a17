"""Range joins between integer IP addresses and network ranges, which may be nested, overlapping or duplicated.

Spark plans a plain BETWEEN join as a nested loop join, so every join here is an equi-join on an address prefix.
A range table has ``range_id``, inclusive ``start_int`` and ``end_int``, ``isp`` and ``isp_country``. The owner
of an address is the narrowest range that contains it, with ties broken by the lowest ``range_id``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, row_number, struct, when

from zonesift.functions.values import is_true
from zonesift.operators.joins import broadcast_if_small, skew_join
from zonesift.sources.scratch import materialize

_OWNER_COLUMNS = ("range_id", "isp", "isp_country")

# Owners are resolved within each /8 region. The resulting intervals are then exploded into /16 buckets, so that
# joining on the bucket leaves only a few candidate intervals per address.
_REGION_BITS = 24
_BUCKET_BITS = 16

# A CIDR block contains 2^bits addresses. Its join key is its index among blocks of that size, with the size appended.
_EXPLODE_BLOCK_SIZES_SQL = "explode(sequence(0, 32)) AS _bits"
_BLOCK_KEY_SQL = "shiftleft({index}, 6) + _bits AS _block"
# Most ranges are a single block. If all are unaligned, they share their large blocks and average about this many each.
_BLOCKS_PER_RANGE = 32


def _filter_valid_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.filter("start_int <= end_int")


def _split_into_cidr_blocks(ranges: DataFrame) -> DataFrame:
    """Split each range into a minimal set of CIDR blocks, with at most two of each size."""
    exploded = _filter_valid_ranges(ranges).selectExpr(
        "*", "end_int - start_int AS _width", _EXPLODE_BLOCK_SIZES_SQL
    )
    block_bounds = exploded.selectExpr(
        "*",
        "shiftright(start_int - 1, _bits) + 1 AS first",
        "shiftright(end_int + 1, _bits) - 1 AS last",
    )
    # Blocks within a range merge pairwise into larger ones, except an odd-indexed first and an even-indexed last block.
    unpaired_sql = "array(IF(first & 1 = 1, first, NULL), IF(last & 1 = 0, last, NULL))"
    blocks = (
        block_bounds.filter("first <= last")
        .selectExpr("*", f"explode({unpaired_sql}) AS index")
        .filter("index IS NOT NULL")
    )
    return blocks.selectExpr(
        _BLOCK_KEY_SQL.format(index="index"), "_width", *_OWNER_COLUMNS
    )


def _with_enclosing_blocks(df: DataFrame, ip_col: str) -> DataFrame:
    exploded = df.selectExpr("*", _EXPLODE_BLOCK_SIZES_SQL)
    return exploded.selectExpr(
        "*", _BLOCK_KEY_SQL.format(index=f"shiftright({ip_col}, _bits)")
    )


def _explode_by_bucket(intervals: DataFrame, bucket_col: str, bits: int) -> DataFrame:
    """Explode each interval into one row per aligned bucket of 2^bits addresses that it overlaps."""
    buckets_sql = (
        f"sequence(shiftright(start_int, {bits}), shiftright(end_int, {bits}))"
    )
    return intervals.selectExpr("*", f"explode({buckets_sql}) AS {bucket_col}")


def _build_disjoint_intervals(ranges: DataFrame) -> DataFrame:
    """Build disjoint intervals and their owners within each region: at most two per range, plus one per region.

    The owner can change only at a range boundary. Each boundary resolves its owner from the top-ranked
    range of each enclosing block, so the cost stays linear regardless of nesting depth.
    """
    block_owners = (
        _split_into_cidr_blocks(ranges)
        .groupBy("_block")
        .agg(F.min(struct("_width", *_OWNER_COLUMNS)).alias("owner"))
    )
    block_owners = broadcast_if_small(block_owners, ranges, _BLOCKS_PER_RANGE)
    boundaries_sql = (
        f"array(greatest(start_int, shiftleft(_region, {_REGION_BITS})), end_int + 1)"
    )
    boundaries = (
        _explode_by_bucket(_filter_valid_ranges(ranges), "_region", _REGION_BITS)
        .selectExpr("_region", f"explode({boundaries_sql}) AS start_int")
        .filter(f"shiftright(start_int, {_REGION_BITS}) = _region")
        .repartition("_region")
    )
    owners = (
        skew_join(
            _with_enclosing_blocks(boundaries, "start_int"), block_owners, "_block"
        )
        .filter("owner IS NOT NULL OR _bits = 0")
        .groupBy("_region", "start_int")
        .agg(F.min("owner").alias("owner"))
    )
    next_boundary = lead("start_int").over(
        Window.partitionBy("_region").orderBy("start_int")
    )
    end = coalesce(next_boundary, expr(f"shiftleft(_region + 1, {_REGION_BITS})")) - 1
    intervals = owners.select(
        "_region",
        "start_int",
        end.alias("end_int"),
        *(f"owner.{name}" for name in _OWNER_COLUMNS),
    )
    return intervals.filter("range_id IS NOT NULL")


def _merge_adjacent_intervals(pieces: DataFrame, partition_col: str) -> DataFrame:
    """Merge adjacent intervals that have the same owner and ``partition_col`` value."""
    # Gaps and islands: across contiguous intervals, the end address minus the cumulative length is constant.
    window = Window.partitionBy(partition_col).orderBy("range_id", "start_int")
    run_id = col("end_int") - F.sum(expr("end_int - start_int + 1")).over(window)
    runs = pieces.withColumn("run", run_id).groupBy(
        partition_col, *_OWNER_COLUMNS, "run"
    )
    return runs.agg(
        F.min("start_int").alias("start_int"), F.max("end_int").alias("end_int")
    )


def flatten_ranges(ranges: DataFrame) -> DataFrame:
    """Flatten ranges into disjoint intervals, with one row per maximal run of addresses with the same owner."""
    region_intervals = _merge_adjacent_intervals(
        _build_disjoint_intervals(ranges), "_region"
    )
    # Only the two intervals at a region's boundaries can extend into another region. They merge in the null partition.
    is_interior = expr(
        f"shiftright(start_int - 1, {_REGION_BITS}) = shiftright(end_int + 1, {_REGION_BITS})"
    )
    keyed_intervals = region_intervals.withColumn(
        "lane", when(is_interior, col("_region"))
    )
    return _merge_adjacent_intervals(keyed_intervals, "lane").select(
        "start_int", "end_int", *_OWNER_COLUMNS
    )


def build_owner_intervals(ranges: DataFrame) -> DataFrame:
    """Build disjoint intervals and their owners, keyed by ``_bucket``. Persist these if the ranges are joined often."""
    intervals = _explode_by_bucket(
        _build_disjoint_intervals(ranges), "_bucket", _BUCKET_BITS
    )
    return intervals.selectExpr(
        "_bucket", "start_int AS _start", "end_int AS _end", *_OWNER_COLUMNS
    )


def join_owner_range(
    df: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip_int",
    pieces: DataFrame | None = None,
) -> DataFrame:
    """Add the ``range_id``, ``isp`` and ``isp_country`` of the range that owns each row's address, if any.

    ``pieces`` optionally supplies the persisted result of ``build_owner_intervals`` for these ranges.
    """
    lookup = (
        broadcast_if_small(build_owner_intervals(ranges), ranges)
        if pieces is None
        else broadcast_if_small(pieces, pieces)
    )
    join_condition = expr(
        f"_bucket = shiftright({ip_col}, {_BUCKET_BITS}) AND {ip_col} >= _start AND {ip_col} <= _end"
    )
    return df.join(lookup, join_condition, "left").drop("_bucket", "_start", "_end")


def join_containing_ranges(
    df: DataFrame, ranges: DataFrame, ip_col: str = "ip_int"
) -> DataFrame:
    """Left join each row to every range that contains its address; ``is_owner`` flags the owning range.

    Each distinct address is matched once. Joining on its enclosing blocks produces no false positives, regardless
    of how many ranges fall within one network.
    """
    # Materialize so that the broadcast decision uses the size of the blocks rather than the much smaller range table.
    blocks = materialize(_split_into_cidr_blocks(ranges), "blocks")
    containing_ranges = _with_enclosing_blocks(
        df.select(ip_col).distinct(), ip_col
    ).join(blocks, "_block")
    is_owner = (
        row_number().over(Window.partitionBy(ip_col).orderBy("_width", "range_id")) == 1
    )
    matches = skew_join(
        df,
        containing_ranges.select(ip_col, *_OWNER_COLUMNS, is_owner.alias("is_owner")),
        ip_col,
    )
    return matches.select(
        *df.columns, *_OWNER_COLUMNS, is_true("is_owner").alias("is_owner")
    )
