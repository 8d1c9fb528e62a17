"""Queries over the resolver log, which has one row per returned record or failed lookup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    isnotnull,
    rank,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from zonesift.functions.records import record_host, parse_txt_record
from zonesift.operators.dedup import latest_per_key
from zonesift.operators.joins import skew_join
from zonesift.operators.screen import bloom_prefilter
from zonesift.schemas import parse_schema

QUESTION_KEY = ("qname", "qtype")
# Lead with a hash: Spark's fast sort uses the first key's 8-byte prefix, which names often share (www., _dmarc.).
_HASHED_QUESTION_KEY = ("_hash", *QUESTION_KEY)
LOOKUP_KEY = ("lookup_id", *QUESTION_KEY, "asked_at")
LOOKUP_RECENCY = ("asked_at", "lookup_id")

OBSERVATION_SCHEMA = parse_schema("lookup_id qname qtype asked_at value")
OBSERVATION_STATS_SCHEMA = parse_schema(
    "qname qtype value first_seen:timestamp last_seen:timestamp lookups:long last_lookup_id:long"
)


def filter_record_rows(log: DataFrame, *qtypes: str) -> DataFrame:
    """Return the log rows that contain a DNS record, optionally restricted to ``qtypes``."""
    records = log.filter("status = 'ok' AND rdata IS NOT NULL")
    return records.filter(col("qtype").isin(*qtypes)) if qtypes else records


def answered_lookups(log: DataFrame, *qtypes: str) -> DataFrame:
    """Return one row per answered lookup, with its ``records`` in response order.

    Each group is a single DNS response, so it stays small even if one name dominates the log, and duplicates
    are removed before the shuffle. The aggregation sorts the rows, which is cheapest with the ID as the first key.
    """
    records = expr("sort_array(collect_set(struct(pos, rdata))).rdata AS records")
    return filter_record_rows(log, *qtypes).groupBy(*LOOKUP_KEY).agg(records)


def latest_answers(log: DataFrame, *qtypes: str) -> DataFrame:
    """Return the ``records`` of the latest answered lookup for each question."""
    return latest_per_key(
        answered_lookups(log, *qtypes), QUESTION_KEY, *LOOKUP_RECENCY
    ).drop(*LOOKUP_RECENCY)


def _with_question_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("_hash", xxhash64(*QUESTION_KEY))


def _latest_outcomes(log: DataFrame) -> DataFrame:
    """Return each question's latest answer, or its latest failure if it has no answer.

    Uses a single shuffle in which each task sends only one lookup per question.
    """
    is_ok = col("status") == "ok"
    priority_window = Window.partitionBy(*_HASHED_QUESTION_KEY).orderBy(
        is_ok.desc(), *map(desc, LOOKUP_RECENCY)
    )
    candidates = _with_question_hash(log.filter(~is_ok | (is_ok & isnotnull("rdata"))))
    latest_lookups = candidates.withColumn(
        "_place", rank().over(priority_window)
    ).filter("_place = 1")
    record_window = Window.partitionBy(*_HASHED_QUESTION_KEY).orderBy("pos")
    unbounded_window = record_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_set = collect_set(when(is_ok, struct("pos", "rdata"))).over(unbounded_window)
    collected = latest_lookups.withColumns(
        {"_returned": record_set, "_place": row_number().over(record_window)}
    )
    records = when(is_ok, sort_array("_returned")["rdata"]).alias("records")
    return collected.filter("_place = 1").select(
        *_HASHED_QUESTION_KEY, records, "status"
    )


def with_logged_outcomes(questions: DataFrame, log: DataFrame) -> DataFrame:
    """Add each question's latest ``records`` or, if it has no answer, the ``status`` of its latest failure.

    Both are null for questions missing from the log. A Bloom filter drops unrelated lookups during the log scan,
    so sort and shuffle costs scale with the requested questions. ``questions`` is read several times and should be
    materialized, as it is when a scan passes logged outcomes to its resolver.
    """
    outcomes = _latest_outcomes(bloom_prefilter(log, questions.select(*QUESTION_KEY)))
    return (
        _with_question_hash(questions)
        .join(outcomes, [*_HASHED_QUESTION_KEY], "left")
        .drop("_hash")
    )


def answers_of_type(
    log: DataFrame, qtype: str, name_col: str = "qname", records_col: str = "records"
) -> DataFrame:
    """Return the latest answers for one record type as the columns ``name_col`` and ``records_col``."""
    return (
        latest_answers(log, qtype)
        .select("qname", "records")
        .toDF(name_col, records_col)
    )


def extract_observations(log: DataFrame) -> DataFrame:
    """Return each record's lookup key and ``value``: its target host, parsed TXT text or raw ``rdata``."""
    qtype = col("qtype")
    value = when(qtype.isin("NS", "CNAME", "PTR", "MX"), record_host("rdata")).when(
        qtype == "TXT", parse_txt_record("rdata")
    )
    return filter_record_rows(log).select(
        *LOOKUP_KEY, value.otherwise(col("rdata")).alias("value")
    )


def aggregate_observations(observations: DataFrame) -> DataFrame:
    """Compute the first and last seen times and the lookup count for each question and value.

    ``observations`` must be deduplicated and may be a streaming DataFrame.
    """
    stats = observations.groupBy(*QUESTION_KEY, "value").agg(
        F.min("asked_at").alias("first_seen"),
        F.max(struct(*LOOKUP_RECENCY)).alias("last"),
        count("*").alias("lookups"),
    )
    last_lookup_cols = {
        "last_seen": col("last.asked_at"),
        "last_lookup_id": col("last.lookup_id"),
    }
    return stats.withColumns(last_lookup_cols).select(*OBSERVATION_STATS_SCHEMA.names)


def flag_current_values(stats: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true if the question's latest lookup returned the value.

    ``stats`` must include all values for each question it contains.
    """
    last_lookup = struct("last_seen", "last_lookup_id")
    joined = skew_join(
        stats,
        stats.groupBy(*QUESTION_KEY).agg(F.max(last_lookup).alias("latest")),
        *QUESTION_KEY
    )
    return joined.withColumn("is_current", last_lookup == col("latest")).drop(
        "last_lookup_id", "latest"
    )
