"""DNS scan jobs: resolve the feed's domains, then build and store profiles from the answers."""

import logging
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from zonesift.functions.times import timestamp_literal
from zonesift.operators.answers import QUESTION_KEY, latest_answers
from zonesift.operators.feed import distinct_domains
from zonesift.operators.network import (
    Pace,
    Resolver,
    prepare_service_requests,
    resolve_questions,
)
from zonesift.operators.profiles import (
    LAYOUTS,
    ScanLayout,
    profile_domains,
    profile_feed_rows,
    required_roles,
    unify_layouts,
)
from zonesift.operators.questions import (
    FOLLOW_UP_TYPES,
    FOLLOW_UP_TRIGGER_TYPES,
    INITIAL_ROLES,
    ROLES,
    build_follow_up_questions,
    build_initial_questions,
)
from zonesift.operators.screen import with_row_count
from zonesift.operators.suffixes import SuffixRules
from zonesift.plans.batches import iter_batches
from zonesift.schemas import DNS_ANSWERS_SCHEMA, DNS_PROFILES_SCHEMA, extend_schema
from zonesift.sources.arrow import Codec, read_arrow_shards, write_arrow_shards
from zonesift.sources.parquet import AppendOnlyTable, write_parquet
from zonesift.sources.scratch import materialize, materialize_and_count
from zonesift.sources.shards import read_shards

logger = logging.getLogger(__name__)

LayoutName = Literal["clean", "daily", "refresh"]

DOMAINS_PER_SECOND = 100
DOMAINS_PER_BATCH = 50_000
DNS_QUERY_RATE_LIMIT = Pace.of(DOMAINS_PER_SECOND * len(INITIAL_ROLES))
DNS_QUERIES_PER_BATCH = DOMAINS_PER_BATCH * len(INITIAL_ROLES)


class ScanResult(NamedTuple):
    """A scan's stored resolver ``log`` and its ``answers``, which are cheap to filter by record type."""

    log: DataFrame
    answers: DataFrame


def resolve_and_store(
    questions: DataFrame,
    output: str,
    resolver: Resolver,
    rate_limit: Pace = DNS_QUERY_RATE_LIMIT,
    batch_size: int | None = DNS_QUERIES_PER_BATCH,
    qtypes: set[str] | None = None,
) -> DataFrame:
    """Resolve each distinct DNS question not yet in the log, appending answers and failures in batches.

    The log is partitioned by record type so readers can prune the types they do not need. The partition column is a
    copy of ``qtype``, so the original stays in the data files for streaming readers. Pass all the question types as
    ``qtypes`` to avoid an extra pass over the questions. Returns all stored answers.
    """
    log = AppendOnlyTable(
        questions.sparkSession,
        output,
        extend_schema(DNS_ANSWERS_SCHEMA, "type"),
        QUESTION_KEY,
        partition="type",
    )
    partition_cols = {"type": col("qtype")}
    new_questions, question_count = materialize_and_count(
        log.unseen(questions.withColumns(partition_cols), qtypes), "due"
    )
    pending, resolver = prepare_service_requests(
        with_row_count(new_questions, "qname", question_count), resolver
    )
    for batch in iter_batches(pending, "qname", batch_size, question_count):
        answers = resolve_questions(batch, resolver, rate_limit)
        rows_written = log.append(
            answers.withColumns(
                partition_cols | {"lookup_id": xxhash64(*QUESTION_KEY, "asked_at")}
            )
        )
        logger.info("stored %d answer rows in %s", rows_written, output)
    return log.read().drop("type")


def _extract_answers(log: DataFrame, *qtypes: str) -> DataFrame:
    """Extract answers from a single scan's log. One lookup per question means no key skew, so one shuffle suffices."""
    return latest_answers(log.repartition(*QUESTION_KEY), *qtypes)


def scan_names(
    domains: DataFrame,
    output: str,
    resolver: Resolver,
    domains_per_second: float | None,
    batch_size: int,
    layout: ScanLayout,
    keep_answers: bool = False,
) -> ScanResult:
    """Run the DNS queries required by the layout. ``domains`` must be distinct and normalized.

    Set ``keep_answers`` to materialize the answers computed between the two rounds if the caller will reuse them.
    """
    layout_roles = required_roles(layout)
    initial_roles = [role for role in INITIAL_ROLES if role in layout_roles]
    initial_types = {ROLES[role].qtype for role in initial_roles}

    def resolve(questions: DataFrame, qtypes: set[str]) -> DataFrame:
        rate_limit = Pace.of(
            domains_per_second and domains_per_second * len(initial_roles)
        )
        return resolve_and_store(
            questions.select(*QUESTION_KEY),
            output,
            resolver,
            rate_limit,
            batch_size * len(initial_roles),
            qtypes,
        )

    log = resolve(build_initial_questions(domains, initial_roles), initial_types)
    trigger_answers = _extract_answers(log, *FOLLOW_UP_TRIGGER_TYPES)
    if keep_answers:
        # The filter drops no rows, but lets the optimizer prune this table from plans that need only other types.
        trigger_answers = materialize(trigger_answers, "answers").filter(
            col("qtype").isin(*FOLLOW_UP_TRIGGER_TYPES)
        )
    log = resolve(
        build_follow_up_questions(
            domains, log, with_bimi="bimi" in layout_roles, answers=trigger_answers
        ),
        {*FOLLOW_UP_TYPES},
    )
    other_types = sorted(
        {*initial_types, *FOLLOW_UP_TYPES} - {*FOLLOW_UP_TRIGGER_TYPES}
    )
    return ScanResult(
        log, trigger_answers.unionByName(_extract_answers(log, *other_types))
    )


def scan_domains(
    feed: DataFrame,
    output: str,
    resolver: Resolver,
    domains_per_second: float | None = DOMAINS_PER_SECOND,
    batch_size: int = DOMAINS_PER_BATCH,
    layout: LayoutName = "clean",
) -> DataFrame:
    """Run the initial and then the follow-up DNS queries needed to profile the feed's domains.

    Only the refresh layout queries BIMI, and it skips name servers. Responses are written in batches of about
    ``batch_size`` domains. Rerunning with the same output sends only the missing queries; use a new output for a new
    scan. Returns the resolver log, in which ``round_no`` is 2 for follow-up queries.
    """
    log = scan_names(
        distinct_domains(feed),
        output,
        resolver,
        domains_per_second,
        batch_size,
        LAYOUTS[layout],
    ).log
    is_initial = col("qtype").isin([ROLES[role].qtype for role in INITIAL_ROLES])
    return log.withColumn("round_no", when(is_initial, 1).otherwise(2))


def build_profiles(
    feed: DataFrame,
    answers: DataFrame,
    suffixes: SuffixRules,
    output: str,
    as_of: datetime,
    layout: LayoutName = "clean",
) -> DataFrame:
    """Build profiles for the feed from stored DNS answers, overwriting the output. Returns the stored profiles.

    The clean layout has one row per domain. The other layouts have one per feed row and, if the feed has a
    ``row_id`` column, keep it and deduplicate on it.
    """
    if layout == "clean":
        return write_parquet(profile_domains(feed, answers, suffixes, as_of), output)
    passthrough_cols = ["row_id"] if "row_id" in feed.columns else []
    profiles = profile_feed_rows(
        feed,
        answers,
        suffixes,
        LAYOUTS[layout],
        timestamp_literal(as_of),
        passthrough_cols,
    )
    return write_parquet(profiles, output)


def export_arrow_shards(
    profiles: DataFrame,
    output: str,
    layout: LayoutName = "clean",
    compression: Codec | None = None,
    max_rows_per_file: int | None = None,
) -> str:
    """Write profiles as Arrow stream files, at least one for each value of their shard column.

    The files are committed atomically to a new directory under ``output``. Returns that directory.
    """
    return write_arrow_shards(
        profiles, output, LAYOUTS[layout].schema, compression, max_rows_per_file
    )


def convert_arrow_shards(
    spark: SparkSession,
    files: str,
    output: str,
    layout: LayoutName = "clean",
    pattern: str = "*.arrow",
) -> DataFrame:
    """Convert all Arrow stream files of profiles to Parquet, overwriting the output. Returns the stored rows.

    Large files are split at record batch boundaries and converted in parallel.
    """
    return write_parquet(
        read_arrow_shards(spark, files, LAYOUTS[layout].schema, pattern), output
    )


def unify_profile_shards(spark: SparkSession, shards: str, output: str) -> DataFrame:
    """Write profile shards of mixed layouts as one table with native nulls and arrays, and return it."""
    return write_parquet(
        unify_layouts(read_shards(spark, shards, DNS_PROFILES_SCHEMA)), output
    )
