"""Jobs that publish the domain table, query it and refresh its threat flags."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from zonesift.functions.flags import is_accepted
from zonesift.operators import serving
from zonesift.operators.enrichment import flag_threats
from zonesift.schemas import DOMAIN_TABLE_SCHEMA, conform_to_schema
from zonesift.sources.jdbc import JdbcTable
from zonesift.sources.scratch import materialize_and_count
from zonesift.sources.upserts import UpsertTable

logger = logging.getLogger(__name__)

PublishedTable = UpsertTable | JdbcTable


class PublishError(RuntimeError):
    """Raised when the input shards or the staged table fail schema, uniqueness or row count validation."""


def stored_domain_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the published table as a Parquet table bucketed by domain."""
    return UpsertTable(spark, path, DOMAIN_TABLE_SCHEMA, ["domain"])


def _validate_columns(df: DataFrame, dataset_name: str) -> None:
    actual_types = dict(df.dtypes)
    invalid_cols = [
        field.name
        for field in DOMAIN_TABLE_SCHEMA
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if invalid_cols:
        raise PublishError(
            f"columns of {dataset_name} are absent or of another type: {', '.join(invalid_cols)}"
        )


def publish_domains(shards: DataFrame, table: PublishedTable) -> DataFrame:
    """Create or replace the published table from the processed shards, and validate the load.

    Columns are matched by name. The load is staged and validated before readers are switched to it, so they still
    see the previous table after any failure. Returns column statistics for the published table.
    """
    _validate_columns(shards, "the shards")
    expected_count, domain_count = shards.agg(
        count("*"), count_distinct("domain")
    ).first()
    if domain_count != expected_count:
        raise PublishError(
            f"the shards hold {expected_count} rows for {domain_count} domains; enrich them in one run"
        )
    with table.staged(conform_to_schema(shards, DOMAIN_TABLE_SCHEMA)) as staging_table:
        _validate_columns(staging_table.read(), "the new table")
        if (loaded_count := staging_table.count()) != expected_count:
            raise PublishError(
                f"the shards hold {expected_count} rows but the new table holds {loaded_count}"
            )
    logger.info("published %d domains", loaded_count)
    return serving.compute_column_stats(table.read())


def look_up(
    table: PublishedTable, name: str | None = None, names: DataFrame | None = None
) -> DataFrame | str:
    """Return the JSON record for ``name``, or a DataFrame of lookup results for the ``domain`` column of ``names``."""
    if (name is None) == (names is None):
        raise ValueError("give either one name or a table of names")
    if names is not None:
        return serving.lookup_domains(table.read_for(names.select("domain")), names)
    record = serving.lookup_domain(table.read_key(name), name)
    if record is None:
        raise LookupError(f"{name} was not found")
    return record


def reflag_threats(
    table: UpsertTable, phishing_domains: DataFrame, malware_domains: DataFrame
) -> DataFrame:
    """Apply updated threat lookups to the stored domain table without rerunning enrichment.

    Flags are set or cleared, and the decision is recomputed. Only changed rows are written, and change detection
    reads just three columns. Returns the changed domains with their old and new decisions.
    """
    old_flags = table.read().selectExpr(
        "domain", "struct(is_phishing, is_malware) AS before"
    )
    changed = flag_threats(old_flags, phishing_domains, malware_domains).filter(
        "before != struct(is_phishing, is_malware)"
    )
    changed, changed_count = materialize_and_count(changed.drop("before"), "reflagged")
    reflagged = table.read().drop("is_phishing", "is_malware").join(changed, "domain")
    updates = reflagged.withColumns(
        {"old_decision": col("decision_flag"), "decision_flag": is_accepted()}
    )
    if changed_count:
        table.upsert(updates)
    logger.info("changed the threat flags of %d domains", changed_count)
    return updates.selectExpr(
        "domain",
        "is_phishing",
        "is_malware",
        "old_decision",
        "decision_flag AS new_decision",
        "top_domain_rank",
    )
