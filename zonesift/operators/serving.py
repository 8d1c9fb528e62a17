"""Queries on the domain table: lookups by name, the serving view and column statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, isnotnull, isnull, to_json, when
from pyspark.sql.types import BooleanType

from zonesift.functions.names import email_domain
from zonesift.functions.values import is_present
from zonesift.operators.joins import skew_join
from zonesift.schemas import DOMAIN_TABLE_SCHEMA, SERVING_COLUMNS

# Maps the table's flag columns to the names used by the lookup service.
SERVICE_FLAG_NAMES = {
    "is_mailable": "mailable",
    "is_disposable": "disposable",
    "is_known_mbp": "known_mbp",
    "is_phishing": "phishing",
    "is_spf_block": "spf_block",
    "is_new_domain": "age_flag",
    "is_parked": "parked_flag",
}

_SUMMARY_COLUMNS = ("decision_flag", "mbp", "isp", "refresh_date")
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _record_json() -> Column:
    return to_json(
        expr(f"struct({', '.join(DOMAIN_TABLE_SCHEMA.names)})"), _JSON_OPTIONS
    ).alias("record")


def lookup_domain(table: DataFrame, domain: str) -> str | None:
    """Return a domain's row as JSON, or None if it is not found. The filter is pushed down to the scan."""
    row = table.filter(col("domain") == domain).select(_record_json()).first()
    return row.record if row else None


def lookup_domains(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each requested ``domain`` by exact match, adding ``found``, summary columns and the JSON ``record``."""
    joined = skew_join(
        requests, table.select("domain", *_SUMMARY_COLUMNS, _record_json()), "domain"
    )
    return joined.select(
        *requests.columns,
        isnotnull("record").alias("found"),
        *_SUMMARY_COLUMNS,
        "record",
    )


def serving_view(table: DataFrame) -> DataFrame:
    """Select the 41 columns in the lookup service's schema, including presence flags for mail records."""
    presence_flags = {
        f"{column}_present": is_present(column) for column in ("mx", "spf", "dmarc")
    }
    return (
        table.withColumnsRenamed(SERVICE_FLAG_NAMES)
        .withColumns(presence_flags)
        .selectExpr(*SERVING_COLUMNS)
    )


def validate_emails(addresses: DataFrame, table: DataFrame) -> DataFrame:
    """Classify each ``email`` by its exact domain as malformed, unknown, accept or reject."""
    flag_cols = ("is_mailable", "is_webmail", "is_disposable")
    decisions = table.selectExpr("domain AS email_domain", "decision_flag", *flag_cols)
    joined = skew_join(
        addresses.withColumn("email_domain", email_domain("email")),
        decisions,
        "email_domain",
    )
    verdict = (
        when(isnull("email_domain"), "malformed")
        .when(isnull("decision_flag"), "unknown")
        .when(col("decision_flag"), "accept")
        .otherwise("reject")
    )
    return joined.select(
        *addresses.columns, "email_domain", verdict.alias("verdict"), *flag_cols
    )


def compute_column_stats(table: DataFrame) -> DataFrame:
    """Compute total, non-null and (for boolean columns) true row counts for each column in a single pass."""

    def build_stats_sql(name: str, is_boolean: bool) -> str:
        true_count_sql = f"count_if(`{name}`)" if is_boolean else "CAST(NULL AS BIGINT)"
        return (
            f"named_struct('column_name', '{name}', 'table_rows', count(*), "
            f"'non_null_rows', count(`{name}`), 'true_rows', {true_count_sql})"
        )

    stats_sql = ", ".join(
        build_stats_sql(field.name, field.dataType == BooleanType())
        for field in table.schema
    )
    return table.selectExpr(f"array({stats_sql}) AS described").select(
        inline("described")
    )
