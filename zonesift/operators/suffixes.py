"""Extract public suffixes and registered domains by joining against a table of suffix rules."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lower, struct

from zonesift.functions.names import label_count, undotted
from zonesift.functions.values import ColumnOrName, with_pushdown_barrier
from zonesift.operators.joins import broadcast_if_small, allow_skew_split


class SuffixRules:
    """Splits host names using a table of ``rule`` and ``kind`` (exact, wildcard or exception).

    There is one join per possible rule length (five for the Public Suffix List), so rows are never exploded
    or re-aggregated, and are not shuffled at all when the rules are broadcast.
    """

    def __init__(self, rules: DataFrame):
        self._rules = rules

    @cached_property
    def _longest_rule(self) -> int:
        lengths = self._rules.select(label_count("rule").alias("labels"))
        longest = lengths.orderBy(desc("labels")).first()
        return longest.labels if longest else 1

    @cached_property
    def _kinds_by_ending(self) -> DataFrame:
        kind_flags = [
            expr(f"bool_or(kind = '{kind}') AS {kind}")
            for kind in ("exact", "wildcard", "exception")
        ]
        by_suffix = self._rules.groupBy(col("rule").alias("_ending")).agg(
            struct(*kind_flags).alias("_kinds")
        )
        return broadcast_if_small(allow_skew_split(by_suffix, "_ending"), self._rules)

    def split(
        self,
        df: DataFrame,
        host: ColumnOrName,
        suffix: str = "public_suffix",
        domain: str = "registered_domain",
    ) -> DataFrame:
        """Add the public suffix and the registered domain of ``host``, under the given column names.

        The longest matching rule determines the suffix, unless an exception rule matches. The domain is
        the suffix plus the preceding label. Both preserve the host's case, are '' when absent, and are
        null for a null host.
        """
        lengths = range(self._longest_rule, 0, -1)
        hosts = df.withColumn("_host", undotted(host))
        hosts = hosts.withColumns(
            {"_lower": lower("_host"), "_labels": label_count("_host")}
        )
        for n in lengths:
            join_condition = expr(
                f"_ending{n} = IF(_labels >= {n}, substring_index(_lower, '.', -{n}), NULL)"
            )
            hosts = hosts.join(
                self._kinds_by_ending.toDF(f"_ending{n}", f"_kinds{n}"),
                join_condition,
                "left",
            )

        exception_cases = [f"WHEN _kinds{n}.exception THEN {n - 1}" for n in lengths]
        match_cases = [
            f"WHEN _kinds{n}.wildcard AND _labels > {n} THEN {n + 1} WHEN _kinds{n}.exact THEN {n}"
            for n in lengths
        ]
        suffix_label_count = expr(
            f"CASE {' '.join(exception_cases + match_cases)} ELSE 0 END"
        )
        domain_sql = "substring_index(_host, '.', -_covered - 1)"
        has_domain_sql = (
            f"_covered BETWEEN 1 AND _labels - 1 AND NOT startswith({domain_sql}, '.')"
        )
        return hosts.withColumn(
            "_covered", with_pushdown_barrier(suffix_label_count)
        ).selectExpr(
            *(f"`{name}`" for name in df.columns if name not in (suffix, domain)),
            f"substring_index(_host, '.', -_covered) AS {suffix}",
            f"CASE WHEN {has_domain_sql} THEN {domain_sql} WHEN _host IS NOT NULL THEN '' END AS {domain}",
        )
