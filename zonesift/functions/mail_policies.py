"""Column expressions for parsing SPF (RFC 7208) and DMARC (RFC 7489) records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    transform,
    trim,
    when,
)

from zonesift.functions.names import undotted
from zonesift.functions.records import parse_txt_record
from zonesift.functions.values import ColumnOrName, as_column, as_sorted_set

_QUALIFIER = "[-+~?]?"


def _filter_txt_records(records: ColumnOrName, pattern: str) -> Column:
    texts = transform(records, lambda record: lower(parse_txt_record(record)))
    return F.filter(texts, lambda text: text.rlike(pattern))


def spf_texts(records: ColumnOrName) -> Column:
    """Return the lowercased SPF records in a TXT answer."""
    return _filter_txt_records(records, r"\Av=spf1(?: |\z)")


def _spf_term_pattern(*names: str) -> str:
    return rf" ({_QUALIFIER})(?:{'|'.join(names)})(?=[:/= ]|\z)"


def count_spf_terms(text: ColumnOrName, *names: str) -> Column:
    """Count the SPF mechanisms and modifiers that match any of ``names``."""
    return regexp_count(text, lit(_spf_term_pattern(*names)))


def spf_default_policy(text: ColumnOrName) -> Column:
    """Return the SPF record's policy for unlisted senders."""
    text = as_column(text)
    qualifier = regexp_extract(text, _spf_term_pattern("all"), 1)
    return (
        when(qualifier == "-", "fail")
        .when(qualifier == "~", "softfail")
        .when(qualifier == "?", "neutral")
        .when(text.rlike(_spf_term_pattern("all")), "pass")
        .when(text.rlike(_spf_term_pattern("redirect")), "redirect")
        .otherwise("none")
    )


def spf_blocks_all(text: ColumnOrName) -> Column:
    """Check whether ``-all`` is the only term in an SPF record."""
    return as_column(text).rlike(r"\Av=spf1 +-all *\z")


def spf_targets(text: ColumnOrName) -> Column:
    """Return the sorted, distinct ``include`` and ``redirect`` targets of an SPF record."""
    targets = regexp_extract_all(
        text, lit(f" (?:{_QUALIFIER}include:|redirect=)([^ ]*)"), 1
    )
    return as_sorted_set(transform(targets, undotted))


def dmarc_texts(records: ColumnOrName) -> Column:
    """Return the lowercased records in a TXT answer whose first tag is ``v=dmarc1``."""
    return _filter_txt_records(records, r"\A(?:[^=;]*+;)*+ *v *= *dmarc1 *(?:;|\z)")


def dmarc_tag(text: ColumnOrName, name: str) -> Column:
    """Return the trimmed value of the first tag called ``name``, or '' if it is absent."""
    return trim(regexp_extract(text, rf"(?:\A|;) *{name} *=([^;]*)", 1))


def dmarc_disposition(text: ColumnOrName, tag: str) -> Column:
    """Return the value of the ``p`` or ``sp`` tag if it is a valid DMARC policy, otherwise null."""
    value = dmarc_tag(text, tag)
    return when(value.isin("none", "quarantine", "reject"), value)


def dmarc_percentage(text: ColumnOrName) -> Column:
    """Return the percentage of mail the policy applies to, or 100 if ``pct`` is missing or invalid."""
    pct = regexp_extract(dmarc_tag(text, "pct"), r"\A[0-9]{1,3}\z", 0).try_cast("int")
    return least(pct, lit(100))
