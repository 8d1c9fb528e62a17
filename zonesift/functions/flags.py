"""Column expressions for domain flags and the accept/reject decision, based on the domain table's columns."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    contains,
    lit,
    when,
)

from zonesift.functions.times import days_before
from zonesift.functions.values import is_present, is_true

ParkingRules = Mapping[str, Sequence[str]]

# Case-sensitive substrings that indicate a parked domain, keyed by profile column, for full scans and refreshes.
CLEAN_PARKING: ParkingRules = {
    "www_cname": ("parking",),
    "ptr": ("parked", "parking"),
    "ns": ("park", "sedo", "bodis"),
}
REFRESH_PARKING: ParkingRules = {
    "www_cname": ("park",),
    "ns": ("cashparking.com", "sedo", "bodis"),
    "a": ("3.33.130.190", "13.248.213.45"),
}

# Mail provider statuses and flag columns that cause a domain to be rejected.
REJECTING_STATUSES = (
    "Spam Trap",
    "Disposable",
    "Dormant",
    "Parked Domain",
    "Phishing",
    "Suspicious",
    "Testing",
    "Typo Domain",
)
REJECTING_FLAGS = (
    "is_spf_block",
    "is_parked",
    "is_malware",
    "is_phishing",
    "is_disposable",
)

NEW_DOMAIN_DAYS = 31

# Profile representation of the null MX record, which declares that a domain accepts no mail.
NULL_MX = "0:"

# Evidence that a domain can receive mail, strongest first, mapped to its source column.
MAIL_EVIDENCE = {"mx": "mx_domain", "mail_mx": "mail_mx_domain", "ptr": "ptr"}


def is_spf_block() -> Column:
    """Check whether the SPF record rejects all senders. Null if no record was found."""
    spf = col("spf")
    return when(~spf.eqNullSafe("None"), spf.eqNullSafe("v=spf1 -all"))


def matches_parking_rules(rules: ParkingRules) -> Column:
    """Check whether any profile column contains one of its rule substrings. Never null."""
    conditions = (
        contains(column, lit(marker))
        for column, markers in rules.items()
        for marker in markers
    )
    return is_true(reduce(or_, conditions, lit(False)))


def matches_any_parking_rule() -> Column:
    """Check whether a profile matches the full-scan or refresh parking rules."""
    return matches_parking_rules(CLEAN_PARKING) | matches_parking_rules(REFRESH_PARKING)


def is_parked(rules: ParkingRules = CLEAN_PARKING) -> Column:
    """Check whether the mail provider status or any rule marks the domain as parked. Never null."""
    return col("mx_status_flag").eqNullSafe("Parked Domain") | matches_parking_rules(
        rules
    )


def is_new_domain(as_of: date) -> Column:
    """Check whether the domain was created in the month before ``as_of`` or later. False if unknown."""
    return is_true(days_before(as_of, "create_date") < NEW_DOMAIN_DAYS)


def mail_evidence() -> Column:
    """Return the strongest mail evidence type with a non-null, non-placeholder value, or null if there is none."""
    return coalesce(
        *(
            when(is_present(column), evidence)
            for evidence, column in MAIL_EVIDENCE.items()
        )
    )


def is_mailable(strict: bool = False) -> Column:
    """Check whether any mail evidence column is non-null.

    Placeholders count by default, so a domain with no IP address (its ``ptr`` is ``'None'``) and a null MX both
    pass. Set ``strict`` to exclude placeholders.
    """
    return (
        mail_evidence() if strict else coalesce(*MAIL_EVIDENCE.values())
    ).isNotNull()


def _has_rejecting_status() -> Column:
    return col("mx_status_flag").isin(*REJECTING_STATUSES)


def is_accepted() -> Column:
    """Return true unless a rejecting status or flag is set. Never null."""
    return ~is_true(reduce(or_, map(col, REJECTING_FLAGS), _has_rejecting_status()))


def rejection_reasons() -> Column:
    """Return an array of all reasons why ``is_accepted`` is false. Empty for an accepted domain."""
    flag_reasons = [
        when(col(flag), flag.removeprefix("is_")) for flag in REJECTING_FLAGS
    ]
    status_reason = when(
        _has_rejecting_status(), concat(lit("status: "), "mx_status_flag")
    )
    return array_compact(array(*flag_reasons, status_reason))
