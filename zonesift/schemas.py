"""The fixed schemas of every table that is read or stored."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "long": LongType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
}

# The usual types of the columns that many tables share. All other columns are strings unless they say otherwise.
_SHARED_COLUMNS = {
    "long": "entry_id end_int fetch_id ip_int line_id lookup_id profile_id range_id row_id start_int",
    "int": "http_status pos slice_no top_domain_rank",
    "date": "feed_date",
    "timestamp": "asked_at create_date fetched_at landed_at refresh_date",
    "boolean": """decision_flag is_disposable is_known_mbp is_mailable is_malware is_new_domain is_parked
        is_phishing is_private is_spf_block is_webmail""",
}
_USUAL_TYPE = {
    name: kind for kind, names in _SHARED_COLUMNS.items() for name in names.split()
}


def _field(column: str) -> StructField:
    name, _, kind = column.partition(":")
    return StructField(name, _TYPES[kind or _USUAL_TYPE.get(name, "string")])


def schema_of(columns: str) -> StructType:
    """Build a schema, without a session, from space-separated columns: each a ``name`` or a ``name:type``."""
    return StructType([_field(column) for column in columns.split()])


def extended(schema: StructType, columns: str) -> StructType:
    """A copy of the schema with further columns, given as for ``schema_of``."""
    return StructType([*schema, *schema_of(columns)])


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Fit rows to a schema by column name: order and cast them, drop extras and add absent ones as nulls."""
    sources = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({sources.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


# The domain feed.
_FEED = "domain ns ip country_dm web_server email alexa_rank phone"
FEED = schema_of(_FEED)
FEED_FOR_SCANNING = schema_of("domain ns ip country_dm")
FEED_WITHOUT_CONTACTS = schema_of("domain ns ip country_dm web_server alexa_rank")
DATED_FEED = schema_of(f"feed_date {_FEED}")
FEED_LINES = schema_of("line_id file_name kind feed_date line")
DOMAIN_FEED = schema_of(f"row_id feed_date landed_at {_FEED}")

# DNS answers and the three profile layouts built from them.
DNS_ANSWERS = schema_of("lookup_id qname qtype pos rdata status asked_at")
_APEX = "suffix a ip_int ptr cname mx mx_domain mx_suffix spf dmarc"
_HOSTS = "www www_ptr www_cname mail_a mail_mx mail_mx_domain mail_mx_suffix mail_spf mail_dmarc mail_ptr"
PROFILE = schema_of(f"domain ns {_APEX} {_HOSTS} refresh_date")
DAILY_PROFILE = schema_of(f"domain ns ns1 ip country_dm {_APEX} {_HOSTS} refresh_date")
REFRESH_PROFILE = schema_of(
    f"domain ns ip country_dm {_APEX} bimi {_HOSTS} refresh_date"
)
REFRESH_SHARD = schema_of(f"domain ns ip country_dm {_APEX} {_HOSTS} refresh_date")
DNS_PROFILES = schema_of(
    f"profile_id shard layout domain ns ns1 ip country_dm {_APEX} bimi {_HOSTS} refresh_date"
)

# The lists behind the lookup tables, whose flags are still integers.
SUFFIX_RULES = schema_of("rule kind is_private")
DOMAIN_LISTS = schema_of(
    "entry_id list_name domain top_domain_rank wm_country wm_group is_webmail:int"
)
MX_LOOKUP = schema_of(
    "entry_id kind mx_key mbp type country mx_status_flag is_mailable:int is_disposable:int is_known_mbp:int"
)

# The nine lookup tables of enrichment. An id keeps the order of a list, since its first entry for a key wins.
LOOKUPS = {
    "phishing_domains": schema_of("domain is_phishing"),
    "malware_domains": schema_of("domain is_malware"),
    "mx_status": schema_of(
        "entry_id mx_domain mbp type country mx_status_flag is_mailable is_disposable is_known_mbp"
    ),
    "mx_suffix": schema_of("entry_id suffix mbp type country mx_status_flag"),
    "webmail": schema_of("entry_id domain wm_country wm_group is_webmail"),
    "asn_ip4": schema_of("range_id start_int end_int isp isp_country"),
    "tld_lookup": schema_of("entry_id tld1 tld_country tld_manager"),
    "top_1m": schema_of("top_domain_rank domain"),
    "create_date": schema_of("domain create_date"),
}
# The network ranges again, cut into disjoint pieces that are ready to be joined.
ASN_PIECES = schema_of("_bucket:long _start:long _end:long range_id isp isp_country")

# The published table, and the narrower one that the lookup service declares.
DOMAIN_TABLE = schema_of(
    f"""domain ns suffix tld_country tld_manager a isp isp_country ptr cname mx mx_domain mx_suffix spf dmarc
    mbp type country wm_country wm_group mx_status_flag
    is_mailable is_disposable is_known_mbp is_phishing is_malware is_webmail {_HOSTS}
    top_domain_rank create_date refresh_date is_spf_block is_parked is_new_domain decision_flag"""
)
SERVING_COLUMNS = (
    f"""domain ns suffix tld_country tld_manager a isp isp_country ptr cname
    mx mx_domain mx_suffix spf dmarc mbp type country mx_status_flag mailable disposable known_mbp phishing
    {_HOSTS} create_date refresh_date
    mx_present spf_block spf_present dmarc_present age_flag parked_flag""".split()
)

# Home pages.
HTTP_RESPONSES = schema_of(
    "fetch_id domain url http_status error_kind error body fetched_at"
)
RAW_PAGES = schema_of("fetch_id url domain status:int html date")
_SUMMARY = (
    "domain status title description parked language translation refresh_date:date"
)
PAGE_SUMMARIES = schema_of(f"fetch_id {_SUMMARY}")
DAILY_SUMMARIES = schema_of(_SUMMARY)
TRANSLATIONS = schema_of("text language translation")
