"""DuckDB SQL equivalents of the library's functions, used to build the SQL statement for each query."""

AS_OF_DATE = "DATE '2024-02-01'"
AS_OF_TIMESTAMP = "TIMESTAMP '2024-02-01 00:00:00'"


def normal(name: str) -> str:
    """Return SQL that normalizes a raw domain name to the form used for scanning."""
    return f"lower(regexp_replace(rtrim({name}, '.'), '[^A-Za-z0-9.-]', '', 'g'))"


def host(name: str) -> str:
    """Return SQL that lowercases a hostname and strips trailing dots."""
    return f"lower(rtrim({name}, '.'))"


def last_label(name: str) -> str:
    """Return SQL that extracts the label after the last dot."""
    return f"string_split({name}, '.')[-1]"


def is_present(value: str) -> str:
    """Return SQL that checks whether a value is neither null nor a placeholder."""
    return f"coalesce({value} NOT IN ('', 'None', 'none', 'No Result', 'error', 'No SPF', 'No DMARC'), false)"


def items(packed: str) -> str:
    """Return SQL that splits a comma-separated list into trimmed items."""
    return f"[trim(piece, ' ') FOR piece IN string_split({packed}, ',')]"


def is_valid_ipv4(address: str) -> str:
    """Return SQL that checks whether a string is a valid IPv4 address."""
    octet = "(0|[1-9][0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
    return f"regexp_full_match({address}, '{octet}[.]{octet}[.]{octet}[.]{octet}')"


def address_number(address: str) -> str:
    """Return SQL that converts an IPv4 address to an integer, or null if it is invalid."""
    ip_int = f"list_reduce(TRY_CAST(string_split({address}, '.') AS BIGINT[]), lambda high, low: high * 256 + low)"
    return f"CASE WHEN {is_valid_ipv4(address)} THEN {ip_int} END"


def reverse_dns_name(address: str) -> str:
    """Return SQL that builds the ``in-addr.arpa`` name for an address's PTR lookup."""
    return f"array_to_string(list_reverse(string_split({address}, '.')), '.') || '.in-addr.arpa'"


def addresses(packed: str) -> str:
    """Return SQL that parses a comma-separated list into sorted, distinct, valid IPv4 addresses."""
    return f"coalesce(list_sort(list_distinct([x FOR x IN {items(packed)} IF {is_valid_ipv4('x')}])), [])"


def name_servers(packed: str) -> str:
    """Return SQL that parses a comma-separated list into sorted, distinct, normalized hostnames."""
    hosts = f"[{host('x')} FOR x IN {items(packed)} IF {host('x')} <> '']"
    return f"CASE WHEN {is_present(packed)} THEN list_sort(list_distinct({hosts})) ELSE [] END"


def first_row_per_key(table: str, key: str, order_by: str) -> str:
    """Return a subquery that keeps the first row per key, sorted by ``order_by``."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def current(profiles: str = "dns_profiles") -> str:
    """Return a subquery that selects the latest scan for each domain."""
    return first_row_per_key(
        profiles, "domain", "refresh_date DESC NULLS LAST, profile_id DESC"
    )


def split_hosts(hosts_query: str) -> str:
    """Return a subquery that splits each distinct host from a single-column query.

    The output columns are ``host``, ``public_suffix`` and ``registered_domain``.
    """
    return f"""(
        WITH named AS (
            SELECT DISTINCT host, string_split(rtrim(host, '.'), '.') AS labels
            FROM ({hosts_query}) AS given(host) WHERE host IS NOT NULL),
        endings AS (SELECT *, unnest(range(1, len(labels) + 1)) AS n FROM named),
        covered AS (
            SELECT host, labels, coalesce(
                max(n - 1) FILTER (kind = 'exception'),
                max(CASE WHEN kind = 'exact' THEN n WHEN kind = 'wildcard' AND n < len(labels) THEN n + 1 END),
                0) AS size
            FROM endings LEFT JOIN suffix_rules ON rule = lower(array_to_string(labels[-n:], '.'))
            GROUP BY host, labels)
        SELECT host,
            CASE WHEN size > 0 THEN array_to_string(labels[-size:], '.') ELSE '' END AS public_suffix,
            CASE WHEN size > 0 AND labels[-size - 1] <> '' THEN array_to_string(labels[-size - 1:], '.')
                ELSE '' END AS registered_domain
        FROM covered)"""


def match_ip_ranges(ip_query: str) -> str:
    """Return a subquery that joins each distinct ``ip_int`` from a single-column query to its narrowest ASN range.

    Addresses with no matching range are dropped.
    """
    join_sql = f"(SELECT DISTINCT * FROM ({ip_query}) AS given(ip_int)) JOIN asn_ranges"
    return first_row_per_key(
        f"{join_sql} ON ip_int BETWEEN start_int AND end_int",
        "ip_int",
        "end_int - start_int, range_id",
    )


def threats(list_names: str = "'phishing', 'malware'") -> str:
    """Return a subquery that selects the entries of the given lists that are registered domains, not subdomains."""
    listed_hosts = split_hosts(
        f"SELECT domain FROM domain_lists WHERE list_name IN ({list_names})"
    )
    return f"(SELECT host AS domain FROM {listed_hosts} WHERE host = registered_domain AND host <> '')"


CURRENT_PROFILES = current()
THREATS = threats()
PHISHING = threats("'phishing'")
MALWARE = threats("'malware'")

TLDS = first_row_per_key("tld_lookup", "tld1", "entry_id")
PROVIDERS = first_row_per_key("mx_lookup WHERE kind = 'provider'", "mx_key", "entry_id")
MX_SUFFIX_OVERRIDES = first_row_per_key(
    "mx_lookup WHERE kind = 'suffix'", "mx_key", "entry_id"
)
WEBMAIL = first_row_per_key(
    "domain_lists WHERE list_name = 'webmail'", "domain", "entry_id"
)
TOP_RANKS = """(SELECT domain, min(top_domain_rank) AS top_domain_rank FROM domain_lists
    WHERE list_name = 'top' AND top_domain_rank IS NOT NULL GROUP BY domain)"""
EARLIEST_CREATE_DATES = "(SELECT domain, min(create_date) AS create_date FROM create_dates WHERE domain IS NOT NULL GROUP BY 1)"

FEED_ROWS = (
    f"(SELECT DISTINCT * REPLACE ({normal('domain')} AS domain) FROM domain_feed)"
)
FEED_ROWS_WITH_DOMAIN = f"(SELECT * FROM {FEED_ROWS} WHERE domain <> '')"
NAMES = f"(SELECT DISTINCT domain FROM {FEED_ROWS_WITH_DOMAIN})"
FETCHES = "(SELECT DISTINCT * FROM http_responses)"

ANSWERS = """(
    SELECT qname, qtype, list(rdata ORDER BY pos) AS records
    FROM (SELECT DISTINCT qname, qtype, pos, rdata FROM dns_answers WHERE status = 'ok' AND rdata IS NOT NULL
          QUALIFY rank() OVER (PARTITION BY qname, qtype ORDER BY asked_at DESC, lookup_id DESC) = 1)
    GROUP BY qname, qtype)"""

_FEED_FIELDS = [
    "domain",
    "ns",
    "ip",
    "country_dm",
    "web_server",
    "email",
    "alexa_rank",
    "phone",
]
_LINE_PATTERN = "^" + ";".join(['([^;"]*|"(?:[^"]|"")*")'] * len(_FEED_FIELDS)) + "$"
_FIELD_VALUES_SQL = ", ".join(
    f"""nullif(replace(regexp_replace(f.{name}, '^"(.*)"$', '\\1'), '""', '"'), '') AS {name}"""
    for name in _FEED_FIELDS
)
PARSED_LINES = f"""(
    SELECT line_id, file_name, kind, feed_date, trim(line, ' ') = '' AS blank,
        regexp_matches(line, '{_LINE_PATTERN}') AS valid, {_FIELD_VALUES_SQL}
    FROM (SELECT *, regexp_extract(line, '{_LINE_PATTERN}', {_FEED_FIELDS}) AS f FROM feed_lines))"""
VALID_LINES = f"(SELECT * EXCLUDE (blank, valid) FROM {PARSED_LINES} WHERE valid)"
LINES_WITH_DOMAIN = f"(SELECT * REPLACE ({normal('domain')} AS domain) FROM {VALID_LINES} WHERE {normal('domain')} <> '')"
