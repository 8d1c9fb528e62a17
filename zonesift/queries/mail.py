"""Queries on mail configuration and mail providers."""

from pyspark.sql import DataFrame, SparkSession

from zonesift.queries import terms
from zonesift.reports import mail_providers, mail_setup
from zonesift.sources.tables import Tables


def mailable_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Classify mailability to identify domains that count as mailable only because of placeholders or a null MX."""
    return mail_setup.classify_mailability(Tables(spark, folder).current_profiles)


MAILABLE_STRICT_SQL = f"""
SELECT domain, coalesce(mx_domain, mail_mx_domain, ptr) IS NOT NULL AS is_mailable,
    evidence IS NOT NULL AS is_mailable_strict, evidence, coalesce(mx = '0:', false) AS null_mx
FROM (SELECT *, CASE WHEN {terms.is_present("mx_domain")} THEN 'mx' WHEN {terms.is_present("mail_mx_domain")} THEN 'mail_mx'
    WHEN {terms.is_present("ptr")} THEN 'ptr' END AS evidence FROM {terms.CURRENT_PROFILES})"""


def preferred_mx_health(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each name's preferred MX host resolves and whether the first listed host has a different provider."""
    tables = Tables(spark, folder)
    return mail_setup.preferred_mx_health(tables.dns_answers, tables.suffixes)


PREFERRED_MX_HEALTH_SQL = f"""
WITH answers AS {terms.ANSWERS},
listed AS (
    SELECT qname, place, split_part(record, ' ', 1)::INTEGER AS preference,
        {terms.host("split_part(record, ' ', 2)")} AS name
    FROM (SELECT qname, unnest(records) AS record, generate_subscripts(records, 1) AS place
          FROM answers WHERE qtype = 'MX')),
resolving AS (SELECT qname FROM answers WHERE qtype = 'A'),
health AS (
    SELECT qname, first(name ORDER BY preference, name) AS preferred_host, first(name ORDER BY place) AS first_host,
        count(DISTINCT name) FILTER (name <> '')::INTEGER AS hosts,
        count(DISTINCT name) FILTER (name <> '' AND name IN (FROM resolving))::INTEGER AS resolving_hosts
    FROM listed GROUP BY qname),
parts AS {terms.split_hosts("SELECT name FROM listed")}
SELECT qname, preferred_host, p.registered_domain AS preferred_domain, f.registered_domain AS first_domain, hosts,
    resolving_hosts, CASE WHEN hosts = 0 THEN 'null_mx' WHEN preferred_host IN (FROM resolving) THEN 'ok'
        WHEN resolving_hosts > 0 THEN 'backup_only' ELSE 'unresolved' END AS state
FROM health JOIN parts p ON p.host = preferred_host JOIN parts f ON f.host = first_host"""


def mail_reverse_dns(spark: SparkSession, folder: str) -> DataFrame:
    """Check forward-confirmed reverse DNS (FCrDNS) for each mail host."""
    return mail_setup.mail_reverse_dns(Tables(spark, folder).dns_answers)


MAIL_REVERSE_DNS_SQL = f"""
WITH answers AS {terms.ANSWERS},
pointers AS (SELECT qname, unnest([{terms.host("r")} FOR r IN records]) AS name FROM answers WHERE qtype = 'PTR')
SELECT m.qname, m.records[1] AS address, count(DISTINCT name)::INTEGER AS ptr_hosts,
    min(name) FILTER (list_contains(f.records, m.records[1])) AS confirmed_host,
    CASE WHEN ptr_hosts = 0 THEN 'no_ptr' WHEN confirmed_host IS NOT NULL THEN 'confirmed'
        WHEN count(f.qname) > 0 THEN 'mismatch' ELSE 'no_forward' END AS state
FROM answers m LEFT JOIN pointers p ON p.qname = {terms.reverse_dns_name("m.records[1]")}
LEFT JOIN answers f ON f.qname = name AND f.qtype = 'A'
WHERE m.qtype = 'A' AND starts_with(m.qname, 'mail.') GROUP BY 1, 2"""

_TEXTS = f"""(
    SELECT qname, generate_subscripts(records, 1) AS place,
        lower(trim(replace(unnest(records), '" "', ''), '"')) AS text
    FROM {terms.ANSWERS} WHERE qtype = 'TXT')"""
_SPF = f"""(
    SELECT qname, count(*)::INTEGER AS spf_records,
        list_filter(string_split(first(text ORDER BY place), ' ')[2:], lambda t: t <> '') AS terms
    FROM {_TEXTS} WHERE starts_with(text || ' ', 'v=spf1 ') GROUP BY qname)"""


def spf_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse published SPF records into their default policy and DNS lookup count."""
    return mail_setup.parse_spf_policies(Tables(spark, folder).dns_answers)


SPF_POLICIES_SQL = f"""
SELECT qname, spf_records,
    CASE WHEN list_contains(names, 'all') THEN CASE terms[list_position(names, 'all')][1]
            WHEN '-' THEN 'fail' WHEN '~' THEN 'softfail' WHEN '?' THEN 'neutral' ELSE 'pass' END
        WHEN list_contains(names, 'redirect') THEN 'redirect' ELSE 'none' END AS policy,
    len([n FOR n IN names IF n = 'include'])::INTEGER AS includes,
    len([n FOR n IN names IF n IN ('ip4', 'ip6')])::INTEGER AS networks,
    len([n FOR n IN names IF n IN ('include', 'a', 'mx', 'ptr', 'exists', 'redirect')])::INTEGER AS lookups,
    terms = ['-all'] AS blocks_all
FROM (SELECT *, [regexp_extract(t, '^[-+~?]?([^:/=]*)', 1) FOR t IN terms] AS names FROM {_SPF})"""


def spf_include_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Follow SPF includes and redirects transitively to find cycles, broken references and lookup limit violations."""
    return mail_setup.compute_spf_include_closure(Tables(spark, folder).dns_answers)


SPF_INCLUDE_CLOSURE_SQL = f"""
WITH RECURSIVE policies AS {_SPF},
links AS (
    SELECT DISTINCT qname, rtrim(regexp_extract(term, '^(?:[-+~?]?include:|redirect=)(.*)', 1), '.') AS target
    FROM (SELECT qname, unnest(terms) AS term FROM policies) WHERE target <> ''),
ways(qname, target, distance) USING KEY (qname, target) AS (
    SELECT qname, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT w.qname, l.target, distance + 1 FROM ways w JOIN links l ON l.qname = w.target
    WHERE NOT EXISTS (FROM recurring.ways k WHERE k.qname = w.qname AND k.target = l.target))
SELECT qname, count(*) FILTER (target <> qname) AS reached,
    coalesce(max(distance) FILTER (target <> qname), 0) AS depth,
    count(*) FILTER (target NOT IN (SELECT qname FROM policies)) AS broken,
    count(*) FILTER (target = qname) > 0 AS in_loop, reached > 10 AS over_limit
FROM policies LEFT JOIN ways USING (qname) GROUP BY qname"""


def dmarc_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each domain's DMARC record into policy, coverage and reporting fields."""
    return mail_setup.parse_dmarc_policies(Tables(spark, folder).dns_answers)


DMARC_POLICIES_SQL = f"""
WITH tagged AS (
    SELECT qname, place, [{{name: trim(t[:strpos(t, '=') - 1], ' '), value: trim(t[strpos(t, '=') + 1:], ' ')}}
        FOR t IN string_split(text, ';') IF contains(t, '=')] AS tags
    FROM {_TEXTS} WHERE starts_with(qname, '_dmarc.')),
firsts AS (
    SELECT qname[8:] AS domain, count(*)::INTEGER AS dmarc_records, first(tags ORDER BY place) AS tags
    FROM tagged WHERE tags[1].name = 'v' AND tags[1].value = 'dmarc1' GROUP BY qname),
stated AS (
    SELECT *, {", ".join(f"[t.value FOR t IN tags IF t.name = '{n}'][1] AS tag_{n}" for n in ("p", "sp", "pct", "rua"))}
    FROM firsts)
SELECT domain, dmarc_records, CASE WHEN tag_p IN ('none', 'quarantine', 'reject') THEN tag_p END AS policy,
    CASE WHEN tag_sp IN ('none', 'quarantine', 'reject') THEN tag_sp ELSE policy END AS subdomain_policy,
    CASE WHEN regexp_full_match(tag_pct, '0{{0,2}}[0-9]|0?[0-9]{{2}}') THEN tag_pct::INTEGER ELSE 100 END AS pct,
    coalesce(len([x FOR x IN {terms.items("tag_rua")} IF x <> '']), 0)::INTEGER AS report_targets,
    coalesce(dmarc_records = 1 AND policy <> 'none' AND pct = 100, false) AS enforced
FROM stated"""


def mail_auth_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize SPF, DMARC and BIMI adoption by TLD and popularity, with subtotals."""
    tables = Tables(spark, folder)
    return mail_setup.summarize_auth_adoption(tables.current_profiles, tables.top_1m)


MAIL_AUTH_ADOPTION_SQL = f"""
SELECT CASE WHEN tld IS NULL AND ranked IS NULL THEN 'all' WHEN tld IS NULL THEN 'ranked'
        WHEN ranked IS NULL THEN 'tld' ELSE 'both' END AS level,
    tld, ranked, count(*) AS domains, count(*) FILTER ({terms.is_present("spf")}) AS with_spf,
    count(*) FILTER ({terms.is_present("dmarc")}) AS with_dmarc, count(*) FILTER ({terms.is_present("bimi")}) AS with_bimi,
    count(*) FILTER ({terms.is_present("spf")} AND {terms.is_present("dmarc")}) AS with_both,
    with_both / domains AS protected_share
FROM (SELECT *, coalesce({terms.last_label("suffix")}, '') AS tld, top_domain_rank IS NOT NULL AS ranked
      FROM {terms.CURRENT_PROFILES} LEFT JOIN {terms.TOP_RANKS} USING (domain) WHERE {terms.is_present("mx")} AND mx <> '0:')
GROUP BY CUBE (tld, ranked) HAVING count(*) > 0"""


def unknown_mail_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Find mail providers missing from the manually maintained lookup, ranked by domain count."""
    tables = Tables(spark, folder)
    return mail_providers.find_unknown_providers(
        tables.current_profiles, tables.mx_status
    )


UNKNOWN_MAIL_PROVIDERS_SQL = f"""
WITH listed AS (SELECT mx_key FROM mx_lookup WHERE kind = 'provider' AND mx_key IS NOT NULL)
SELECT mx_domain, count(*) AS domains, min(domain) AS example_domain,
    lower(mx_domain) IN (SELECT lower(mx_key) FROM listed) AS case_mismatch,
    rank() OVER (ORDER BY count(*) DESC) AS priority
FROM {terms.CURRENT_PROFILES} WHERE mx_domain NOT IN ('', domain) AND mx_domain NOT IN (FROM listed) GROUP BY mx_domain"""


def mail_provider_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each mailbox provider's market share by TLD country."""
    tables = Tables(spark, folder)
    return mail_providers.compute_provider_share(
        tables.current_profiles, tables.mx_status, tables.mx_suffix, tables.tld_lookup
    )


MAIL_PROVIDER_SHARE_SQL = f"""
SELECT *, domains / sum(domains) OVER (PARTITION BY tld_country) AS share,
    rank() OVER (PARTITION BY tld_country ORDER BY domains DESC) AS place
FROM (
    SELECT coalesce(tld_country, 'Unknown') AS tld_country,
        coalesce(CASE WHEN o.entry_id IS NULL THEN m.mbp ELSE o.mbp END, 'Unknown') AS mbp, count(*) AS domains
    FROM {terms.CURRENT_PROFILES} LEFT JOIN {terms.TLDS} ON tld1 = suffix
    LEFT JOIN {terms.PROVIDERS} m ON m.mx_key = mx_domain LEFT JOIN {terms.MX_SUFFIX_OVERRIDES} o ON o.mx_key = mx_suffix
    WHERE mx_domain <> '' GROUP BY 1, 2)"""


def mail_provider_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count domain migrations between mail providers by month."""
    return mail_providers.count_provider_migrations(Tables(spark, folder).dns_profiles)


MAIL_PROVIDER_MOVES_SQL = """
WITH scans AS (
    SELECT DISTINCT domain, refresh_date, profile_id, CASE WHEN mx_domain IS NULL OR mx_domain = '' THEN '(none)'
        WHEN mx_domain = domain THEN '(self)' ELSE mx_domain END AS to_provider
    FROM dns_profiles WHERE refresh_date IS NOT NULL)
SELECT date_trunc('month', refresh_date)::DATE AS move_month, from_provider, to_provider, count(*) AS moves,
    count(DISTINCT domain) AS domains
FROM (SELECT *, lag(to_provider) OVER (PARTITION BY domain ORDER BY refresh_date, profile_id) AS from_provider
      FROM scans)
WHERE from_provider <> to_provider GROUP BY 1, 2, 3"""


def top_domains_per_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most popular customer domains for each mail provider."""
    tables = Tables(spark, folder)
    return mail_providers.get_top_customers(tables.current_profiles, tables.top_1m)


TOP_DOMAINS_PER_PROVIDER_SQL = f"""
SELECT mx_domain, (row_number() OVER (PARTITION BY mx_domain ORDER BY top_domain_rank, domain))::INTEGER AS place,
    domain, top_domain_rank, count(*) OVER (PARTITION BY mx_domain) AS ranked_domains
FROM {terms.CURRENT_PROFILES} JOIN {terms.TOP_RANKS} USING (domain) WHERE mx_domain <> '' QUALIFY place <= 10"""
