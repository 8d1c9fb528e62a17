"""Extract categorical domain features, such as ``ns=example.org``, for use as model input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    endswith,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    transform,
    when,
)

from zonesift.functions.addresses import parse_addresses
from zonesift.functions.mail_policies import spf_default_policy
from zonesift.functions.names import email_domain, first_label, last_label, name_servers
from zonesift.functions.values import (
    ColumnOrName,
    as_column,
    as_sorted_set,
    is_present,
    placeholder_to_null,
)

_HOLDOUT_MODULUS = 5


def is_held_out(key: ColumnOrName) -> Column:
    """Check whether an example is in the holdout set. The split depends only on a hash of the key."""
    return crc32(as_column(key).cast("binary")) % _HOLDOUT_MODULUS == 0


def _build_features(scalars: dict[str, Column], arrays: dict[str, Column]) -> Column:
    """Build a deduplicated array of ``name=value`` features from the non-null scalars and array elements."""

    def encode(name: str):
        return lambda value: concat(lit(f"{name}="), value.cast("string"))

    encoded = (
        transform(coalesce(values, array()), encode(name))
        for name, values in arrays.items()
    )
    return array_distinct(
        array_compact(
            concat(array(*(encode(k)(v) for k, v in scalars.items())), *encoded)
        )
    )


def _parent_domain(host: ColumnOrName) -> Column:
    """Drop a subdomain's first label, which usually just identifies the machine. Return '' for an IP address."""
    return lower(regexp_replace(host, r"\A[0-9.]++\z|\A[^.]*+\.(?=.*\.)", ""))


def _mask_self_hosted(host: Column) -> Column:
    """Replace a host ending in the domain itself with ``(own)``, as it indicates self-hosting, not a provider."""
    return when(endswith(host, lower("domain")), "(own)").otherwise(host)


def _words(text: ColumnOrName) -> Column:
    return regexp_extract_all(lower(text), lit("[a-z]{3,}"), 0)


def _network_prefixes(addresses: ColumnOrName, num_octets: int) -> Column:
    return transform(
        parse_addresses(addresses),
        lambda address: substring_index(address, ".", num_octets),
    )


def feed_features() -> Column:
    """Build lexical, hosting and contact features for a feed row. ``domain`` must already be normalized."""
    stem = first_label("domain")
    scalars = {
        "ending": substr("domain", length(stem) + 2),
        "tld": last_label("domain"),
        "shape": regexp_replace(regexp_replace(stem, "[a-z]+", "a"), "[0-9]+", "9"),
        "country": col("country_dm"),
        "server": substring_index("web_server", "/", 1),
        "contact": _mask_self_hosted(email_domain("email")),
        "ranked": isnotnull("alexa_rank"),
    }
    arrays = {
        "word": _words(stem),
        "ns": transform(name_servers("ns"), _parent_domain),
        "network": _network_prefixes("ip", 2),
    }
    return _build_features(scalars, arrays)


def _service_providers() -> dict[str, Column]:
    """Return the provider domains of a profile's PTR, www CNAME and MX records. Null for missing records."""
    return {
        "ptr": _mask_self_hosted(_parent_domain(placeholder_to_null("ptr"))),
        "www_cname": _mask_self_hosted(
            _parent_domain(placeholder_to_null("www_cname"))
        ),
        "mx": _mask_self_hosted(col("mx_domain")),
    }


def profile_features() -> Column:
    """Build name server, network, service provider and mail features for a DNS profile."""
    scalars = _service_providers() | {
        "resolves": is_present("a"),
        "takes_mail": is_present("mx"),
        "spf": when(is_present("spf"), spf_default_policy(lower("spf"))),
        "dmarc": is_present("dmarc"),
    }
    arrays = {
        "ns": transform(name_servers("ns"), _parent_domain),
        "network": _network_prefixes("a", 3),
    }
    return _build_features(scalars, arrays)


def hosting_attributes() -> dict[str, Column]:
    """Return one scalar column per hosting attribute of a DNS profile. Requires the ``isp`` column."""

    def concat_distinct(items: Column) -> Column:
        return nullif(array_join(as_sorted_set(items), ","), lit(""))

    attributes = {
        "ns": concat_distinct(transform(name_servers("ns"), _parent_domain)),
        "isp": col("isp"),
    }
    return (
        attributes
        | {"network": concat_distinct(_network_prefixes("a", 3))}
        | _service_providers()
    )
