import ipaddress
import random

from tests.support import assert_evaluates_to
from zonesift.functions import addresses

NUMBERS = [0, 255, 256, 2**31, 2**32 - 1, *random.Random(1).sample(range(2**32), 200)]
VALID = [ipaddress.IPv4Address(number) for number in NUMBERS]


def test_ipv4_to_int_matches_stdlib(spark):
    assert_evaluates_to(
        spark,
        addresses.ipv4_to_int("value"),
        {str(address): int(address) for address in VALID},
    )


def test_reverse_dns_name_matches_stdlib(spark):
    cases = {str(address): address.reverse_pointer for address in VALID}
    assert_evaluates_to(spark, addresses.reverse_dns_name("value"), cases)


def test_ipv4_to_int_returns_null_for_invalid_input(spark):
    invalid = [
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.256",
        "01.2.3.4",
        " 1.2.3.4",
        "1.2.3.4\n",
        "1.2.3.٤",
        "::1",
        "",
        None,
    ]
    assert_evaluates_to(spark, addresses.ipv4_to_int("value"), dict.fromkeys(invalid))


def test_parse_addresses_returns_distinct_valid_addresses(spark):
    cases = {
        "9.0.0.1, 10.0.0.1,9.0.0.1 ,n/a,": ["10.0.0.1", "9.0.0.1"],
        "None": [],
        None: [],
    }
    assert_evaluates_to(spark, addresses.parse_addresses("value"), cases)
