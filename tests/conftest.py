import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import sample_data_dir, make_df, start_session
from zonesift.operators.suffixes import SuffixRules


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows added."""
    return write_edge_case_tables(
        sample_data_dir("sf0.001"), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Return a directory containing an empty version of every table."""
    return write_empty_tables(
        sample_data_dir("sf0.001"), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def suffixes(spark) -> SuffixRules:
    rules = [
        ("test", "exact"),
        ("xa", "exact"),
        ("co.xa", "exact"),
        ("sites.host.test", "exact"),
        ("bücher.xa", "exact"),
        ("wild", "wildcard"),
        ("www.wild", "exception"),
    ]
    return SuffixRules(make_df(spark, "rule kind", rules))
