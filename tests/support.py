"""Helpers shared by the tests."""

import math
import os
import re
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonesift.operators.lookups import Lookups
from zonesift.schemas import DNS_ANSWERS_SCHEMA, LOOKUP_SCHEMAS, parse_schema
from zonesift.session import build_session

AS_OF = datetime(2024, 2, 1)
START = datetime(2024, 1, 10)
NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}

# Reduce the code compilation, memory allocation and file creation overhead that dominates small jobs.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_FAST_SPARK_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def start_session(work: Path) -> SparkSession:
    """Start a local session that allows one task retry and uses a DST time zone to expose time zone dependence."""
    test_conf = {
        "spark.master": "local[*,2]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(work / "warehouse"),
        "spark.checkpoint.dir": str(work / "checkpoints"),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{_FAST_JVM_OPTIONS} -Dderby.stream.error.file={work / 'derby.log'}",
    }
    spark = build_session("zonesift-tests", _FAST_SPARK_CONF | test_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's configuration."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the folder's tables and return the sorted rows."""
    return sorted(connect_duckdb(folder).sql(sql).fetchall(), key=_row_sort_key)


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_archive(path: Path, members: Mapping[str, str]) -> str:
    """Write a ZIP archive of text members."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return str(path)


def list_data_files(folder: Path) -> set[Path]:
    """List the Parquet files under a folder. Every write produces new file names."""
    return {path for path in folder.rglob("*.parquet") if path.is_file()}


def at_minute(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from dicts (missing columns become null), tuples or single-column values."""
    schema = parse_schema(schema) if isinstance(schema, str) else schema

    def to_dict(row) -> dict:
        if isinstance(row, dict):
            return row
        return dict(
            zip(schema.names, row if isinstance(row, tuple) else [row], strict=True)
        )

    return spark.createDataFrame(
        pa.Table.from_pylist([*map(to_dict, rows)], to_arrow_schema(schema)), schema
    )


def make_lookups(spark: SparkSession, **entries: Iterable) -> Lookups:
    """Build lookup tables from the given entries. Unspecified tables are empty."""
    return Lookups(
        **{
            name: make_df(spark, schema, entries.get(name, []))
            for name, schema in LOOKUP_SCHEMAS.items()
        }
    )


def make_resolver_log(
    spark: SparkSession, *lookups: tuple[str, str, list[str] | str]
) -> DataFrame:
    """Build a resolver log from ``(qname, qtype, records or failure status)`` lookups spaced one minute apart."""
    rows = []
    for index, (qname, qtype, outcome) in enumerate(lookups):
        records, status = (
            ([None], outcome) if isinstance(outcome, str) else (outcome, "ok")
        )
        rows += [
            (index, qname, qtype, pos, record, status, at_minute(index))
            for pos, record in enumerate(records)
        ]
    return make_df(spark, DNS_ANSWERS_SCHEMA, rows)


def assert_evaluates_to(
    spark: SparkSession, expression: Column, cases: Mapping, schema: str = "value"
) -> None:
    """Assert that the expression matches ``cases``, a mapping of input rows to expected values."""
    results = make_df(spark, schema, cases).select(expression).collect()
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@contextmanager
def stopping_after(
    monkeypatch, owner: type, method: str, calls: int = 1
) -> Iterator[None]:
    """Inject a failure after the given number of calls to a method and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise InterruptedError("stopped on purpose")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, call_then_fail)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this includes the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measuring(spark: SparkSession) -> Iterator[Counter]:
    """Sum the ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` metrics of all stages run within the block."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    # Spark evicts skipped stages from the status store early, so their info may be missing.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    for stage in map(context.statusStore().lastStageAttempt, retained_stage_ids):
        metrics["rows_read"] += stage.inputRecords()
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
        metrics["bytes_shuffled"] += stage.shuffleWriteBytes()


def corrupt_files(folder: Path) -> None:
    """Corrupt the Parquet files under a folder so that any job that reads one fails."""
    files = list_data_files(folder)
    assert files
    for file in files:
        file.write_text("corrupt on purpose")


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each selected test that uses the fixture; yield futures by test name.

    Single-threaded planning dominates query time on small tables, so several queries can run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {test.name: pool.submit(check, **test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _to_comparable(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or row collections are equal, ignoring order but counting duplicates."""
    actual_counts, expected_counts = (
        Counter(
            tuple(map(_to_comparable, row))
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {sorted(extra, key=repr)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = connection.sql(sql)
    assert [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes] == [
        (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(df, expected.fetchall())
