"""Intermediate tables materialized on shared storage, so that they survive executor loss."""

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import get_ident
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from zonesift.sources.files import create_temp_folder, qualify_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# The innermost scratch scope of each thread, keyed by thread ID.
_scopes: dict[int, ExitStack | None] = {}


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        root := spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    warehouse = qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse.startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"{warehouse}/scratch"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created inside the block, e.g. after a micro-batch."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scopes.update, {get_ident(): _scopes.get(get_ident())})
        _scopes[get_ident()] = cleanup_stack
        yield


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new, empty folder under ``spark.checkpoint.dir`` or, where that is unset, in the warehouse.

    It lasts until the enclosing ``scratch_scope`` ends, or else the application.
    """
    scratch_dir = f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    cleanup = create_temp_folder(spark, scratch_dir)
    if scope := _scopes.get(get_ident()):
        scope.callback(cleanup)
    return scratch_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a path that does not exist yet, inside a new scratch directory."""
    return f"{create_scratch_dir(spark, label)}/{label}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, prevents non-deterministic values from being recomputed, and gives the planner
    accurate size statistics.
    """
    scratch_dir = create_scratch_dir(df.sparkSession, label)
    df.write.mode("append").parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def materialize_and_measure(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")), label)
    return materialized_df, observation.get["value"]


def materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    return materialize_and_measure(df, label, count("*"))
