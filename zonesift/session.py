"""Spark session setup for CLI jobs."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    # Large plans generate more classes than the default cache size of 100, and iterative and streaming jobs reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The jobs add no session-scoped JARs, and per-session class loaders force every stream to recompile its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults for single-machine runs. Under spark-submit, these come from its options and the cluster configuration.
_STANDALONE_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "zonesift", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active Spark session, or create one. Job results do not depend on this session's configuration."""
    local_conf = {} if "PYSPARK_GATEWAY_PORT" in os.environ else _STANDALONE_SPARK_CONF
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SPARK_CONF, **local_conf, **(extra_conf or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
