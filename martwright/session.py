"""Spark session setup for local development."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session. Jobs can run in any session and never modify its config."""
    builder = SparkSession.builder.appName("martwright").master(f"local[{cores}]")
    return builder.config(map=_DEFAULTS | dict(settings or {})).getOrCreate()
