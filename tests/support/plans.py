"""Helpers for inspecting and controlling Spark physical plans."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from martwright.operators import lookup
from tests.support.settings import session_settings

_UNSCALABLE_OPERATORS = re.compile(r"CartesianProduct|Broadcast\w+|BatchEvalPython")


def explain_plan(df, mode="formatted"):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def assert_plan_is_scalable(df):
    """Assert that the plan has no Cartesian products, broadcasts or row-at-a-time Python UDFs.

    Only global aggregates may shuffle to a single partition. Assumes automatic broadcast joins
    are disabled.
    """
    plan = explain_plan(df, "simple")
    assert not _UNSCALABLE_OPERATORS.search(plan), plan
    for child_operator in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[\]", child_operator), plan


@contextmanager
def as_if_data_were_large(spark):
    """Force large-data code paths on small inputs: no broadcasts, multiple partitions, salted keys.

    Also check that every Parquet write within the context has a scalable plan.
    """
    original_write = DataFrameWriter.parquet

    def checked_write(writer, path):
        assert_plan_is_scalable(writer._df)
        original_write(writer, path)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        patch.setattr(lookup, "_SAMPLE_FRACTION", 1.0)
        yield
