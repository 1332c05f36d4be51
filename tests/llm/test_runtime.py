from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from martwright.llm.runtime import _STEP_SETTINGS, stored
from martwright.llm.url_filter import apply_url_rules
from martwright.sources.filesystem import Location
from martwright.sources.scratch import materialize, short_lived_scratch
from tests.support.compare import collect_sorted_rows


def test_files_distributed_to_executors_survive_scratch_cleanup(spark):
    pages_df = spark.createDataFrame([("http://a.test/",)], "url string")
    rules_df = spark.createDataFrame(
        [("a.test", "block")], "rule string, verdict string"
    )
    with short_lived_scratch():
        verdicts_df = apply_url_rules(pages_df, rules_df)
    distributed_files = [urlparse(file).path for file in spark.sparkContext.listFiles]
    assert {file.rpartition(".")[2] for file in distributed_files} == {"zip", "parquet"}
    assert all(Location(spark, file).exists() for file in distributed_files)
    assert collect_sorted_rows(verdicts_df, "verdict") == [("block",)]


def test_failed_step_deletes_scratch_tables_and_restores_settings(spark):
    scratch_files = []

    @stored
    def failing_step(df):
        scratch_files.extend(materialize(df).inputFiles())
        return df.select(lit(1 // 0))

    original_settings = [spark.conf.get(name) for name in _STEP_SETTINGS]
    with pytest.raises(ZeroDivisionError):
        failing_step(spark.range(3))
    assert scratch_files and not any(
        Location(spark, file).exists() for file in scratch_files
    )
    assert [spark.conf.get(name) for name in _STEP_SETTINGS] == original_settings
