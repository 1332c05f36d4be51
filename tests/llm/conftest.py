import pytest

from martwright.operators import lookup
from tests.llm.corpus import make_edge_case_tables, write_corpus
from tests.support.settings import session_settings


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Force large-data query plans on small inputs: shuffle joins with salted hot keys."""
    monkeypatch.setattr(lookup, "_SAMPLE_FRACTION", 1.0)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with session_settings(spark, spark_conf):
        yield


@pytest.fixture(params=["given", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Path to each test corpus. The edge-case corpus runs with large-data query plans."""
    if request.param == "odd_corpus":
        request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue(request.param)
