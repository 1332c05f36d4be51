import pyarrow as pa
import pytest

from martwright.llm.reports import url_verdicts
from martwright.llm.url_filter import find_first_match, apply_url_rules
from tests.llm.corpus import run_reference_sql
from tests.support.compare import collect_sorted_rows
from tests.support.plans import explain_plan

RULES_SCHEMA = "rule string, verdict string"


def test_verdicts_match_reference_sql(spark, corpus):
    assert collect_sorted_rows(url_verdicts(spark, corpus)) == run_reference_sql(
        url_verdicts, corpus
    )


def test_plan_avoids_shuffle_and_prunes_html_column(spark, given):
    plan = explain_plan(url_verdicts(spark, given))
    assert "Exchange" not in plan and "html" not in plan


@pytest.mark.parametrize("max_index_bytes", [2**30, 0], ids=["searched", "joined"])
def test_longest_matching_rule_takes_precedence(
    spark, without_broadcasts, max_index_bytes
):
    rules = [(f"site{n}.test", "block") for n in range(500)]
    rules += [
        ("SITE7.test/Ok", "allow"),
        ("both.test", "allow"),
        ("both.test", "block"),
    ]
    rules += [
        ("a.b.test", "allow"),
        ("b.test/c", "block"),
        ("/", "allow"),
        (None, "allow"),
    ]
    rules += [("unjudged.test", None), ("é.test/ü", "allow")]
    expected = {
        "http://x.site499.test": ("site499.test", "block"),
        "http://site7.test/Okay": ("site7.test/Ok", "allow"),
        "http://site7.test/ok": ("site7.test", "block"),
        "http://both.test/": ("both.test", "block"),
        "http://a.b.test/c": ("a.b.test", "allow"),
        "http://é.test/üü": ("é.test/ü", "allow"),
        "http://mysite7.test/": (None, "block"),
        "http://unjudged.test/": (None, "block"),
        "file:///": (None, "block"),
    }
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in expected] * 2, ["url", "rule", "match"]
    )
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), "block", max_index_bytes
    )
    assert verdicts_df.columns == ["url", "match", "host", "path", "rule", "verdict"]
    expected_rows = sorted(
        [(url, 2, *outcome) for url, outcome in expected.items()] * 2
    )
    assert (
        collect_sorted_rows(verdicts_df, "url", "match", "rule", "verdict")
        == expected_rows
    )


def test_uses_default_verdict_without_rules(spark):
    pages_df = spark.createDataFrame([("http://a.test/",)], ["url"])
    verdicts_df = apply_url_rules(pages_df, spark.createDataFrame([], RULES_SCHEMA))
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [(None, "allow")]


def test_rejects_unknown_verdict(spark):
    pages_df = spark.createDataFrame([], "url string")
    with pytest.raises(Exception, match="neither allow nor block: deny"):
        apply_url_rules(
            pages_df, spark.createDataFrame([("a.test", "deny")], RULES_SCHEMA)
        )


def test_resolves_digest_collisions_by_comparing_strings():
    segment = pa.record_batch(
        {"digest": [5, 5], "rule": ["a", "b"], "blocked": [False, True]}
    )
    probes = [
        [{"rule": rule, "digest": 5} for rule in rules]
        for rules in ("c", "cba", "a", "")
    ]
    assert find_first_match([segment], pa.array(probes)).to_pylist() == [
        None,
        {"rule": "b", "blocked": True},
        {"rule": "a", "blocked": False},
        None,
    ]
