import pytest

from martwright.llm import membership
from martwright.llm.membership import might_contain


@pytest.mark.parametrize(
    "most_bits, most_passing", [(2**30, 1400), (2000, 6000), (10, 10_000)]
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, most_bits, most_passing
):
    monkeypatch.setattr(membership, "_MOST_BITS", most_bits)
    predicate = might_contain(spark.range(-5000, 5000, 10), "id")
    matched_keys = {
        key for (key,) in spark.range(-5000, 5000).filter(predicate).collect()
    }
    assert (
        matched_keys >= set(range(-5000, 5000, 10))
        and len(matched_keys) <= most_passing
    )
