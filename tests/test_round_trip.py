"""Tests that round-trip reconciliation checks every sale but shuffles each distinct string about once."""

import random

from martwright.quality.reconciliation import round_trip_differences
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_sale, make_staged_rows
from tests.support.traffic import measure_shuffle_bytes


def test_long_strings_are_not_shuffled_per_sale(spark, extract, plans_for_large_data):
    # Use long, random descriptions so shuffle compression cannot hide repeated values.
    descriptions = [random.Random(seed).randbytes(25_000).hex() for seed in range(2)]
    sales = [
        make_sale(product_description=descriptions[n % 4 == 3]) for n in range(400)
    ]
    input_dir = extract(staged_sales=make_staged_rows(*sales))
    shuffle_bytes, diffs = measure_shuffle_bytes(
        spark, lambda: collect_sorted_rows(round_trip_differences(spark, input_dir))
    )
    assert [row for row in diffs if row[3]] == [
        ("product", "product_description", 400, 100)
    ]
    assert 0 < shuffle_bytes < 40 * len(descriptions[0])
