"""Test that majority counts are exact and shuffle only a few bits per value."""

import random
from collections import Counter

import numpy as np
import pytest

from martwright.operators import agreement, blocks, codes
from martwright.operators.agreement import majority_agreement
from martwright.profiling.dependencies import compute_dependency_strengths
from tests.support.compare import collect_sorted_rows
from tests.support.settings import session_settings
from tests.support.traffic import measure_shuffle_bytes

COLUMNS = ["x", "y", "z"]
KEYS = [("x",), ("y",), ("x", "z")]


@pytest.fixture
def records():
    rng = random.Random(3)

    def generate_value(cardinality):
        return rng.choice(
            ["heavy", "", None, *[f"value {rng.randrange(cardinality)}"] * 3]
        )

    return [
        {
            "id": n,
            "x": generate_value(40),
            "y": generate_value(900),
            "z": generate_value(5),
        }
        for n in range(3000)
    ]


def compute_expected_counts(records):
    expected = []
    for key_no, key in enumerate(KEYS):
        for column_no, column in enumerate(COLUMNS):
            populated_rows = [row for row in records if row[key[0]] and row[column]]
            counts = Counter(
                (tuple(row[name] or "" for name in key), row[column])
                for row in populated_rows
            )
            majority_counts = {
                key_value: n for (key_value, _), n in reversed(counts.most_common())
            }
            expected.append(
                (
                    key_no,
                    column_no,
                    len(majority_counts),
                    len(populated_rows),
                    sum(majority_counts.values()),
                )
            )
    return expected


def test_counts_are_exact_with_shared_slots_and_split_keys(spark, records, monkeypatch):
    monkeypatch.setattr(codes, "_LISTED", 30)
    monkeypatch.setattr(agreement, "_HELD_CELLS", 2000)
    monkeypatch.setattr(agreement, "_SAMPLE_FRACTION", 1.0)
    result_df = majority_agreement(spark.createDataFrame(records), "id", KEYS, COLUMNS)
    assert collect_sorted_rows(result_df) == compute_expected_counts(records)


def test_approximate_count_is_upper_bound_on_exact_count(spark, records):
    result_df = majority_agreement(
        spark.createDataFrame(records), "id", KEYS, COLUMNS, rough=True
    )
    for approximate, exact in zip(
        collect_sorted_rows(result_df), compute_expected_counts(records), strict=True
    ):
        assert approximate[:4] == exact[:4] and approximate[4] >= exact[4]


def test_shuffles_under_two_bytes_per_value_per_key(spark):
    columns = [f"c{n}" for n in range(20)]
    exprs = [
        f"'a longer text ' || pmod(xxhash64(id, '{name}'), 500) AS {name}"
        for name in columns
    ]
    df = spark.range(0, 50_000, 1, 2).selectExpr("id AS arrival_no", *exprs)
    shuffle_bytes, actual = measure_shuffle_bytes(
        spark, lambda: compute_dependency_strengths(df, columns[:10], columns).collect()
    )
    assert [row.rows_compared for row in actual] == [50_000] * 190
    assert 0 < shuffle_bytes < 2 * 50_000 * 20 * 10


def test_shuffles_under_three_bits_per_value_repeated_within_a_key(spark):
    cardinalities = {f"c{n}": 20 if n < 10 else 500 for n in range(20)}
    exprs = [
        f"'text ' || pmod(xxhash64(id, '{name}'), {cardinality}) AS {name}"
        for name, cardinality in cardinalities.items()
    ]
    df = spark.range(0, 100_000, 1, 2).selectExpr("id AS arrival_no", *exprs)
    shuffle_bytes, actual = measure_shuffle_bytes(
        spark,
        lambda: compute_dependency_strengths(
            df, list(cardinalities)[:10], list(cardinalities)
        ).collect(),
    )
    assert [row.rows_compared for row in actual] == [100_000] * 190
    assert 0 < 8 * shuffle_bytes < 3 * 100_000 * 20 * 10


def test_counts_are_exact_when_a_key_spans_many_blocks(spark, records, monkeypatch):
    monkeypatch.setattr(agreement, "_GATHERED_BYTES", 2000)
    monkeypatch.setattr(blocks, "_BLOCK_CELLS", 20)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result_df = majority_agreement(
            spark.createDataFrame(records), "id", KEYS, COLUMNS
        )
        assert collect_sorted_rows(result_df) == compute_expected_counts(records)


def test_distinguishes_texts_with_colliding_digests(spark):
    # Crafted collisions: `colliding_text` has the digest of `text`, `blank_collision` that of a blank.
    text = "an ordinary text"
    colliding_text = "00129789S6c93jxo"
    blank_collision = "00058147kRTiNJqg"
    data = [
        (1, text, "a", blank_collision),
        (2, colliding_text, "a", blank_collision),
        (3, colliding_text, "b", None),
    ]
    df = spark.createDataFrame(data, "id long, x string, y string, z string")
    digests_df = df.select(codes.digest("x"), codes.digest("z")).distinct()
    assert [row[1] for row in digests_df.collect()] == [0]
    assert collect_sorted_rows(majority_agreement(df, "id", ["x", "y"], COLUMNS)) == [
        (0, 0, 2, 3, 3),
        (0, 1, 2, 3, 2),
        (0, 2, 2, 2, 2),
        (1, 0, 2, 3, 2),
        (1, 1, 2, 3, 3),
        (1, 2, 1, 2, 2),
    ]


@pytest.mark.parametrize("widest", [2, 8, 9, 16, 31, 32, 33, 56])
def test_block_round_trip_preserves_codes_per_key(widest):
    bit_widths = [widest, widest - 1, 1]
    codec = blocks.make_block_codec(bit_widths)
    rng = np.random.default_rng(widest)
    num_rows = min(codec.most_rows, 1001)
    keys = np.sort(rng.integers(num_rows // 2, size=num_rows))
    input_codes = np.stack(
        [
            rng.choice([0, 2**width - 1, *rng.integers(2**width, size=5)], num_rows)
            for width in bit_widths
        ]
    ).astype(np.uint64)
    actual = codec.unpack(num_rows, *codec.pack(input_codes, keys))
    assert actual.tolist() == [
        column[np.lexsort((column, keys))].tolist() for column in input_codes
    ]
