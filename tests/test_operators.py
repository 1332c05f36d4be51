"""Tests that generic operators match brute-force results and handle data skew."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from martwright.operators import agreement, candidates, components, overlap
from martwright.operators.agreement import majority_agreement
from martwright.operators.frames import first_per_key, run_concurrently
from martwright.operators.lookup import anti_join, lookup
from martwright.operators.ordering import (
    number_rows,
    rank_descending,
    running_totals,
    add_serial_numbers,
)
from tests.support.compare import collect_sorted_rows
from tests.support.settings import session_settings


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(
    spark, plans_for_large_data, chance, how, null_safe
):
    keys = [chance.choice([1, 1, None, chance.randrange(50)]) for _ in range(600)]
    df = spark.createDataFrame(enumerate(keys), "id long, key long")
    lookup_df = spark.createDataFrame(
        [(k, str(k)) for k in [None, *range(30)]], "other int, x string"
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.other) if null_safe else df.key == lookup_df.other
    )
    expected_df = df.join(lookup_df, join_condition, how).drop("other")
    actual_df = lookup(df, lookup_df.toDF("key", "x"), "key", how, null_safe=null_safe)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_lookup_balances_skewed_key_across_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    skewed_df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 50000) AS key"
    )
    with session_settings(spark, settings):
        joined_df = lookup(skewed_df, spark.range(50_000).toDF("key"), "key")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 1.6 * 300_000 / 32


@pytest.mark.parametrize("threshold", ["-1", "1000", "10MB"])
def test_anti_join_is_null_safe(spark, threshold):
    batch_df = spark.range(4).selectExpr("nullif(id, 0) * 400 AS key")
    existing_df = spark.range(5000).selectExpr("nullif(id % 1000, 0) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted_rows(anti_join(batch_df, existing_df, ["key"])) == [
            (1200,)
        ]


def test_first_per_key_keeps_entire_first_row(spark):
    df = spark.createDataFrame(
        [("a", 2, "y"), ("a", 1, None), (None, 3, "x")], ["k", "n", "v"]
    )
    assert collect_sorted_rows(first_per_key(df, ["k"], "n")) == [
        ("a", 1, None),
        (None, 3, "x"),
    ]


def test_row_numbers_running_totals_and_ranks_span_partitions(
    spark, plans_for_large_data, chance
):
    data = [
        (n, chance.choice(["x", "x", "y", None]), chance.choice([0, 0, n]))
        for n in range(900)
    ]
    df = spark.createDataFrame(
        chance.sample(data, len(data)), "id long, team string, v long"
    )
    order_by = [desc("v"), "id"]
    sorted_data = sorted(data, key=lambda row: (-row[2], row[0]))

    expected_row_numbers = [(*row, n) for n, row in enumerate(sorted_data, 1)]
    assert collect_sorted_rows(number_rows(df, order_by, "n")) == sorted(
        expected_row_numbers
    )

    cumulative_sums = itertools.accumulate(row[2] for row in sorted_data)
    expected_totals = [
        (*row, total) for row, total in zip(sorted_data, cumulative_sums)
    ]
    assert collect_sorted_rows(
        running_totals(df, order_by, {"sum": col("v")})
    ) == sorted(expected_totals)

    expected_ranks = [
        (*row, 1 + sum(other[1] == row[1] and other[2] > row[2] for other in data))
        for row in data
    ]
    assert (
        collect_sorted_rows(rank_descending(df, "v", "id", "rank", within=["team"]))
        == expected_ranks
    )


def test_serial_numbers_fall_back_to_dense_numbering_to_avoid_overflow(spark):
    boundary_rows = [(-(2**63),), (5,), (2**63 - 1,)]
    df = spark.createDataFrame(boundary_rows, "n long")
    numbered_df, span = add_serial_numbers(df, {"n": (-(2**63), 2**63 - 1)}, "serial")
    assert (span, [serial for _, serial in collect_sorted_rows(numbered_df)]) == (
        3,
        [1, 2, 3],
    )


def test_serial_numbers_increase_monotonically_over_composite_key(spark):
    df = spark.createDataFrame(
        [(-4, 1), (-4, 3), (2, 1), (2, 2)], "file long, record long"
    )
    numbered_df, span = add_serial_numbers(
        df, {"file": (-4, 2), "record": (1, 3)}, "serial"
    )
    assert (span, [serial for *_, serial in collect_sorted_rows(numbered_df)]) == (
        21,
        [1, 3, 19, 20],
    )


def test_connected_components_converge_quickly_on_long_chain(
    spark, chance, monkeypatch
):
    merge_calls = []
    original_merge = components._merged_edges
    monkeypatch.setattr(
        components,
        "_merged_edges",
        lambda *args: merge_calls.append(1) or original_merge(*args),
    )
    chain = list(range(1000)) + chance.sample(range(1000, 2000), 1000)
    node_keys = [
        (node, i + offset) for i, node in enumerate(chain) for offset in (0, 1)
    ]
    node_keys += [(node, -1) for node in range(3000, 4000)] + [
        (5000, None),
        (5001, None),
    ]

    components_df = components.connected_groups(
        spark.createDataFrame(node_keys, "node long, key long")
    )
    node_counts = Counter(collect_sorted_rows(components_df, "component", "size"))
    assert node_counts == {
        (0, 2000): 2000,
        (3000, 1000): 1000,
        (5000, 1): 1,
        (5001, 1): 1,
    }
    assert len(merge_calls) <= 20


def test_tiled_group_emits_each_candidate_pair_once(
    spark, plans_for_large_data, monkeypatch
):
    monkeypatch.setattr(candidates, "TILE_SIZE", 8)
    signatures_df = spark.range(70).selectExpr(
        "id AS item", "greatest(id, 59) AS signature"
    )
    pairs_df = candidates.candidate_pairs(signatures_df, ["signature"])
    assert collect_sorted_rows(pairs_df) == list(itertools.combinations(range(60), 2))


def test_recurring_pairs_are_exact_with_large_baskets(
    spark, plans_for_large_data, chance
):
    basket_sizes = [150, 90, 90, 60, 40, 33, 32] + [
        chance.randint(1, 5) for _ in range(200)
    ]
    baskets = [sorted(chance.sample(range(200), size)) for size in basket_sizes]
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    actual_df = overlap.recurring_pairs(
        spark.createDataFrame(basket_items, "basket long, item long")
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n > 1
    )


def test_recurring_pairs_avoids_pair_explosion_on_million_item_basket(spark):
    large_basket_df = spark.range(1_000_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(4).selectExpr("id DIV 2 AS basket", "id AS item")
    assert collect_sorted_rows(
        overlap.recurring_pairs(large_basket_df.union(small_baskets_df))
    ) == [(0, 1, 2), (2, 3, 2)]


@pytest.mark.parametrize(
    "batch_rows, held_cells", [("37", 10_000), ("37", 0), ("3", 15)]
)
def test_majority_agreement_is_exact_when_keys_span_arrow_batches(
    spark, plans_for_large_data, chance, monkeypatch, batch_rows, held_cells
):
    monkeypatch.setattr(agreement, "_HELD_CELLS", held_cells)
    values = ["a", "a", "b", "a|b", "ÿ", "", None]
    data = [
        (n, chance.choice(values), str(chance.randrange(60)), chance.choice(values))
        for n in range(500)
    ]
    expected = []
    for key_idx, col_idx in itertools.product((1, 2), (1, 2, 3)):
        counts = Counter(
            (row[key_idx], row[col_idx])
            for row in data
            if row[key_idx] and row[col_idx]
        )
        mode_counts = {key: n for (key, _), n in reversed(counts.most_common())}
        expected.append(
            (
                key_idx - 1,
                col_idx - 1,
                len(mode_counts),
                counts.total(),
                sum(mode_counts.values()),
            )
        )

    df = spark.createDataFrame(data, "id long, x string, y string, z string")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert (
            collect_sorted_rows(
                majority_agreement(df, "id", ["x", "y"], ["x", "y", "z"])
            )
            == expected
        )


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
