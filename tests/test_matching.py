"""Tests for fuzzy supplier name matching against a brute-force reference, using synthetic names."""

import itertools
import random
import string

from martwright.matching.suppliers import similar_supplier_names
from martwright.operators.edit_distance import edit_distance_candidates
from martwright.sources.scratch import materialize
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.extracts import make_sale, make_staged_rows

ASCII_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def assert_equals_brute_force(spark, input_dir):
    suppliers = fetch_sql_rows(
        input_dir, "SELECT supplier_city, supplier_name FROM $first_suppliers"
    )
    expected = set()
    for (city_a, name_a), (city_b, name_b) in itertools.combinations(suppliers, 2):
        if city_a == city_b:
            distance = edit_distance(
                *(
                    name.strip(" ").translate(ASCII_TO_LOWER)
                    for name in (name_a, name_b)
                )
            )
            expected |= {(city_a, name_a, name_b, distance)} if distance <= 2 else set()
    actual = collect_sorted_rows(similar_supplier_names(spark, input_dir))
    assert set(actual) == expected
    assert len(actual) == len(expected) > 0


def test_matches_brute_force_on_sample_data(spark, given):
    assert_equals_brute_force(spark, given)


def test_matches_brute_force_on_edge_cases(spark, odd, plans_for_large_data):
    assert_equals_brute_force(spark, odd)


def test_matches_brute_force_on_misspelled_names_of_varying_length(spark, extract):
    rng = random.Random(3)
    alphabet = "abcdefgAB éЖ🐾\n"

    def add_typos(name):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(name))
            replacement = rng.choice(["", rng.choice(alphabet)])
            name = name[:pos] + replacement + name[pos + rng.randint(0, 1) :]
        return name

    lengths = [1, 2, 3, 5, 20, *range(45, 52), 150]
    base_names = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    sales = [
        make_sale(
            supplier_name=add_typos(name),
            supplier_city=rng.choice([None, "", "Southby"]),
        )
        for name in base_names * 12
    ]
    assert_equals_brute_force(spark, extract(staged_sales=make_staged_rows(*sales)))


def test_matches_brute_force_on_short_names_from_two_letter_alphabet(spark, extract):
    names = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("ab", repeat=length)
    ]
    rng = random.Random(4)
    sales = [
        make_sale(supplier_name=f" {name}", supplier_city=f"town {rng.randrange(200)}")
        for name in names * 6
    ]
    assert_equals_brute_force(spark, extract(staged_sales=make_staged_rows(*sales)))


def test_common_prefix_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(5)
    prefix = "the international pet food and accessories company of"
    names = [
        prefix + "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(4000)
    ]
    names += ["x" * 20_000 + "end", "y" + "x" * 20_000 + "and"]
    names_df = spark.createDataFrame(enumerate(names), "item bigint, text string")
    candidates = collect_sorted_rows(
        edit_distance_candidates(
            materialize(names_df.selectExpr("*", "'city' AS group"))
        )
    )
    assert (4000, 4001) in candidates
    assert len(candidates) < 40
