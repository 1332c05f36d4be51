"""Tests that model inference recovers the dimensional model behind denormalized records."""

import random

import pytest

from martwright.model.retail import SELF_KEYED_ENTITIES, TEXT_COLUMNS
from martwright.model.spec import names
from martwright.profiling.proposal import propose_dimensional_model, propose_model
from martwright.sources.catalog import read_staging
from tests.support.compare import collect_sorted_rows
from tests.support.traffic import measure_shuffle_bytes


def test_infers_retail_model(spark, given_large):
    proposal = propose_dimensional_model(spark, given_large)
    natural_keys = collect_sorted_rows(
        proposal.filter("role = 'natural key'"), "table_name", "column_name"
    )
    for entity, table in SELF_KEYED_ENTITIES.items():
        assert {
            column
            for table_name, column in natural_keys
            if table_name == f"dim_{entity}"
        } == set(names(table.key_sources))
    entities = proposal.filter("role <> 'code list'")
    assert dict(collect_sorted_rows(entities, "table_name", "parent_table")) == {
        "fact": None,
        "dim_sale_date": "fact",
        "dim_customer": "fact",
        "dim_customer_pet": "dim_customer",
        "dim_seller": "fact",
        "dim_store": "fact",
        "dim_product": "fact",
        "dim_supplier": "dim_product",
    }
    assert_matches_retail_model(dict(zip(TEXT_COLUMNS, proposal.collect())))


def test_infers_retail_model_without_header(spark, given_large):
    positional_names = {
        name: f"c{position}" for position, name in enumerate(TEXT_COLUMNS, 1)
    }
    records = read_staging(spark, given_large).withColumnsRenamed(positional_names)
    proposal = propose_model(records, list(positional_names.values()))
    assert_matches_retail_model(dict(zip(TEXT_COLUMNS, proposal.collect())))


def assert_matches_retail_model(assignments):
    columns_by_entity = {
        "customer": ("email", "first_name", "last_name", "age"),
        "seller": ("email", "first_name", "last_name", "postal_code"),
        "store": ("name", "location", "phone", "email"),
        "supplier": ("name", "contact", "phone", "address"),
        "product": ("name", "brand", "weight", "description"),
    }
    table_by_entity = {}
    for entity, columns in columns_by_entity.items():
        (table_by_entity[entity],) = {
            assignments[f"{entity}_{column}"].table_name for column in columns
        }
    assert len(set(table_by_entity.values()) - {"fact"}) == 5

    pet = assignments["customer_pet_name"]
    assert (
        pet.natural_key
        == f"{assignments['customer_email'].column_name}, {pet.column_name}"
    )
    expected_parents = {
        "supplier_name": table_by_entity["product"],
        "product_category": table_by_entity["product"],
        "customer_pet_name": table_by_entity["customer"],
        "customer_pet_type": pet.table_name,
        "customer_pet_breed": pet.table_name,
    }
    for column, parent in expected_parents.items():
        assert (assignments[column].table_kind, assignments[column].parent_table) == (
            "sub-dimension",
            parent,
        )
    assert (
        assignments["sale_quantity"].role
        == assignments["sale_total_price"].role
        == "measure"
    )


def test_infers_model_for_non_retail_data(spark):
    """Use synthetic library data with several books per author and many loans per reader."""
    rng = random.Random(5)

    def make_loan(arrival_no):
        book_id = rng.randrange(120)
        reader_id = rng.randrange(80)
        return {
            "arrival_no": arrival_no,
            "book_code": f"B{book_id}",
            "book_genre": f"genre {book_id % 3}",
            "author_handle": f"A{book_id // 4}",
            "author_country": f"land {book_id // 4 % 7}",
            "reader_card": f"R{reader_id}",
            "reader_town": f"town {reader_id % 9}",
            "loan_date": f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/2024",
            "loan_fee": f"{rng.uniform(1, 9):.2f}",
        }

    loans = spark.createDataFrame([make_loan(arrival_no) for arrival_no in range(2000)])
    proposal = propose_model(loans, loans.drop("arrival_no").columns)
    assert collect_sorted_rows(
        proposal, "column_name", "table_name", "parent_table", "role"
    ) == [
        ("author_country", "dim_author", "dim_book", "attribute"),
        ("author_handle", "dim_author", "dim_book", "natural key"),
        ("book_code", "dim_book", "fact", "natural key"),
        ("book_genre", "dim_book_genre", "dim_book", "code list"),
        ("loan_date", "dim_loan_date", "fact", "natural key"),
        ("loan_fee", "fact", None, "measure"),
        ("reader_card", "dim_reader", "fact", "natural key"),
        ("reader_town", "dim_reader", "fact", "attribute"),
    ]


def test_independent_columns_shuffle_under_one_byte_per_value_pair(spark):
    columns = [f"c{n}" for n in range(20)]
    text_exprs = [
        f"'text ' || pmod(xxhash64(id, '{column}'), 1000) AS {column}"
        for column in columns
    ]
    records = spark.range(0, 40_000, 1, 2).selectExpr("id AS arrival_no", *text_exprs)
    shuffle_bytes, proposal = measure_shuffle_bytes(
        spark, lambda: propose_model(records, columns).collect()
    )
    assert [row.table_name for row in proposal] == ["fact"] * 20
    assert 0 < shuffle_bytes < 40_000 * 20 * 20


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_assigns_every_column_a_role_for_edge_case_and_empty_input(
    spark, request, folder
):
    proposal = propose_dimensional_model(spark, request.getfixturevalue(folder))
    assert [
        row.column_name for row in proposal.filter("role IS NOT NULL").collect()
    ] == TEXT_COLUMNS
