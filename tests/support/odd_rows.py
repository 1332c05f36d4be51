"""Generate a small extract of edge-case rows. All values, including corrupt ones, are synthetic.

Keys are sampled from small pools to force collisions, and are skewed so that the first value in
each pool accounts for over a third of the rows. Only each table's first column is unique.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa

from martwright.model.retail import SOURCES
from tests.support.extracts import SCHEMAS, csv_text

_TEXTS = [
    "a@x",
    "A@x",
    "a@x ",
    "b@x",
    " ",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "🐾",
    "ｚ",
    "NULL",
]
_CSV_EDGE_CASES = ['say "hi", twice', "two\nlines", "back\\", "cr\r\nlf", '"', "#"]
_PARSABLE_VALUES = {
    "int": ["2", " 12", "+3", "-1", "0", "007", "2147483647"],
    "decimal(10,2)": [
        "5.00",
        "10",
        ".5",
        "40.",
        "1.2e2",
        " 1.005 ",
        "-2.675",
        "99999999.99",
    ],
    "decimal(3,1)": ["4.25", "5", "0", "99.9"],
    "date": [
        "3/7/2024",
        "03/07/2024",
        "2/29/2024",
        "12/31/2023",
        "1/1/2021",
        "10/10/1582",
    ],
}
_UNPARSABLE_VALUES = {
    "int": ["1.5", " ", "two", "2147483648", "\t3", "3\n", "٣"],
    "decimal(10,2)": ["NaN", "12,50", "99999999.995", "1e", ".", "1.5d"],
    "decimal(3,1)": ["99.95", "4/5"],
    "date": [
        "2/30/2024",
        "2024-03-07",
        "3/7/24",
        " 3/7/2024",
        "3/7/2024\n",
        "1/1/0000",
    ],
}
_NON_NULLABLE_COLUMNS = {
    "wh_customer": {"email"},
    "wh_seller": {"email"},
    "wh_category": {"category_name"},
    "wh_supplier": {"supplier_name"},
}
_STORED_ROW_COUNTS = {
    "wh_fact": 600,
    "wh_customer": 14,
    "wh_pet": 40,
    "wh_seller": 12,
    "wh_store": 14,
    "wh_category": 12,
    "wh_supplier": 14,
    "wh_product": 20,
}


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    sales = [_generate_record(rng) for _ in range(300)]
    sales += [sales[0]] * 150 + rng.choices(sales, k=20)
    rng.shuffle(sales)
    arrival_numbers = rng.sample(range(-500, 5000), len(sales))
    staged_rows = [
        record
        | {
            "arrival_no": arrival_no,
            "file_no": max(arrival_no, 1500) // 60,
            "landed_at": datetime(2024, 3, 31, 23, 30)
            + timedelta(days=arrival_no // 400),
        }
        for arrival_no, record in zip(arrival_numbers, sales)
    ]
    warehouse_tables = {
        name: _generate_stored_rows(rng, name, num_rows)
        for name, num_rows in _STORED_ROW_COUNTS.items()
    }
    return warehouse_tables | {
        "fact_sources": [
            {"sale_id": 2 * n, "file_no": n % 5 or None} for n in range(400)
        ],
        "file_recalls": [
            {"recall_no": -n, "file_no": file_no}
            for n, file_no in enumerate([1, None, 9, 1, 3])
        ],
        "staged_sales": staged_rows,
        "sale_files": _generate_files(rng, sales),
        "wh_date": _generate_date_rows(),
        "wh_pet_trait": [
            {
                "trait_id": n,
                "trait_kind": kind,
                "trait_name": _skewed_choice(rng, _TEXTS),
            }
            for n, kind in enumerate(["type", "breed", "Type", "breed", "type"] * 3)
        ],
    }


def _skewed_choice(rng, pool):
    return pool[0] if rng.random() < 1 / 3 else rng.choice(pool)


def _generate_record(rng):
    def generate_raw_value(source):
        sample = rng.random()
        type_name = source.type.simpleString()
        if sample < 0.08:
            return rng.choice([None, ""])
        if not source.is_text and sample < 0.95:
            return _skewed_choice(rng, _PARSABLE_VALUES[type_name])
        if not source.is_text:
            return rng.choice(_UNPARSABLE_VALUES[type_name])
        if sample > 0.99 and source.limit:
            return "я" * source.limit + rng.choice(["", "   ", "x", "\t"])
        return (
            rng.choice(_CSV_EDGE_CASES)
            if sample > 0.95
            else _skewed_choice(rng, _TEXTS)
        )

    return {source.name: generate_raw_value(source) for source in SOURCES}


def _generate_files(rng, sales):
    def sample_csv(count=12, **csv_options):
        return csv_text(rng.choices(sales, k=count), **csv_options)

    texts = [
        sample_csv(120),
        sample_csv(line_end="\r\n"),
        "",
        sample_csv(0),
        chr(0xFEFF) + sample_csv(always_quote=True),
        "\n\r\n" + sample_csv(line_end="\n\n").rstrip("\n"),
        sample_csv() + "too,few\n",
        None,
        sample_csv().rstrip("\n") + ",one too many",
        sample_csv() + "," * 49 + '"left open',
        "any header\n" + sample_csv().partition("\n")[2],
    ]
    texts += texts[:2]
    rows = [
        {
            "file_no": 7 * n - 20,
            "file_name": f"отчёт [{n % 6}] (copy).csv",
            "csv_text": text,
        }
        for n, text in enumerate(texts)
    ]
    return rng.sample(rows, len(rows))


def _generate_date_rows():
    offsets = [0, 1, 27, 28, 31, 62, 89, 90, 364, 365, 365, 400, 800]
    days = [date(2024, 1, 31) - timedelta(days=offset) for offset in offsets]
    return [
        {
            "date_id": date_id,
            "full_date": day,
            "year": day.year,
            "month": day.month,
            "day": day.day,
            "quarter": (day.month + 2) // 3,
        }
        for date_id, day in enumerate(days)
    ]


def _generate_stored_rows(rng, table_name, num_rows):
    """Generate warehouse rows with zero-based IDs and some deliberately orphaned foreign keys."""

    def generate_value(field):
        if rng.random() < 0.1 and field.name not in _NON_NULLABLE_COLUMNS.get(
            table_name, ()
        ):
            return None
        if pa.types.is_int64(field.type):
            return _skewed_choice(rng, range(16))
        if pa.types.is_int32(field.type):
            return rng.randint(-2, 5)
        if pa.types.is_decimal(field.type):
            return Decimal(rng.choice([10, 10, 25, -10, 0, 995])) / 10
        if pa.types.is_date(field.type):
            return date(2024, 1, 31) - timedelta(days=rng.choice([0, 28, 100, 365]))
        return _skewed_choice(rng, [*_TEXTS[:5], ""])

    id_field, *fields = SCHEMAS[table_name]
    return [
        {id_field.name: n} | {field.name: generate_value(field) for field in fields}
        for n in range(num_rows)
    ]
