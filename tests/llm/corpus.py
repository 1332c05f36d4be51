"""Small test corpora. All words, texts and URLs are synthetic."""

import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from martwright.statements import get_job_statement

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}
# Column names the operators use internally. Added to every edge-case table to expose collisions.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "item",
    "count",
    "digest",
    "spans",
    "score",
    "kept",
    "ids",
    "position",
)
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "bb": "ber gor dal wen sch ung lich ö zep vor heim ach".split(),
    "cc": "ля до ры жу пе со ны ва шо ке би зу".split(),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "12 345",
    "a",
    "two words",
    "two  words\n",
    "nul\x00byte and\xa0no-break\u2003space",
    "😀 é 漢字 it's I'LL <|endoftext|>",
    "x" * 30_000,
    "spam " * 500,
    "spam " * 40,
)


def generate_words(seed: int, num_words: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    return " ".join(generate_words(seed, num_words, lang))


def junk(seed: int, lang: str = "aa") -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated phrase."""
    words = generate_words(seed, 80, lang)
    return ["!! ".join(words).upper(), "$$# ".join(words), " ".join(words[:3] * 30)][
        seed % 3
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts, num_partitions: int = 3):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return df.repartition(num_partitions)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    langs = list(SYLLABLES)
    passage = generate_text(900, 60)
    original = generate_text(901, 150)
    texts = [
        (generate_text(n, 20 + 3 * n, langs[n % 3]), langs[n % 3], 1) for n in range(90)
    ]
    texts += [(junk(n), "aa", 0) for n in range(100, 130)]
    texts += [
        (f"{generate_text(n, 70)}\n{passage}\t{generate_text(-n, 9)}", None, None)
        for n in range(200, 204)
    ]
    texts += [(apply_random_edits(original, n, n % 4), "aa", None) for n in range(40)]
    texts += [
        (generate_text(902, 25_000), "aa", 1),
        *((text, None, None) for text in EDGE_CASE_TEXTS * 2),
    ]
    doc_ids = [7 * n - 50 for n in range(len(texts) - 1)] + [2**62]
    sources = ["web", "web", "books", None, "code"]

    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16))
    vectors = [
        (centroids[n % 30 * (n % 2)] + rng.normal(0, 0.12, 16)).tolist()
        for n in range(150)
    ]
    vectors += [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0],
    ] * 3
    vectors += [vectors[0], [1.0, 2.0, 0.0], [2e30, 4e30], [1e-40, 2e-40]]

    hosts = [
        "example.com",
        "WWW.Example.COM",
        "a.www.example.com",
        "notexample.com",
        "x.net",
        "É",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/1",
        "/es/a?b",
        "?/fr/",
        "/fr/#x",
        "/x/http://y.net/es/",
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [None, "", "example.com/en/", "://", "://com/", "a://.com/"]
    urls.append("http://example.com:80/en/")
    return {
        "documents": [
            (
                doc_id,
                text,
                lang,
                sources[doc_id % 5],
                len(text) if text and doc_id % 9 else None,
            )
            for doc_id, (text, lang, _) in zip(doc_ids, texts)
        ],
        "labels": [
            (doc_id, quality) for doc_id, (_, _, quality) in zip(doc_ids, texts)
        ],
        "embeddings": [
            (n, v, [1, 1, 1, 2, None][n % 5]) for n, v in enumerate(vectors)
        ],
        "pages": list(
            enumerate([*urls, urls[3], f"http://{'a.' * 9000}com/{'b' * 9000}"])
        ),
    }


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "x")
    for name, column_types in SCHEMAS.items():
        rows = [
            dict(zip(column_types, row), **extra_columns)
            for row in tables.get(name, [])
        ]
        schema = pa.schema(
            column_types | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def table(folder: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_reference_sql(report, folder: str) -> list[tuple]:
    """Run a report's reference SQL in DuckDB and return the rows sorted by ID."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return sorted(connection.sql(get_job_statement(report)).fetchall())
