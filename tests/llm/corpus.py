"""Synthetic test documents and edge-case rows that every operator must handle."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "doc",
    "node",
    "size",
    "words",
    "spans",
    "digest",
    "position",
    "total",
    "slice",
    "weight",
    "label",
    "content",
    "entry",
    "queue",
    "kept",
    "count",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "w" + "".join("aeiklmnstu"[int(digit)] for digit in str(n)) for n in word_ids
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, and duplicate IDs and rows."""
    duplicate_text = generate_text(-1, 80)
    return [
        (900, None, None, None),
        (901, "", "en", "web"),
        (902, " \t\r\n\x0b\x0c ", None, "web"),
        (903, "één wörd 😀 \x00 İß x", "de", None),
        (904, duplicate_text, "en", "web"),
        (904, duplicate_text, "en", "web"),
        (904, generate_text(-2, 70), "en", "books"),
        (None, generate_text(-3, 60), "en", "books"),
        (None, generate_text(-3, 60) + " " + generate_text(-4, 3), "en", "web"),
        (None, None, None, None),
        (
            -5,
            "\n".join(generate_text(-10 - line, 300) for line in range(100)),
            "en",
            "books",
        ),
        (1 << 62, "x" * 5000, "en", ""),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows and add conflicting columns."""
    df = spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )
    return df.coalesce(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def get_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows(table: str = "documents") -> list[tuple]:
    rows = pq.read_table(os.path.join(get_sample_dir(), f"{table}.parquet")).to_pylist()
    return [tuple(row.values())[:4] for row in rows]


def query_sample_data(sql: str) -> Counter:
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(os.path.join(get_sample_dir(), f"{table}.parquet")).to_view(
            table
        )
    return Counter(conn.sql(sql).fetchall())


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
