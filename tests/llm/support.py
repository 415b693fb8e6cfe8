"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa

# Names the operators use for internal or output columns. Input columns with the same names
# must not be mistaken for them.
CONFLICTING_COLUMNS = (
    "anchor body content count document end epoch failures held_out ids kept n_words part row "
    "score shingles size spans start target toxic value words"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, vocabulary=5000):
    """Return a text of ``n_words`` words sampled from a synthetic vocabulary."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeioulmnrt")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER_CASE)


def edge_case_rows():
    """Return (doc_id, text) rows with nulls, empty and very long texts, ties and duplicates."""
    return [
        (-7, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r "),
        (9003, "One"),
        (9004, "naïve Éclair 😀 漢字 x\x1cy\x00 \u0085end\n\n"),
        (9005, generate_text("long", 30_000)),
        (9006, "x" * 200_000),
        (9007, generate_text("twin", 40)),
        (9007, generate_text("twin", 40)),
        (9008, "an earlier text under the same id"),
        (9008, generate_text("twin", 40)),
        (2**40, "12345 !!!"),
        (None, generate_text("nameless", 30)),
    ]


def deduplicate_by_id(rows):
    """Map each non-null doc_id to its lexicographically greatest text."""
    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )
    return dict(sorted_docs)


def table(spark, rows, **column_types):
    """Create a DataFrame with the given Arrow types, coalesced to at most three partitions."""
    columns = zip(*rows) if rows else [[]] * len(column_types)
    arrays = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(column_types.items(), columns)
    }
    return spark.createDataFrame(pa.table(arrays)).coalesce(3)


def documents(spark, rows, *other_columns):
    """Create a DataFrame of (doc_id, text, *other_columns) plus all the conflicting columns."""
    column_types = {
        "doc_id": pa.int64(),
        **dict.fromkeys(("text", *other_columns), pa.string()),
    }
    conflicting_exprs = (
        f"'clash' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "dotted.name")
    )
    return table(spark, rows, **column_types).selectExpr("*", *conflicting_exprs)


def run_sql(statement, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection.sql(statement).fetchall()
