"""Test helpers and small synthetic corpora."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "count",
    "key",
    "node",
    "kept",
    "quality",
    "lines",
    "spans",
    "a.b",
)

_SYLLABLES = "an be co de er fi go ha in jo ka lu me no ör pa qué ri su ta".split()


def make_prose(seed, num_words=60):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (index % 9 == 8) for index, word in enumerate(words)
    ).capitalize()


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_rows():
    """Return rows covering null ids and texts, blank and very long texts, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n"),
        (None, make_prose("no id")),
        (None, None),
        (9004, make_prose("repeated")),
        (9004, make_prose("repeated")),
        (9005, make_prose("one text")),
        (9005, make_prose("another text")),
        (-9006, "É 😀 Ünï\x00code"),
        (2**62, make_prose("long", 30_000)),
    ]


def documents(spark, rows):
    """Build a three-partition DataFrame of (doc_id, text) rows plus ``CONFLICTING_COLUMNS``."""
    docs = table(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def ids_and_texts(docs):
    """Collect (doc_id, text) pairs, asserting that the extra columns from ``documents`` are intact."""
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = docs.collect()
    assert all(set(row[2:]) == {"extra"} for row in rows)
    return [row[:2] for row in rows]


def lowercase_tokens(text, pattern=r"[^\x20\x09-\x0D]+"):
    """Lowercase ASCII letters only and return the tokens matching ``pattern``."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def alphanumeric_words(text):
    """Split text into words on ASCII whitespace, punctuation and control characters."""
    return lowercase_tokens(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def read_sample_table(data_dir, name):
    """Read a sample table as an Arrow table."""
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def read_sample_rows(data_dir):
    """Read the sample documents as (doc_id, text) tuples."""
    return [
        (row["doc_id"], row["text"])
        for row in read_sample_table(data_dir, "documents").to_pylist()
    ]


def run_sql(sql, **tables):
    """Run a DuckDB query over the given Arrow tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()
