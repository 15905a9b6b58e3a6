"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from kentro.frames import create_local_dataframe

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "ßo", "vy", "語", "den", "Pra"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\n\nÉté  à Zürich\r\n 語語 🙂 \x00 end ",
    "a" * 3000,
    "ab " * 2000,
]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(rng: random.Random, n: int) -> str:
    return " ".join(words(rng, n))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with up to `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for replacement in words(rng, n_edits):
        tokens[rng.randrange(len(tokens))] = replacement
    return " ".join(tokens)


def generate_templated_texts(
    rng: random.Random, n: int, n_words: int = 200
) -> list[str]:
    """Generate `n` texts from one template, choosing every tenth word from four alternatives."""
    template = [
        words(rng, 1 if position % 10 != 5 else 4) for position in range(n_words)
    ]
    return [" ".join(map(rng.choice, template)) for _ in range(n)]


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows or from a mapping of id to text."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus columns whose names or types tend to break query plans."""
    extra_columns = {
        name: lit("mine") for name in (*names, "count", "label", "row", "a.b", "_route")
    }
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
