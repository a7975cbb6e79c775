"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.session import create_local_dataframe

# Names the operators use for temporary columns, with spelling variants, to test for collisions.
CLASHING_COLUMNS = (
    "key",
    "KEY_",
    "salt",
    "Row",
    "entry",
    "copy",
    "cut",
    "lines",
    "place",
    "digest",
    "a.b",
)


def make_documents(
    spark, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = (F.lit(name).alias(name) for name in CLASHING_COLUMNS)
    return df.select("*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("group"))


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows
    for row in rows:
        assert [row[name] for name in CLASHING_COLUMNS] == list(
            CLASHING_COLUMNS
        ) and row["group"] == {1: 2}


def generate_words(seed: int, n_words: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic order, preserving nulls and duplicates."""
    return sorted(map(tuple, rows), key=repr)
