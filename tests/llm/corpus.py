"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "shard",
    "row",
    "work_",
    "digest",
    "start",
    "part",
    "node",
    "score",
    "n_words",
    "column_0",
    "odd.`name",
)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_on_whitespace(lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def awkward() -> Rows:
    """Return edge-case rows: nulls, empty and very long texts, special characters, and duplicate rows and IDs."""
    rng = random.Random(1)
    passage = " ".join(generate_words(rng, 40))
    return [
        (-(2**63), "lowest id " + passage),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "One"),
        (
            6,
            "Ünï çode İ. é, J̌! 日本語 😀 nul\x00byte it's <|endoftext|> <|ENDOFTEXT|> 12,5",
        ),
        (7, "x" * 20_000),
        (8, " ".join(generate_words(rng, 120_000))),
        (9, passage + " twice"),
        (9, passage + " twice"),
        (10, "first text of this id"),
        (10, "\n" + passage.replace(" ", "  ") + "\n"),
        (None, passage),
        (None, None),
        (2**63 - 1, passage + " highest id"),
    ]


def frame(spark: SparkSession, rows: Rows, clashing: bool = False) -> DataFrame:
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    return (
        docs.select(
            "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )
        if clashing
        else docs
    )


def to_multiset(rows) -> list[str]:
    """Normalize rows for order-insensitive comparison, preserving duplicates."""
    return sorted(repr(tuple(row)) for row in rows)
