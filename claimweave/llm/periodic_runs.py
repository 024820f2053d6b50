"""Detect and collapse consecutively repeated passages, typical of looping text generators, scrapers and spam.

Words are split on ASCII whitespace and compared exactly. Each text is scanned in a single left-to-right pass by
:mod:`claimweave.llm.squares`. There is no shuffle, so hot sources and duplicate documents cause no skew.
"""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, get, when

from claimweave.llm.arrays import struct_column
from claimweave.llm.batches import make_text_udf, with_struct_fields
from claimweave.llm.squares import Run, OnlineSquareDetector

MIN_WORDS, MIN_REPEATS = 6, 4

_RESULT_SCHEMA = """n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>,
    n_dropped BIGINT, collapsed STRING"""
_RUNS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
_SPACE_AND_WORD = re.compile(rb"\s*+\S+")


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: float = MIN_REPEATS
) -> DataFrame:
    """Add columns for the periodic runs in ``text`` and for the text with their repeats removed.

    A run is a maximal span in which words ``period`` apart are equal, using the smallest such period. It must
    cover at least ``min_words`` words and ``min_repeats`` periods. Runs may overlap and nest.

    * ``n_words``, and ``runs``: each run's ``start``, ``length`` and ``period`` in words, sorted by start, then period
    * ``n_dropped``: the number of words that fall in any run after its first period
    * ``collapsed``: the text without those words and the whitespace before each, otherwise unchanged

    A null or empty text has no words and is returned unchanged. Texts are never truncated, and periods have no
    upper bound. Duplicate rows get identical results. Other columns are preserved unless they have these names,
    and empty input gives empty output.
    """
    if min_repeats < 2:
        raise ValueError("A run has at least two periods.")
    runs_udf = make_text_udf(
        partial(_find_runs, min_words=min_words, min_repeats=min_repeats),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, runs_udf("text")).withColumn(
        "collapsed", coalesce("collapsed", "text")
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first of the sorted runs with the highest exact length-to-period ratio, or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _find_runs(texts: pa.Array, min_words: int, min_repeats: float) -> pa.Array:
    """Find each text's runs. ``collapsed`` is null if there are none, to avoid sending the text back to the JVM."""
    word_counts = []
    runs_per_text = []
    dropped_counts = []
    collapsed_texts = []
    for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
        words = text.split()
        all_runs = OnlineSquareDetector().extend(words).runs()
        runs = [
            run
            for run in all_runs
            if run.length >= max(min_words, min_repeats * run.period)
        ]
        collapsed = _drop_repeats(text, runs) if runs else None
        word_counts.append(len(words))
        runs_per_text.append(runs)
        dropped_counts.append(len(words) - len(collapsed.split()) if runs else 0)
        collapsed_texts.append(collapsed)
    return struct_column(
        n_words=pa.array(word_counts, pa.int64()),
        runs=pa.array(runs_per_text, _RUNS_TYPE),
        n_dropped=pa.array(dropped_counts, pa.int64()),
        collapsed=pa.array(collapsed_texts, pa.binary()).view(pa.string()),
    )


def _drop_repeats(text: bytes, runs: list[Run]) -> bytes:
    stripped = text.rstrip()
    tokens = _SPACE_AND_WORD.findall(stripped)
    for start, length, period in runs:
        tokens[start + period : start + length] = [b""] * (length - period)
    return b"".join(tokens) + text[len(stripped) :]
