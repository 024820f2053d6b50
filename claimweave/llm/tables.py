"""Corpus tables, each stored as ``<folder>/<name>.parquet``.

* ``documents``: doc_id, text, lang, source, n_chars
* ``labels``: doc_id, toxic (0 or 1), for a subset of the documents
* ``benchmark``: item_id, text
* ``pages``: page_id, url, html
* ``embeddings``: vec_id, embedding
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

Folder = str | os.PathLike


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{name}.parquet")


def held_out(folds: int) -> Column:
    """Return a predicate for the holdout set: one in ``folds`` documents by id checksum, plus all with a null id."""
    return expr(f"coalesce(crc32(string(doc_id)) % {folds} = 0, true)")
