"""Validate full-table jobs against reference SQL, held-out labels, or an independent implementation."""

import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from claimweave.llm import queries, queries_sql
from claimweave.llm.style_tree import extract_main_text, site_style_trees
from claimweave.llm.training_order import read_sequences
from tests.compare import assert_same_rows
from tests.llm.corpus import to_multiset


@pytest.fixture(scope="module")
def database(corpus_folder):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
        connection.read_parquet(f"{corpus_folder}/{name}.parquet").create_view(name)
    return connection


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["near_duplicates", "contamination", "repeats"],
)
def test_job_matches_reference_sql(spark, corpus_folder, database, job, statement):
    result = job(spark, corpus_folder)
    expected = database.sql(statement)
    assert result.columns == expected.columns
    assert to_multiset(result.collect()) == to_multiset(expected.fetchall())


def test_similar_embeddings_match_reference_sql(spark, corpus_folder, database):
    result = queries.similar_embeddings(spark, corpus_folder)
    expected = database.sql(queries_sql.SIMILAR_EMBEDDINGS)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_unigram_baseline_matches_sql_and_context_tree_compresses_held_out_text(
    spark, corpus_folder, database
):
    scores = (
        queries.language_model_scores(spark, corpus_folder).orderBy("doc_id").toPandas()
    )
    expected = database.sql(queries_sql.UNIGRAM_SCORES).order("doc_id").df()
    pd.testing.assert_frame_equal(scores[expected.columns], expected, rtol=1e-9)
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in scores.doc_id
    ]
    assert scores[scores.held_out].bits_per_byte.median() < 2.6


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(
    spark, corpus_folder, database
):
    scores = queries.toxicity_scores(spark, corpus_folder).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    flag_rates = (
        scores[scores.held_out]
        .merge(database.table("labels").df())
        .groupby("toxic")
        .predicted.mean()
    )
    assert flag_rates[1] >= 0.6 and flag_rates[0] <= 0.03


def test_language_detection_accuracy_on_held_out_documents(
    spark, corpus_folder, database
):
    result = (
        queries.document_languages(spark, corpus_folder)
        .toPandas()
        .merge(database.table("documents").df())
    )
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.97


def test_packed_checksums_and_shards_match_token_ids(
    spark, corpus_folder, database, plain_ids, tmp_path
):
    ids = {
        doc_id: np.array(plain_ids(text), "<u4")
        for doc_id, text, *_ in database.table("documents").fetchall()
    }
    total_tokens = sum(map(len, ids.values()))
    spans = queries.packed_sequences(spark, corpus_folder).collect()
    assert sum(span.length for span in spans) == total_tokens
    assert all(
        zlib.crc32(ids[span.doc_id][span.start :][: span.length]) == span.ids_crc32
        for span in spans
    )

    index = queries.training_shards(
        spark, corpus_folder, output=str(tmp_path / "shards")
    ).collect()
    sequences = list(read_sequences(str(tmp_path / "shards")))
    assert sum(span.length for span in index) == total_tokens
    for span in index:
        stored_ids = sequences[span.slot][span.offset :][: span.length]
        assert (stored_ids == ids[span.doc_id][span.start :][: span.length]).all()


@pytest.fixture(scope="module")
def articles(database):
    """Return the expected rows, built from the text blocks of each page's article element."""
    expected = []
    for page_id, url, page in database.table("pages").fetchall():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, block_texts))
        expected.append((page_id, url, text, len(text)))
    return expected


def test_page_texts_match_article_elements(spark, corpus_folder, articles):
    assert to_multiset(
        queries.page_texts(spark, corpus_folder).collect()
    ) == to_multiset(articles)


def test_style_trees_extract_articles_without_semantic_tags_or_class_names(
    spark, database, articles
):
    def obfuscate_markup(page):
        for letter, tag in zip(
            "abcdef", ("nav", "ul", "li", "article", "h1", "footer")
        ):
            page = page.replace(f"<{tag}>", f"<div class={letter}>").replace(
                f"</{tag}>", "</div>"
            )
        return page.replace('class="ad"', "class=g").replace("href=", "name=")

    rows = [
        (page_id, url, obfuscate_markup(page))
        for page_id, url, page in database.table("pages").fetchall()
    ]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    trees = site_style_trees(pages)
    assert to_multiset(
        extract_main_text(pages, trees=trees).drop("html").collect()
    ) == to_multiset(articles)

    uniform_trees = trees.withColumns(
        dict.fromkeys(("content", "presentation", "damping", "usual_chars"), lit(1.0))
    )
    baseline_rows = extract_main_text(pages, trees=uniform_trees).drop("html").collect()
    assert len(set(map(tuple, baseline_rows)) & set(articles)) < len(articles) / 10
