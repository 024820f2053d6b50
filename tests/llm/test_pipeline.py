"""Test that each pipeline stage handles the synthetic cases targeting it and leaves other rows unchanged."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import (
    awkward,
    to_multiset,
    frame,
    generate_words,
    split_on_whitespace,
)

NEAR_COPY, COPY, QUOTER, PATCHWORK, CHEAT = range(1_001, 1_006)
CLEAN_DOC_IDS = {doc_id for doc_id in range(100, 400) if doc_id % 8}


def write_corpus(spark, corpus_dir, rows, labels, items):
    docs = frame(spark, rows, clashing=True).withColumns(
        {"lang": lit(None).cast("string"), "source": lit("test")}
    )
    docs.withColumn("n_chars", length("text").cast("bigint")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )


@pytest.fixture(scope="module")
def stages(spark, tokenizer_folder, tmp_path_factory):
    """Return the input rows followed by each stage's output, from a run that fails at stage four and is resumed."""
    rng = random.Random(5)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    words_by_doc = {
        doc_id: generate_words(rng, 150, vocabulary=400) for doc_id in range(100, 400)
    }
    for doc_id in words_by_doc.keys() - CLEAN_DOC_IDS:
        words_by_doc[doc_id] += [f"grobl{rng.randrange(100)}" for _ in range(4)]
    benchmark_words = generate_words(rng, 20)
    words_by_doc |= {
        NEAR_COPY: words_by_doc[101][:-5],
        COPY: words_by_doc[102],
        QUOTER: [*generate_words(rng, 100), *words_by_doc[103][20:80], "end"],
        PATCHWORK: words_by_doc[105][:60] + words_by_doc[106][:60],
        CHEAT: generate_words(rng, 100) + benchmark_words,
    }
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()
    ] + awkward()
    labels = [(doc_id, int(doc_id not in CLEAN_DOC_IDS)) for doc_id in range(100, 300)]
    write_corpus(spark, corpus_dir, rows, labels, [(1, " ".join(benchmark_words))])
    original_stages = corpus_pipeline.STAGES
    failing_stages = [
        (name, lambda spark, docs, sf_dir: docs.where("raise_error('stopped') IS NULL"))
        for name, _ in original_stages
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "STAGES", original_stages[:3] + failing_stages[3:]
        )
        with pytest.raises(Exception, match="stopped"):
            corpus_pipeline.run(spark, corpus_dir, output=f"{corpus_dir}/out")
        patch.setattr(
            corpus_pipeline, "STAGES", failing_stages[:3] + original_stages[3:]
        )
        corpus_pipeline.run(spark, corpus_dir, output=f"{corpus_dir}/out")
    stage_outputs = (
        corpus_pipeline.read_completed_stage(spark, f"{corpus_dir}/out", name)
        for name, _ in original_stages
    )
    return [
        df.collect()
        for df in (
            spark.read.parquet(f"{corpus_dir}/documents.parquet"),
            *stage_outputs,
        )
    ]


def test_each_stage_drops_expected_documents(stages):
    ids_by_stage = [{row.doc_id for row in rows} for rows in stages]
    assert ids_by_stage[0] - ids_by_stage[1] == set(range(100, 400)) - CLEAN_DOC_IDS
    assert ids_by_stage[1] - ids_by_stage[2] == {NEAR_COPY, COPY, 5, 9, 10, 2**63 - 1}
    assert ids_by_stage[2] - ids_by_stage[3] == {PATCHWORK}
    assert ids_by_stage[3] - ids_by_stage[4] == {CHEAT}
    assert ids_by_stage[4] == ids_by_stage[5]


def test_only_row_with_duplicate_passage_is_modified(stages):
    assert all(rows[0].__fields__ == stages[0][0].__fields__ for rows in stages[:-1])
    (modified_row,) = set(stages[4]) - set(stages[0])
    assert (
        modified_row.doc_id,
        len(split_on_whitespace(modified_row.text)),
        modified_row.n_chars,
    ) == (QUOTER, 101, len(modified_row.text))


def test_remaining_documents_are_packed_without_token_loss(stages, plain_ids):
    doc_token_counts = [
        (row.doc_id, row.doc_tokens) for row in stages[5] if row.start == 0
    ]
    assert to_multiset(doc_token_counts) == to_multiset(
        (row.doc_id, len(plain_ids(row.text))) for row in stages[4]
    )
    assert sum(row.length for row in stages[5]) == sum(
        count for _, count in doc_token_counts
    )


def test_empty_tables(spark, tokenizer_folder, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
