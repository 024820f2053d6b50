"""Jobs that run each corpus operator with its default settings on the full tables in a folder.

These jobs report on every row and replace large outputs with digests. Call the operators directly to get
the texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    char_length,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from claimweave.llm import context_tree, language, toxicity, whitening
from claimweave.llm.decontamination import find_contamination
from claimweave.llm.near_duplicates import ChosenPathJoin
from claimweave.llm.neighbours import nearest_neighbours
from claimweave.llm.packing import pack_documents
from claimweave.llm.periodic_runs import collapse_runs, most_repeated_run
from claimweave.llm.repeats import remove_repeats
from claimweave.llm.sketches import (
    format_fingerprint,
    fingerprint,
    fingerprint_similarity,
)
from claimweave.llm.style_tree import extract_main_text
from claimweave.llm.tables import Folder, held_out, read_table
from claimweave.llm.tokens import Vocabulary
from claimweave.llm.training_order import write_shards
from claimweave.sources.workspace import new_scratch_path

CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
QUERY_EVERY = 20


def packed_sequences(spark: SparkSession, folder: Folder) -> DataFrame:
    """Pack documents into sequences with power-of-two lengths up to 2048 and return each chunk's location."""
    return describe_pieces(
        pack_documents(read_table(spark, folder, "documents"), Vocabulary(spark))
    ).drop("ids")


def describe_pieces(sequences: DataFrame) -> DataFrame:
    """Return packed sequences with a checksum of their ids. Each chunk is a whole sequence, so its offset is 0."""
    doc_columns = ("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens")
    return sequences.selectExpr(
        *doc_columns, "sequence_id", "0L AS offset", "bucket", "ids"
    )


def toxicity_model(spark: SparkSession, folder: Folder) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on 80% of the documents and their labels."""
    train_docs = read_table(spark, folder, "documents").where(
        ~held_out(CLASSIFIER_FOLDS)
    )
    return toxicity.train_from_labels(train_docs, read_table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's toxicity score (0 to 1) and whether it was held out from training."""
    scored = toxicity_model(spark, folder).score(read_table(spark, folder, "documents"))
    return scored.select(
        "doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), "score", "predicted"
    )


def describe_edits(versions: DataFrame) -> DataFrame:
    """Compute the fingerprint similarity of each ``text`` to ``edited_text`` and, as a baseline, to ``next_text``."""
    fingerprints = {
        name: fingerprint(f"{name}_text") for name in ("edited", "next")
    } | {"own": fingerprint("text")}
    return versions.withColumns(fingerprints).select(
        "doc_id",
        char_length("text").cast("bigint").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        format_fingerprint(col("own")).alias("fingerprint"),
        format_fingerprint(col("edited")).alias("edited_fingerprint"),
        fingerprint_similarity(col("own"), col("edited")).alias("near_edited"),
        fingerprint_similarity(col("own"), col("next")).alias("near_next"),
    )


def document_languages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict each document's language with a network trained on 80% of the documents."""
    docs = read_table(spark, folder, "documents")
    model = language.train(
        docs.where(~held_out(CLASSIFIER_FOLDS)).select("doc_id", "text", "lang")
    )
    return model.identify(docs).select(
        "doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), "lang_pred", "score"
    )


def training_shards(
    spark: SparkSession, folder: Folder, output: str | None = None, key: int = 0
) -> DataFrame:
    """Write all documents as token shards in training order and return each chunk's location.

    If ``output`` is omitted, the shards are written to a new scratch path in the shared folder.
    """
    docs = read_table(spark, folder, "documents")
    return write_shards(
        docs, Vocabulary(spark), output or new_scratch_path(spark, "token-shards"), key
    )


def language_model_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each document's probability under context tree and word unigram models trained on 90% of the corpus."""
    docs = read_table(spark, folder, "documents")
    model = context_tree.train(docs.where(~held_out(LANGUAGE_MODEL_FOLDS)))
    return model.score(docs).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def near_duplicate_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Cluster documents linked by at least 75% five-word shingle overlap and flag the one to keep in each cluster."""
    return ChosenPathJoin().groups(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching items."""
    matches = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
    )


def repeated_passages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return each document's word counts and a digest of the kept words."""
    deduped = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _words_digest("text").alias("kept_sha256")
    )


def page_texts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Extract the article text from each web page, dropping site boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def similar_embeddings(spark: SparkSession, folder: Folder) -> DataFrame:
    """For each embedding whose id is divisible by 20, return the top 20 other embeddings by inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings.where(f"vec_id % {QUERY_EVERY} = 0"), embeddings
    )


def describe_components(vectors: DataFrame) -> DataFrame:
    """Whiten integer vectors and return one row per vector and leading component, with validation metrics.

    Zero-variance components are omitted. ``deviation`` is null if it overflows a bigint.
    """
    model = whitening.fit(vectors)
    explained = lit(model.explained.tolist()).cast("array<double>")
    return (
        model.transform(vectors)
        .withColumn("deviation", _sum_squared_deviations(model.moments))
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.moments.count).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            get(explained, "place").alias("explained"),
            lit(model.identity_error(vectors)).alias("identity_error"),
        )
    )


def describe_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count and most repeated run, with digests of all runs and of the remaining words."""
    collapsed = collapse_runs(docs.select("doc_id", "text")).withColumn(
        "top", most_repeated_run("runs")
    )
    lines_sql = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    return collapsed.withColumn(
        "collapsed_sha256", _words_digest("collapsed")
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "top.*",
        "1000 * top.length DIV top.period AS exponent_milli",
        f"sha2(array_join({lines_sql}, ''), 256) AS runs_sha256",
        "collapsed_sha256",
    )


def _sum_squared_deviations(moments: whitening.Moments) -> Column:
    """Sum (n x - S) ** 2 as bigints. The sums S are doubles, which are exact while all partial sums are below 2**53."""
    partial_sum_bounds = (
        abs(moments.sums) + (moments.count * moments.scatter.diagonal()) ** 0.5
    )
    if partial_sum_bounds.max(initial=0) >= 2**53:
        return lit(None).cast("bigint")
    sums = lit([int(total) for total in moments.sums]).cast("array<bigint>")
    count = lit(moments.count).cast("bigint")
    deviations = zip_with(
        "embedding", sums, lambda x, total: try_subtract(try_multiply(count, x), total)
    )
    return aggregate(
        deviations,
        lit(0).cast("bigint"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )


def _words_digest(text: str) -> Column:
    """Return the SHA-256 of a text's words joined by single spaces."""
    return sha2(
        trim(regexp_replace(coalesce(text, lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")), 256
    )
