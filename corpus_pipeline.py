"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the
previous stage's full output. Every stage except the last preserves its input columns, including extra ones.
Null text is treated as empty and retained throughout; empty input produces empty output. Text is never
truncated. Duplicate rows are kept or dropped together, except in the second stage, which keeps one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from claimweave.functions.sql import identifier
from claimweave.llm.attempts import find_successful_attempt, write_attempt
from claimweave.llm.decontamination import remove_contaminated
from claimweave.llm.near_duplicates import ChosenPathJoin
from claimweave.llm.packing import pack_documents
from claimweave.llm.queries import describe_pieces, toxicity_model
from claimweave.llm.repeats import remove_repeats
from claimweave.llm.tables import Folder, read_table
from claimweave.llm.tokens import Vocabulary
from claimweave.session import eager_shuffle_cleanup
from claimweave.sources.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in ``sf_dir``; a no-op if no label is toxic."""
    return toxicity_model(spark, sf_dir).remove_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with no words or no id are always kept."""
    return ChosenPathJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Remove passages also found in a lower-id document, update ``n_chars`` and drop documents that lose all words."""
    metadata = struct(*(identifier(name) for name in docs.columns if name != "text"))
    deduplicated = remove_repeats(docs.select("doc_id", "text", metadata.alias("row")))
    deduplicated = deduplicated.where("n_removed = 0 OR n_removed < n_words")
    updated_columns = {
        "text": col("text"),
        "n_chars": expr("IF(n_removed = 0, row.n_chars, char_length(text))"),
    }
    return deduplicated.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Return one row per training sequence, with its token ids and its position in the source document."""
    return describe_pieces(pack_documents(docs, Vocabulary(spark)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: Folder, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    Each stage writes Parquet under ``<output>/<name>``, which the next stage reads. Rerunning with the same
    ``output`` resumes after the last completed stage, so different input requires a different ``output``.
    If ``output`` is omitted, stages are written to a new path in the shared checkpoint directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, run_stage in STAGES:
        if read_completed_stage(spark, output, name) is None:
            with eager_shuffle_cleanup(spark):
                write_attempt(
                    run_stage(spark, docs, sf_dir).write.format("parquet"),
                    f"{output}/{name}",
                )
        docs = read_completed_stage(spark, output, name)
    return docs


def read_completed_stage(
    spark: SparkSession, output: str, name: str
) -> DataFrame | None:
    """Return a stage's output, or None if the stage has not completed."""
    attempt_dir = find_successful_attempt(spark, f"{output}/{name}")
    return spark.read.parquet(attempt_dir) if attempt_dir else None
