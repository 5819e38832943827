"""Pipeline that turns raw documents into a training data mix.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
tables. All stages except the last preserve the columns of `docs`, including any extra ones. Every
stage processes the full text regardless of length, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from graphsets.llm import decontamination, language, line_dedup, mixing, ngram_join
from graphsets.llm.queries import STANDARD_MIX, read_table
from graphsets.plans.scratch import keep_only_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on `lang`, and drop texts that are null, have no letters or are ambiguous.

    Rows with a missing or incorrect label are kept, and `lang` is overwritten with the prediction.
    Ties count as ambiguous. Duplicate rows and null ids are preserved.
    """
    return language.with_predicted_language(
        docs, language.train_language_classifier(docs)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence by `doc_id` (nulls first), and recompute `n_chars`.

    Documents left blank are dropped, as are near duplicates of an earlier document, since the next
    stage would only see a fragment of them. Null texts are kept, and duplicate rows are treated identically.
    """
    return line_dedup.drop_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest `doc_id` (nulls last) from each group of near duplicates.

    Duplicate rows collapse into one. Null and blank texts never match other texts and are kept.
    """
    return ngram_join.dedup_documents(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, and their duplicates. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample the documents to match the standard source weights.

    `copy` numbers each document's output rows and overwrites any input column of that name. A null
    source is treated as a separate source, null and blank texts are never selected, duplicate rows
    are sampled independently, and rank ties are broken by `doc_id`.
    """
    return mixing.mix_sources(docs, STANDARD_MIX)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each result is written as Parquet to the shared checkpoint directory and read back by the next
    stage. A stage's intermediate tables and checkpointed input are deleted once its result is written.
    """
    docs, previous_checkpoint = read_table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        checkpoint = keep_only_result(spark, lambda: stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs, previous_checkpoint = checkpoint.df, checkpoint
    return docs
