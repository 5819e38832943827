"""Predefined text analysis queries over a directory of tables. Each query takes `(spark, data_dir)`."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from graphsets.llm import (
    decontamination,
    katz,
    language,
    lexical_search,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    token_counts,
    token_files,
)
from graphsets.llm.token_ids import load_tokenizer_definition
from graphsets.plans.scratch import make_parallel_and_reusable, create_work_folder
from graphsets.sources import folders

STANDARD_MIX = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)

_WORDS_CTE = rf"""worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
  FROM documents)"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` with enough partitions for expensive per-row processing."""
    return make_parallel_and_reusable(
        spark.read.parquet(folders.join_path(data_dir, f"{name}.parquet"))
    )


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. Null ids are never held out."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> 2")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the `benchmark` items contained in each document."""
    return decontamination.flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.train_language_classifier(docs.where(~held_out(4)))
    )
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz model trained on six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = katz.train_katz(docs.where(~held_out(7)))
    return katz.score_documents(docs, model).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


UNIGRAM_SCORES_SQL = f"""
WITH {_WORDS_CTE},
tokens AS (SELECT doc_id, unnest(list_append(words, ' end')) AS token FROM worded),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT list_contains($held_out, doc_id) GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, (SELECT sum(seen) FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id"""
"""Reference query for the `language_model_scores` columns expressible in SQL, given the list of held-out ids."""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines that are exact or near duplicates of an earlier line."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents over 512 tokens."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), token_counts.load_vocabulary()
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common license notices in each document."""
    return licenses.scan_licenses(
        read_table(spark, data_dir, "documents"),
        licenses.load_standard_templates(spark),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and an 80% Jaccard threshold."""
    return ngram_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
  FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM worded WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlaps_of AS (
  SELECT a.doc_id AS id_a, b.doc_id AS id_b, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY id_a, id_b),
links AS MATERIALIZED (
  SELECT id_a, id_b FROM overlaps_of JOIN sizes a ON a.doc_id = id_a JOIN sizes b ON b.doc_id = id_b
  WHERE 100 * shared >= 80 * (a.size + b.size - shared)),
reached AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, id_b FROM reached JOIN links ON other = id_a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to take from each document under `STANDARD_MIX`."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), STANDARD_MIX)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files and read back each document's offset, length and checksum."""
    path = create_work_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, path, load_tokenizer_definition(), token_files.TokenFileLayout(end_id=2)
    )
    encoded_docs = token_files.read_documents(spark, path)
    return encoded_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each `benchmark` item."""
    return lexical_search.search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


_TERM = rf"""unnest(regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

BENCHMARK_SEARCH_RESULTS_SQL = f"""
WITH counts AS MATERIALIZED (
  SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM} FROM documents) GROUP BY doc_id, term),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
totals AS (SELECT count(*) AS documents, sum(n) AS terms FROM lengths),
norms AS (SELECT doc_id, 75 + 25 * n * documents // terms AS m FROM lengths, totals),
weights AS (
  SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, totals GROUP BY term, documents),
scores AS (
  SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
  FROM (SELECT item_id, {_TERM} FROM benchmark) JOIN counts USING (term) JOIN weights USING (term)
  JOIN norms USING (doc_id) GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""
