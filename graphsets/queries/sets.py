"""Preprocessing, blocking and similarity scoring queries on the set records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.jobs.publish import publish_recoded_sets, publish_set_summaries
from graphsets.operators import prefixes, scoring, sets
from graphsets.plans.scratch import create_work_folder
from graphsets.queries.common import SORTED_TOKENS_SQL, THRESHOLD, elements_cte
from graphsets.sources.datasets import read_set_records, read_table

_RANKED_CTES = f"""
{elements_cte("elements")},
frequencies AS (SELECT token, count(*) AS frequency FROM elements GROUP BY token),
ranked AS (
  SELECT id, token, count(*) OVER (PARTITION BY id) AS size,
         row_number() OVER (PARTITION BY id ORDER BY token) AS by_token,
         row_number() OVER (PARTITION BY id ORDER BY frequency, token) AS by_frequency
  FROM elements JOIN frequencies USING (token)),
prefixes AS (SELECT id, token, size FROM ranked WHERE by_token <= size - ceil({THRESHOLD} * size) + 1)"""

_REVIEWED_CTES = f"""
records AS (SELECT record_id, {SORTED_TOKENS_SQL} AS tokens FROM set_records),
reviewed AS (
  SELECT pair_reviews.*, len(list_intersect(a.tokens, b.tokens)) AS shared,
         len(list_distinct(a.tokens || b.tokens)) AS united
  FROM pair_reviews JOIN records a ON a.record_id = id_a JOIN records b ON b.record_id = id_b)"""


def normalize_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's sorted, deduplicated tokens and set size."""
    return sets.normalize_sets(read_set_records(spark, data_dir)).toDF(
        "record_id", "tokens", "set_size"
    )


NORMALIZE_SETS_SQL = f"""
SELECT record_id, {SORTED_TOKENS_SQL} AS tokens, len({SORTED_TOKENS_SQL}) AS set_size FROM set_records"""


def recode_sets_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the records with their tokens dictionary-encoded in ascending frequency order."""
    _, records_table = publish_recoded_sets(
        read_set_records(spark, data_dir), create_work_folder(spark, "recoded")
    )
    return records_table.read().toDF("record_id", "codes")


RECODE_SETS_BY_FREQUENCY_SQL = f"""
WITH {_RANKED_CTES}, codes AS (SELECT token, row_number() OVER (ORDER BY frequency, token) - 1 AS code FROM frequencies)
SELECT record_id, coalesce(list(code ORDER BY code) FILTER (code IS NOT NULL), []) AS codes
FROM set_records LEFT JOIN elements ON id = record_id LEFT JOIN codes USING (token) GROUP BY record_id"""


def identical_set_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with duplicate token sets, with their group ID and group size."""
    return sets.identical_set_groups(
        read_set_records(spark, data_dir)
    ).withColumnRenamed("id", "record_id")


IDENTICAL_SET_GROUPS_SQL = f"""
SELECT record_id, min(record_id) OVER same_set AS group_id, count(*) OVER same_set AS group_size
FROM set_records WHERE len({SORTED_TOKENS_SQL}) > 0
WINDOW same_set AS (PARTITION BY {SORTED_TOKENS_SQL}) QUALIFY group_size > 1"""


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens that occur in at least 1% of records without counting the whole vocabulary."""
    return sets.find_frequent_tokens(
        read_set_records(spark, data_dir), share=0.01
    ).toDF("token", "estimated_records")


APPROX_FREQUENT_TOKENS_SQL = f"""
WITH {_RANKED_CTES}
SELECT token, frequency AS estimated_records
FROM frequencies WHERE 100 * frequency >= (SELECT count(*) FROM set_records)"""


def prefix_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's prefix tokens, which serve as blocking keys."""
    prefix_df = prefixes.prefix_tokens(read_set_records(spark, data_dir), THRESHOLD)
    return prefix_df.selectExpr("id AS record_id", "token", "size AS set_size")


PREFIX_TOKENS_SQL = (
    f"WITH {_RANKED_CTES} SELECT id AS record_id, token, size AS set_size FROM prefixes"
)


def prefix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of the prefix tokens shared by more than one record."""
    index_df = prefixes.prefix_index(read_set_records(spark, data_dir), THRESHOLD)
    return index_df.selectExpr(
        "token", "ids AS record_ids", "bigint(size(ids)) AS record_count"
    )


PREFIX_INDEX_SQL = f"""
WITH {_RANKED_CTES}
SELECT token, list(id ORDER BY id) AS record_ids, count(*) AS record_count
FROM prefixes GROUP BY token HAVING count(*) > 1"""


def prefix_index_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index using ascending token frequency order, with posting lists in chunks of at most 100 IDs."""
    index_df = prefixes.prefix_index_chunks(
        read_set_records(spark, data_dir), THRESHOLD, "frequency", chunk_size=100
    )
    return index_df.withColumnRenamed("ids", "record_ids")


PREFIX_INDEX_CHUNKS_SQL = f"""
WITH {_RANKED_CTES}
SELECT token, chunk, list(id ORDER BY id) AS record_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY token ORDER BY id) - 1) // 100 AS chunk
      FROM ranked WHERE by_frequency <= size - ceil({THRESHOLD} * size) + 1
      QUALIFY count(*) OVER (PARTITION BY token) > 1)
GROUP BY token, chunk"""


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record pairs that share a prefix token and pass the length filter."""
    return prefixes.candidate_pairs(read_set_records(spark, data_dir), THRESHOLD)


CANDIDATE_PAIRS_SQL = f"""
WITH {_RANKED_CTES}
SELECT DISTINCT a.id AS id_a, b.id AS id_b FROM prefixes a JOIN prefixes b USING (token)
WHERE a.id < b.id AND least(a.size, b.size) / greatest(a.size, b.size) >= {THRESHOLD}"""


def prefix_join_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefix join's size and skew at thresholds 0.5 and 0.8 for each token order."""
    return prefixes.prefix_join_cost(
        read_set_records(spark, data_dir), threshold_pcts=(50, 80)
    )


PREFIX_JOIN_COST_SQL = f"""
WITH {_RANKED_CTES},
plans AS (FROM (VALUES (50::BIGINT), (80)) a(threshold_pct), (VALUES ('none'), ('token'), ('frequency')) b(token_order))
SELECT threshold_pct, token_order, sum(k)::BIGINT AS postings, sum(k * (k - 1) // 2)::BIGINT AS join_rows,
       max(k) AS largest_group
FROM (SELECT threshold_pct, token_order, count(id) AS k
      FROM plans LEFT JOIN ranked
        ON CASE token_order WHEN 'token' THEN by_token WHEN 'frequency' THEN by_frequency ELSE 1 END
           <= size - (threshold_pct * size + 99) // 100 + 1
      GROUP BY threshold_pct, token_order, token)
GROUP BY threshold_pct, token_order"""


def jaccard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact Jaccard similarity of each pair in the review table."""
    scored_df = scoring.score_pairs(
        read_table(spark, data_dir, "pair_reviews"), read_set_records(spark, data_dir)
    )
    return scored_df.selectExpr(
        "review_id", "id_a", "id_b", "shared AS shared_tokens", "similarity"
    )


JACCARD_SCORES_SQL = f"""
WITH {_REVIEWED_CTES}
SELECT review_id, id_a, id_b, shared AS shared_tokens, IF(shared = 0, 0, shared / united) AS similarity FROM reviewed"""


def approx_jaccard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of each pair in the review table from stored fixed-size sketches."""
    sketch_table = publish_set_summaries(
        read_set_records(spark, data_dir), create_work_folder(spark, "summaries")
    )
    estimates_df = scoring.estimate_similarity(
        read_table(spark, data_dir, "pair_reviews"), sketch_table.read()
    )
    return estimates_df.select("review_id", "estimate")


def review_threshold_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate precision and recall at ten similarity thresholds against the labelled pairs."""
    reviews_df = read_table(spark, data_dir, "pair_reviews")
    return scoring.evaluate_thresholds(
        reviews_df, read_set_records(spark, data_dir), threshold_pcts=range(10, 101, 10)
    )


REVIEW_THRESHOLD_QUALITY_SQL = f"""
WITH {_REVIEWED_CTES}
SELECT threshold_pct, count(*) FILTER (passes) AS accepted, count(*) FILTER (is_match) AS matches,
       count(*) FILTER (passes AND is_match) AS accepted_matches,
       accepted_matches / nullif(accepted, 0) AS match_precision, accepted_matches / nullif(matches, 0) AS match_recall
FROM (SELECT *, shared > 0 AND 100 * shared >= threshold_pct * united AS passes
      FROM range(10, 101, 10) thresholds(threshold_pct) LEFT JOIN reviewed ON is_match IS NOT NULL)
GROUP BY threshold_pct"""
