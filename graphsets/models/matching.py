"""An entity resolution classifier, trained on manually labeled record pairs.

Plain Jaccard similarity weights all tokens equally, but false matches tend to share frequent tokens
while true matches share rare ones. The model is a logistic regression on unweighted and IDF-weighted
token overlap. All features are symmetric, so the order within a pair does not matter.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from graphsets.functions.literals import double
from graphsets.functions.sets import distinct_tokens, jaccard, shared_weight, total
from graphsets.models.reports import write_report
from graphsets.operators.scoring import join_pair_records
from graphsets.operators.sets import count_token_frequencies
from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import keep_only_result, snapshot
from graphsets.sources import folders

_FEATURE_EXPRS = (
    "similarity",
    "sqrt(similarity)",
    "weighted_similarity",
    "sqrt(weighted_similarity)",
    "nvl(try_divide(shared, least(size_a, size_b)), 0D)",
    "nvl(try_divide(shared_weight, least(weight_a, weight_b)), 0D)",
)

# Scores are binned before ranking for ROC AUC, which bounds the size of the sort.
_SCORE_BINS = 10_000


def classify_matches(
    reviews: DataFrame, sets: DataFrame, model_folder: str, hold_out_every: int = 5
) -> DataFrame:
    """Train on `(review_id, id_a, id_b, is_match)`, save the model, and score with the saved copy.

    Returns `(review_id, held_out, match_probability)` for every review whose records are both in
    `sets`. If a pair's smaller id is divisible by `hold_out_every`, all its reviews are held out of
    training and used for the metrics in the model's report.
    """
    folders.require_absent(reviews.sparkSession, model_folder)
    split_reviews = reviews.selectExpr(
        "*", f"least(id_a, id_b) % {hold_out_every} = 0 AS held_out"
    )
    features = keep_only_result(
        reviews.sparkSession, lambda: with_pair_features(split_reviews, sets)
    ).df
    train(features.where("NOT held_out"), model_folder)
    scored = snapshot(score(features, model_folder).drop("features")).df
    write_report(_compute_eval_metrics(scored), model_folder)
    return scored.select("review_id", "held_out", "match_probability")


def with_pair_features(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the Jaccard `similarity` and the `features` array to pairs whose records are both in `sets`."""
    idf_weights = snapshot(
        count_token_frequencies(sets).selectExpr(
            "token", f"ln(1 + {sets.count()} / frequency) AS weight"
        )
    )
    tokens = sets.selectExpr(
        "id", f"explode_outer({distinct_tokens('tokens')}) AS token"
    )
    entries_sql = "sort_array(collect_list(struct(token, weight)) FILTER (WHERE token IS NOT NULL))"
    records = (
        lookup_join(tokens, {"token": idf_weights}, "left")
        .groupBy("id")
        .agg(expr(f"map_from_entries({entries_sql}) AS weights"))
    )
    return (
        join_pair_records(pairs, snapshot(records))
        .selectExpr(
            *pairs.columns,
            *(f"size(weights_{side}) AS size_{side}" for side in "ab"),
            *(
                f"{total(f'map_values(weights_{side})')} AS weight_{side}"
                for side in "ab"
            ),
            "size(array_intersect(map_keys(weights_a), map_keys(weights_b))) AS shared",
            f"{shared_weight('weights_a', 'weights_b')} AS shared_weight",
        )
        .selectExpr(
            "*",
            f"{jaccard()} AS similarity",
            f"{jaccard('shared_weight', 'weight_a', 'weight_b')} AS weighted_similarity",
        )
        .selectExpr(
            *pairs.columns,
            "similarity",
            f"array({', '.join(_FEATURE_EXPRS)}) AS features",
        )
    )


def train(features: DataFrame, model_folder: str) -> None:
    """Fit and save the model, using the rows from `with_pair_features` that have an `is_match` label.

    Two synthetic examples act as a prior: identical sets match and disjoint sets do not. They keep
    the fit well defined when the labels are few or all of one class.
    """
    labeled_examples = features.where("is_match IS NOT NULL").selectExpr(
        "features", "double(is_match) AS label"
    )
    prior_examples = features.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(double(id), {len(_FEATURE_EXPRS)}) AS features",
        "double(id) AS label",
    )
    training_df = labeled_examples.union(prior_examples).select(
        array_to_vector(col("features")).alias("vector"), "label"
    )
    estimator = LogisticRegression(
        featuresCol="vector", regParam=1e-4, maxIter=30, tol=1e-4
    )
    estimator.fit(training_df).save(folders.join_path(model_folder, "model"))


def score(features: DataFrame, model_folder: str) -> DataFrame:
    """Add `match_probability` to rows from `with_pair_features`, using the saved model."""
    model = (
        LogisticRegressionModel.read()
        .session(features.sparkSession)
        .load(folders.join_path(model_folder, "model"))
    )
    scored = model.transform(
        features.withColumn("vector", array_to_vector(col("features")))
    )
    return scored.select(
        *features.columns,
        vector_to_array(col("probability"))[1].alias("match_probability"),
    )


def _compute_eval_metrics(scored: DataFrame) -> DataFrame:
    """Compute held-out mean squared error and ROC AUC for the model and two baselines."""
    match_rate = (
        scored.where("NOT held_out")
        .selectExpr("nvl(avg(double(is_match)), 0.5D)")
        .first()[0]
    )
    predictors = {
        "model": "match_probability",
        "jaccard": "similarity",
        "constant": double(match_rate),
    }
    predictions_sql = ", ".join(
        f"'{name}', {score_sql}" for name, score_sql in predictors.items()
    )
    score_bins = (
        scored.where("held_out AND is_match IS NOT NULL")
        .selectExpr(
            "is_match",
            f"stack({len(predictors)}, {predictions_sql}) AS (predictor, score)",
        )
        .groupBy("predictor", expr(f"floor(score * {_SCORE_BINS}) AS step"))
        .agg(
            expr("double(count_if(is_match)) AS matches"),
            expr("double(count_if(NOT is_match)) AS others"),
            expr("sum(pow(score - double(is_match), 2)) AS error"),
        )
        .selectExpr(
            "*",
            "sum(others) OVER (PARTITION BY predictor ORDER BY step) - others / 2 AS outranked",
        )
    )

    def sum_for_predictor(value_sql: str, predictor: str) -> str:
        return f"sum(IF(predictor = '{predictor}', {value_sql}, 0))"

    metric_exprs = [
        f"bigint(nvl({sum_for_predictor('matches + others', 'model')}, 0)) AS held_out_verdicts"
    ]
    for name in predictors:
        metric_exprs += [
            f"try_divide({sum_for_predictor('error', name)}, {sum_for_predictor('matches + others', name)}) AS {name}_squared_error",
            f"""try_divide({sum_for_predictor("matches * outranked", name)},
                           {sum_for_predictor("matches", name)} * {sum_for_predictor("others", name)}) AS {name}_roc_area""",
        ]
    return score_bins.selectExpr(*metric_exprs)
