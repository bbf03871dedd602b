"""Error analysis of logged predictions: by category, between models and for individual reviews.

The input is a score log filtered and labelled by ``evaluation.judged``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.statistics import predicted_label
from starsift.operators.roc import compute_metrics
from starsift.plans.joins import broadcast_if_small, join_lookup_table

_ERROR_DETAIL_COLUMNS = ("score_id", "review_id", "star_rating", "probability")


def _is_correct() -> Column:
    return predicted_label(F.col("probability")) == F.col("label")


def compute_metrics_by_column(
    scores: DataFrame, reviews: DataFrame, column: str = "product_category"
) -> DataFrame:
    """Compute each model's metrics by a review column. Unmatched scores are grouped under null."""
    lookup_df = reviews.select("review_id", column).dropna().distinct()
    predictions = scores.select("model_name", "review_id", "label", "probability")
    return compute_metrics(
        join_lookup_table(predictions, lookup_df, "review_id"), ["model_name", column]
    )


def compare_models_pairwise(scores: DataFrame) -> DataFrame:
    """Compare the correctness of each model pair on reviews both scored, using the latest scores.

    Reviews are first counted by their pattern of per-model results. Models are paired only within
    those patterns, whose number does not grow with the log.
    """
    latest_score = F.max(
        F.struct("scored_at", "score_id", _is_correct().alias("right"))
    )
    pattern_counts = (
        scores.groupBy("review_id", "model_name")
        .agg(latest_score["right"].alias("right"))
        .groupBy("review_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_name", "right"))).alias(
                "verdicts"
            )
        )
        .groupBy("verdicts")
        .agg(F.count("*").alias("n"))
    )
    remaining_results = F.slice(
        "verdicts", F.col("place") + 2, F.array_size("verdicts")
    )
    pairs = pattern_counts.select(
        "*", F.posexplode("verdicts").alias("place", "a")
    ).select("n", "a", F.explode(remaining_results).alias("b"))
    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    outcomes = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    return pairs.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        F.sum("n").alias("n_reviews"),
        *(
            F.sum(F.col("n") * cond.cast("int")).alias(name)
            for name, cond in outcomes.items()
        ),
    )


def rank_errors(scores: DataFrame, n: int) -> DataFrame:
    """Return each model's ``n`` most confident errors of each kind, deduplicating scores."""
    is_negative = F.col("label") == 0
    probability = F.col("probability")
    kind = (
        F.when(is_negative, "false_positive")
        .otherwise("false_negative")
        .alias("error_kind")
    )
    sort_key = F.when(is_negative, -probability).otherwise(probability).alias("doubt")
    errors = scores.filter(~_is_correct()).select(
        "model_name", kind, sort_key, *_ERROR_DETAIL_COLUMNS
    )
    # Duplicates share a dense rank, so the limit can apply before the shuffle and deduplication.
    confidence_window = Window.partitionBy("model_name", "error_kind").orderBy(
        "doubt", "score_id"
    )
    ranked_df = errors.withColumn("error_rank", F.dense_rank().over(confidence_window))
    return ranked_df.filter(F.col("error_rank") <= n).drop("doubt").distinct()


def get_most_confident_errors(
    scores: DataFrame, reviews: DataFrame, n: int = 20
) -> DataFrame:
    """Return each model's ``n`` most confident errors of each kind, with the review text."""
    top_errors = broadcast_if_small(rank_errors(scores, n))
    # Semi-join first to filter the archive to these reviews before any text is shuffled.
    texts = reviews.select("review_id", "review_body").join(
        top_errors, "review_id", "left_semi"
    )
    return top_errors.join(texts.distinct(), "review_id", "left").select(
        "model_name", "error_kind", "error_rank", *_ERROR_DETAIL_COLUMNS, "review_body"
    )
