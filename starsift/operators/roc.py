"""Classifier ranking metrics: ROC curves, AUC and threshold selection.

The input is a scored DataFrame as in ``evaluation``, and the results are exact. Label counts are
aggregated per distinct score (the *steps* of the curve) and accumulated with distributed running
totals, so neither a dominant model nor a constant score causes task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.statistics import DECISION_THRESHOLD
from starsift.operators.evaluation import label_counts, with_classification_metrics
from starsift.plans.running import running_totals

PRECISION_TARGETS = (90, 95, 99)


def _steps(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Count each label per distinct ``threshold``, with descending running sums and totals."""
    counts = scored_df.groupBy(*group_cols, F.col(score_col).alias("threshold")).agg(
        *label_counts()
    )
    return running_totals(
        counts, group_cols, "threshold", ["positive", "negative"], descending=True
    )


def auc_from_steps() -> Column:
    """Aggregate ROC steps into AUC, the fraction of correctly ranked positive-negative pairs.

    Ties count as half. The pair count is a double because it can overflow a 64-bit integer.
    """
    positives_above = F.col("running_positive") - F.col("positive") / 2
    n_pairs = F.sum("positive").cast("double") * F.sum("negative")
    return F.try_divide(F.sum(F.col("negative") * positives_above), n_pairs)


def compute_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and exact ``auc`` (null if a label is missing)."""
    return (
        _steps(scored_df, group_cols, score_col)
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(F.sum("positive")).alias("n_positive"),
            F.zeroifnull(F.sum("negative")).alias("n_negative"),
            auc_from_steps().alias("auc"),
        )
    )


def compute_metrics(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute row counts, the confusion matrix, exact ``auc`` and derived metrics in one pass."""
    predicted_positive = F.col("threshold") > DECISION_THRESHOLD

    def sum_counts(column: str, condition: Column | None = None) -> Column:
        return F.zeroifnull(
            F.sum(column if condition is None else F.when(condition, F.col(column)))
        )

    counts = (
        _steps(scored_df, group_cols, "probability")
        .groupBy(*group_cols)
        .agg(
            (sum_counts("positive") + sum_counts("negative")).alias("n_rows"),
            sum_counts("positive").alias("n_positive"),
            sum_counts("positive", predicted_positive).alias("tp"),
            sum_counts("negative", predicted_positive).alias("fp"),
            sum_counts("positive", ~predicted_positive).alias("fn"),
            sum_counts("negative", ~predicted_positive).alias("tn"),
            auc_from_steps().alias("auc"),
        )
    )
    return with_classification_metrics(counts)


def compute_roc_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute ``fpr`` and ``tpr`` per distinct ``threshold``, plus the origin (null threshold)."""
    return roc_points_from_steps(_steps(scored_df, group_cols, score_col), group_cols)


def roc_points_from_steps(steps_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert steps to ROC points, adding the origin before each group's highest threshold."""

    def build_point(threshold: Column, negatives: Column, positives: Column) -> Column:
        return F.struct(
            threshold.alias("threshold"),
            F.try_divide(negatives, "total_negative").alias("fpr"),
            F.try_divide(positives, "total_positive").alias("tpr"),
        )

    negatives = F.col("running_negative")
    positives = F.col("running_positive")
    point = build_point(F.col("threshold"), negatives, positives)
    origin = build_point(F.lit(None).cast("double"), F.lit(0), F.lit(0))
    is_max_threshold = negatives + positives == F.col("negative") + F.col("positive")
    points = F.when(is_max_threshold, F.array(origin, point)).otherwise(F.array(point))
    return steps_df.select(*group_cols, F.inline(points))


def thresholds_for_precision(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    target_percents: Sequence[int] = PRECISION_TARGETS,
) -> DataFrame:
    """Find the lowest threshold that meets each target precision, which maximizes recall."""
    tp = F.col("running_positive")
    selected = tp + F.col("running_negative")

    def select_threshold(target_percent: int) -> Column:
        meets_target = 100 * tp >= target_percent * selected
        n_tp = F.max(F.when(meets_target, tp))
        n_selected = F.max(F.when(meets_target, selected))
        return F.struct(
            F.lit(target_percent).alias("target_percent"),
            F.min(F.when(meets_target, F.col("threshold"))).alias("threshold"),
            n_selected.alias("n_selected"),
            F.try_divide(n_tp, n_selected).alias("precision"),
            F.try_divide(n_tp, F.sum("positive")).alias("recall"),
        )

    operating_points = F.array(
        *(select_threshold(pct) for pct in target_percents)
    ).alias("choices")
    steps_df = _steps(scored_df, group_cols, "probability")
    return (
        steps_df.groupBy(*group_cols)
        .agg(operating_points)
        .select(*group_cols, F.inline("choices"))
    )
