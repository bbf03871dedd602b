"""Approximate AUC and ROC curves for very large datasets, using quantile sketches.

Unlike the exact versions in ``roc``, these neither sort nor shuffle the scores.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.vectors import array_literal
from starsift.operators import roc
from starsift.operators.evaluation import label_counts
from starsift.plans.joins import join_lookup_table
from starsift.plans.running import windowed_totals
from starsift.plans.staging import checkpoint

# A downsampled curve has the origin plus at most N_CURVE_SEGMENTS + 1 points.
N_CURVE_SEGMENTS = 1000


def _sketch_quantiles(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str, k: int
) -> DataFrame:
    """Return ``k`` evenly spaced quantiles (``threshold``) and ``n_rows`` per group and label."""
    probabilities = array_literal((np.arange(k) + 0.5) / k, "double")
    sketches = scored_df.groupBy(*group_cols, "label").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(score_col, probabilities, 10 * k).alias("threshold"),
    )
    return sketches.withColumn("threshold", F.explode("threshold"))


def estimate_auc(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    score_col: str = "probability",
    max_error: float = 0.002,
) -> DataFrame:
    """Approximate ``roc.compute_auc`` to within ``max_error`` in one pass.

    Each label's scores are approximated by ``k`` quantiles. The error in each label's CDF is at
    most ``1 / (2k)`` plus the sketch's rank error, however tightly the scores cluster. The AUC
    error is bounded by the sum of the two CDF errors.
    """
    is_positive = F.col("label") == 1
    quantile_counts = (
        _sketch_quantiles(scored_df, group_cols, score_col, k=math.ceil(2 / max_error))
        .groupBy(*group_cols, "threshold")
        .agg(
            *label_counts(),
            F.max(F.when(is_positive, F.col("n_rows"))).alias("n_positive"),
            F.max(F.when(~is_positive, F.col("n_rows"))).alias("n_negative"),
        )
    )
    return (
        windowed_totals(
            quantile_counts, group_cols, [F.desc("threshold")], ["positive"]
        )
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(F.max("n_positive")).alias("n_positive"),
            F.zeroifnull(F.max("n_negative")).alias("n_negative"),
            roc.auc_from_steps().alias("auc"),
        )
    )


def approximate_roc_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Return a subset of the exact ROC points for plotting, numbered by a 0-based ``point_no``.

    Groups missing either label produce no points. Every exact point is within 0.005 of a returned
    point in both FPR and TPR. The first pass picks thresholds between which neither rate increases
    by more than 0.0025, the second computes exact counts at those thresholds, and downsampling
    adds at most 0.002 of error.
    """
    bucketed_df = _with_score_bucket(
        scored_df.select(*group_cols, "label", score_col), group_cols, score_col
    )
    counts = bucketed_df.groupBy(*group_cols, "_range").agg(
        F.min(score_col).alias("threshold"), *label_counts()
    )
    steps_df = windowed_totals(
        counts, group_cols, [F.desc("threshold")], ["positive", "negative"]
    )
    return _downsample_curve(
        roc.roc_points_from_steps(steps_df, group_cols), group_cols
    )


def _with_score_bucket(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Add bucket index ``_range``: the number of the group's thresholds at or below the score."""
    group_key = F.xxhash64(F.lit(0), *group_cols).alias("_group")
    boundaries_df = checkpoint(
        _sketch_quantiles(scored_df, group_cols, score_col, k=N_CURVE_SEGMENTS // 2)
        .groupBy(group_key)
        .agg(F.sort_array(F.collect_set("threshold")).alias("_borders"))
    )
    n_groups, max_boundaries = boundaries_df.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("_borders")))
    ).first()
    df = join_lookup_table(
        scored_df.select("*", group_key),
        boundaries_df,
        "_group",
        8 * n_groups * max_boundaries,
    )
    # Unroll the binary search so that it stays within whole-stage codegen.
    df = df.withColumn("_range", F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        candidate = F.col("_range") + 2**power
        meets_boundary = F.get("_borders", candidate - 1) <= F.col(score_col)
        df = df.withColumn(
            "_range", F.when(meets_boundary, candidate).otherwise(F.col("_range"))
        )
    return df


def _downsample_curve(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Bin ``fpr + tpr`` (0 to 2) into equal-width segments and keep the last point of each."""
    bin_index = F.floor((F.col("fpr") + F.col("tpr")) * N_CURVE_SEGMENTS / 2)
    segment = F.when(F.col("threshold").isNull(), -1).otherwise(bin_index)
    downsampled_df = (
        points_df.dropna(subset=["fpr", "tpr"])
        .groupBy(*group_cols, segment.alias("stretch"))
        .agg(
            F.min("threshold").alias("threshold"),
            F.max("fpr").alias("fpr"),
            F.max("tpr").alias("tpr"),
            F.lit(1).alias("points"),
        )
    )
    point_no = (F.col("running_points") - 1).cast("int").alias("point_no")
    numbered_df = windowed_totals(downsampled_df, group_cols, ["stretch"], ["points"])
    return numbered_df.select(*group_cols, point_no, "threshold", "fpr", "tpr")
