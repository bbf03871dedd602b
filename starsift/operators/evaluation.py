"""Evaluation metrics for binary classifiers.

A *scored* table has a 0/1 ``label`` and the predicted ``probability`` of label 1. Results are
grouped by ``group_columns``, such as the model name. A metric with a zero denominator is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.statistics import DECISION_THRESHOLD, binary_label


def judged(score_log: DataFrame) -> DataFrame:
    """Keep scores with a rating and a probability in [0, 1], deriving ``label`` from the rating."""
    rating = F.col("star_rating")
    valid_df = score_log.filter(
        rating.isNotNull() & F.col("probability").between(0.0, 1.0)
    )
    return valid_df.withColumn("label", binary_label(rating))


def label_counts() -> list[Column]:
    """Return aggregate expressions that count the ``positive`` and ``negative`` rows."""
    label = F.col("label")
    return [
        F.count_if(label == 1).alias("positive"),
        F.count_if(label == 0).alias("negative"),
    ]


def confusion_counts(
    scored_df: DataFrame,
    group_columns: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Count true and false positives and negatives as ``tp``, ``fp``, ``fn`` and ``tn``."""
    actual = F.col("label") == 1
    predicted = F.col("probability") > threshold
    return scored_df.groupBy(*group_columns).agg(
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(~actual & ~predicted).alias("tn"),
    )


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add ``accuracy``, ``precision``, ``recall`` and ``f1`` to confusion counts."""
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return counts.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "precision": precision,
            "recall": recall,
            "f1": F.try_divide(2 * precision * recall, precision + recall),
        }
    )


def confusion_table(
    scored_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a confusion matrix (label rows, prediction columns), including absent classes."""

    def build_row(label: float, pred_0: str, pred_1: str) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            F.col(pred_0).alias("pred_0"),
            F.col(pred_1).alias("pred_1"),
        )

    rows = F.array(build_row(0.0, "tn", "fp"), build_row(1.0, "fn", "tp"))
    return confusion_counts(scored_df, group_columns).select(
        *group_columns, F.inline(rows)
    )


def compute_classification_metrics(
    scored_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, confusion counts, accuracy, precision, recall and F1."""
    count_columns = ["tp", "fp", "fn", "tn"]
    n_rows = sum(F.col(name) for name in count_columns).alias("n_rows")
    return with_classification_metrics(
        confusion_counts(scored_df, group_columns).select(
            *group_columns, n_rows, *count_columns
        )
    )


def sweep_thresholds(
    scored_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each ``threshold_percent``, 0 to 100.

    Rows are counted once, binned by the highest threshold they exceed. The sweep then reads that
    histogram of at most 102 bins.
    """
    probability = F.col("probability")
    nearest = F.rint(probability * 100)
    max_exceeded = (
        F.when(probability > nearest / 100, nearest).otherwise(nearest - 1).cast("int")
    )
    histograms = (
        scored_df.groupBy(*group_columns, max_exceeded.alias("exceeded"))
        .agg(*label_counts())
        .groupBy(*group_columns)
        .agg(F.collect_list(F.struct("exceeded", "positive", "negative")).alias("bars"))
    )

    def sum_bins(label_field: str, predicted: bool) -> Column:
        percent = F.col("threshold_percent")
        bins = F.filter("bars", lambda x: (x["exceeded"] >= percent) == predicted)
        return F.aggregate(
            bins, F.lit(0).cast("long"), lambda acc, x: acc + x[label_field]
        )

    thresholds = F.explode(F.sequence(F.lit(0), F.lit(100)))
    counts = histograms.withColumn("threshold_percent", thresholds).select(
        *group_columns,
        "threshold_percent",
        sum_bins("positive", predicted=True).alias("tp"),
        sum_bins("negative", predicted=True).alias("fp"),
        sum_bins("positive", predicted=False).alias("fn"),
        sum_bins("negative", predicted=False).alias("tn"),
    )
    return with_classification_metrics(counts).drop("accuracy")


def compute_calibration(
    scored_df: DataFrame, group_columns: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate per equal-width bin."""
    score_bin = F.least(F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return scored_df.groupBy(*group_columns, score_bin.alias("score_bin")).agg(
        F.count("*").alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("positive_share"),
    )
