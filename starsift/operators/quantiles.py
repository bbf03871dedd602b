"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.running import running_totals

QUARTILES = (25, 50, 75)


def summarize_with_exact_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    column: str,
    percentiles: Sequence[int] = QUARTILES,
) -> DataFrame:
    """Compute ``n_values``, ``mean``, each ``p<percentile>`` and ``max_value`` per group.

    Percentile p is the smallest value with at least p% of the values at or below it. Nulls are
    ignored, but an all-null group still gets a row. Only a histogram of the values is shuffled
    and, unlike with ``percentile_disc``, no task holds a group's entire histogram.
    """
    value = F.col("_value")
    value_or_zero = F.coalesce(F.col(column), F.lit(0)).alias("_value")
    histogram = df.groupBy(*group_columns, value_or_zero).agg(
        F.count(column).alias("n")
    )
    cumulative_counts = running_totals(histogram, group_columns, "_value", ["n"])

    is_observed = F.col("n") > 0
    meets_percentile = {
        p: is_observed & (100 * F.col("running_n") >= p * F.col("total_n"))
        for p in percentiles
    }
    return cumulative_counts.groupBy(*group_columns).agg(
        F.sum("n").alias("n_values"),
        F.try_divide(F.sum(value.cast("double") * F.col("n")), F.sum("n")).alias(
            "mean"
        ),
        *(
            F.min(F.when(meets_percentile[p], value)).alias(f"p{p}")
            for p in percentiles
        ),
        F.max(F.when(is_observed, value)).alias("max_value"),
    )
