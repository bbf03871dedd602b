"""Distributed running totals over groups too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.plans.parallelism import shuffle_partitions
from starsift.plans.staging import checkpoint

MIN_ROWS_PER_RANGE = 50_000
MAX_RANGES = 20_000


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    value_cols: Sequence[str],
    *,
    descending: bool = False,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum ``running_<col>`` and a group total ``total_<col>`` per value column.

    ``df`` must be aggregated to one row per group and sort key, and ``order_by`` must be numeric
    with no nulls or NaNs. ``then_by`` breaks ties, regardless of how many rows are tied.

    A window processes each group in a single task, so it is used only if row counts show that every
    group is small. Otherwise the data is split into ranges of roughly equal size. Running sums are
    computed within each range and then offset by the total of the preceding ranges.
    """
    df = checkpoint(df)
    direction = F.desc if descending else F.asc
    sort_cols = [direction(order_by), *then_by]
    n_rows, max_group_size = (
        df.groupBy(*group_cols).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not n_rows or max_group_size <= MIN_ROWS_PER_RANGE:
        return windowed_totals(df, group_cols, sort_cols, value_cols)

    range_limit = min(4 * shuffle_partitions(df.sparkSession), MAX_RANGES)
    n_ranges = min(math.ceil(n_rows / MIN_ROWS_PER_RANGE), range_limit)
    if then_by:
        # Spark resamples range boundaries for each job, so checkpoint to keep them stable.
        range_id = F.spark_partition_id() * (-1 if descending else 1)
        bucketed_df = checkpoint(
            df.repartitionByRange(n_ranges, *sort_cols).withColumn("_range", range_id)
        )
    else:
        probabilities = [i / n_ranges for i in range(1, n_ranges)]
        boundaries = df.approxQuantile(order_by, probabilities, 0.25 / n_ranges)
        splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
        bucketed_df = Bucketizer(
            splits=splits, inputCol=order_by, outputCol="_range"
        ).transform(df)

    # A struct join key is null-safe, so rows with null group values still match.
    join_key = F.struct(*group_cols, "_range").alias("_piece")
    range_sums = bucketed_df.groupBy(*group_cols, "_range").agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    offsets_df = windowed_totals(
        range_sums, group_cols, [direction("_range")], value_cols
    ).select(
        join_key,
        *((F.col(f"running_{c}") - F.col(c)).alias(f"_before_{c}") for c in value_cols),
        *(f"total_{c}" for c in value_cols),
    )
    partial_sums = bucketed_df.select(*df.columns, join_key).withColumns(
        _running_sums(["_piece"], sort_cols, value_cols)
    )
    return partial_sums.join(offsets_df, "_piece").select(
        *df.columns,
        *(
            (F.col(f"_before_{c}") + F.col(f"running_{c}")).alias(f"running_{c}")
            for c in value_cols
        ),
        *(f"total_{c}" for c in value_cols),
    )


def _running_sums(
    group_cols: Sequence[str],
    sort_cols: Sequence[Column | str],
    value_cols: Sequence[str],
) -> dict[str, Column]:
    ordered_window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return {f"running_{c}": F.sum(c).over(cumulative_window) for c in value_cols}


def windowed_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the ``running_totals`` columns using a plain window, for groups of bounded size."""
    totals = {
        f"total_{c}": F.sum(c).over(Window.partitionBy(*group_cols)) for c in value_cols
    }
    return df.withColumns(_running_sums(group_cols, sort_cols, value_cols) | totals)
