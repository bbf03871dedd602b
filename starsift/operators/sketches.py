"""Single-pass estimates from fixed-size, mergeable sketches. Only the sketches are shuffled."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.terms import explode_tokens, with_content_tokens
from starsift.plans.staging import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Frequent-item sketches are large, so merge them in this many groups instead of in a single task.
MERGE_GROUPS = 256

DISTINCT_COUNT_COLUMNS = {"n_customers": "customer_id", "n_products": "product_id"}


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first to support any type and to count empty strings, which the sketch skips.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_PRECISION
    )


def estimate_distinct(
    df: DataFrame,
    group_col: str = "product_category",
    columns: Mapping[str, str] = DISTINCT_COUNT_COLUMNS,
) -> DataFrame:
    """Count rows and estimate distinct values per group (scope 'category') and overall ('all').

    ``columns`` maps each output column name to the input column whose distinct values it counts.
    """
    sketches = df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        *(_distinct_sketch(column).alias(name) for name, column in columns.items()),
    )
    overall_df = sketches.agg(
        F.lit("all").alias("scope"),
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in columns),
    )
    return (
        sketches.select(F.lit("category").alias("scope"), "*")
        .unionByName(overall_df, allowMissingColumns=True)
        .withColumns({name: F.hll_sketch_estimate(name) for name in columns})
    )


def estimate_frequent_tokens(
    cleaned: DataFrame, stop_words: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Estimate counts of content tokens with a relative frequency of at least ``min_support``.

    Tokens below ``min_support / 2`` are never reported. The error in each count is at most
    ``min_support / 4`` of the total token count.
    """
    # With k counters the error is 3.5 / k of the input size; counts up to twice that are omitted.
    k = math.ceil(7 / (min_support / 4))
    tokens = explode_tokens(with_content_tokens(cleaned, stop_words), "content_tokens")
    partial_counts = checkpoint(
        tokens.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k(token, {k}, {k})").alias("counts"),
            F.count("*").alias("n"),
        )
    )
    n_total = F.lit(partial_counts.agg(F.sum("n")).first()[0]).cast("long")
    return (
        partial_counts.select(F.inline("counts").alias("token", "count"))
        .groupBy("token")
        .agg(F.sum("count").alias("est_count"), n_total.alias("n_total"))
        .filter(F.col("est_count") >= 0.75 * min_support * n_total)
    )


def estimate_vocabulary_growth(cleaned: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count content tokens per year and estimate the yearly and cumulative vocabulary sizes."""
    yearly_sketches = (
        with_content_tokens(cleaned, stop_words)
        .withColumn("token", F.explode_outer("content_tokens"))
        .groupBy(F.year("review_date").alias("review_year"))
        .agg(
            F.count("token").alias("n_tokens"),
            _distinct_sketch("token").alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("review_year"))
    return yearly_sketches.select(
        "review_year",
        "n_tokens",
        F.hll_sketch_estimate("sketch").alias("year_vocabulary"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_vocabulary"),
    )
