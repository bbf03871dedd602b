"""Aggregate usable reviews by product and by customer.

Both keys can be heavily skewed. Every aggregate here supports partial aggregation, and Spark
shuffles distinct counts by key and value together, so no task receives all rows of a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    ]


def summarize_products(usable_df: DataFrame) -> DataFrame:
    """Return counts, ratings and the most helpful review per product, across all its variants."""
    product_reviews = usable_df.filter(F.col("product_parent").isNotNull())
    totals = product_reviews.groupBy("product_parent").agg(
        F.count("*").alias("n_reviews"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.avg("star_rating").alias("mean_rating"),
        F.avg("label").alias("positive_share"),
        *_date_range_aggregates(),
    )
    # Selecting a string forces a sort-based aggregation, so run it separately on three columns.
    votes = F.col("helpful_votes").cast("long")
    most_helpful = F.min(F.struct(votes.isNull(), -votes, "review_id"))["review_id"]
    top_reviews = product_reviews.groupBy("product_parent").agg(
        most_helpful.alias("top_review_id")
    )
    return totals.join(top_reviews, "product_parent")


def summarize_customers(usable_df: DataFrame) -> DataFrame:
    """Return counts, mean rating, verified share and total helpful votes per customer."""
    return (
        usable_df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_distinct("product_parent").alias("n_products"),
            F.count_distinct("product_category").alias("n_categories"),
            F.avg("star_rating").alias("mean_rating"),
            (F.count_if(F.col("verified_purchase") == "Y") / F.count("*")).alias(
                "verified_share"
            ),
            F.zeroifnull(F.sum("helpful_votes")).alias("helpful_votes"),
            *_date_range_aggregates(),
        )
    )
