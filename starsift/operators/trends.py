"""Review counts over time and by rating. All aggregations include only complete reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import is_since_year, year_month
from starsift.operators.cleaning import complete, cast_to_double
from starsift.schema import STARS

# Review volume before this year is too low to be worth charting.
FIRST_CHARTED_YEAR = 2005


def filter_since_year(reviews: DataFrame, year: int = FIRST_CHARTED_YEAR) -> DataFrame:
    """Return the reviews written in ``year`` or later."""
    return reviews.filter(is_since_year(F.col("review_date"), year))


def _with_month(reviews: DataFrame, start_year: int) -> DataFrame:
    """Filter to complete reviews since ``start_year`` and add ``month``.

    The month stays a date so that only the aggregated output needs formatting.
    """
    return filter_since_year(complete(reviews), start_year).withColumn(
        "month", F.trunc("review_date", "month")
    )


def count_by_month(
    reviews: DataFrame, start_year: int = FIRST_CHARTED_YEAR
) -> DataFrame:
    """Count reviews per month, oldest first. Months with no reviews are omitted."""
    counts = (
        _with_month(reviews, start_year)
        .groupBy("month")
        .agg(F.count("*").alias("n_reviews"))
    )
    month = year_month(F.col("month")).alias("review_year_month")
    return counts.select(month, "n_reviews").orderBy("review_year_month")


def count_by_rating(reviews: DataFrame) -> DataFrame:
    """Count reviews per raw ``star_rating`` value, so that inconsistent formats stay visible."""
    counts = (
        complete(reviews).groupBy("star_rating").agg(F.count("*").alias("n_reviews"))
    )
    return counts.orderBy("star_rating")


def category_trend(
    reviews: DataFrame, start_year: int = FIRST_CHARTED_YEAR
) -> DataFrame:
    """Compute review count, share of monthly volume and mean rating per category and month."""
    monthly_df = (
        cast_to_double(_with_month(reviews, start_year), ["star_rating"])
        .groupBy("product_category", "month")
        .agg(F.count("*").alias("n_reviews"), F.avg("star_rating").alias("mean_rating"))
    )
    month_total = F.sum("n_reviews").over(Window.partitionBy("month"))
    return monthly_df.select(
        "product_category",
        year_month(F.col("month")).alias("review_year_month"),
        "n_reviews",
        (F.col("n_reviews") / month_total).alias("month_share"),
        "mean_rating",
    )


def count_ratings_by_year(reviews: DataFrame) -> DataFrame:
    """Count reviews per year for each whole-star rating; null or other values go in ``n_other``."""
    rating = F.col("star_rating")
    return (
        cast_to_double(complete(reviews), ["star_rating"])
        .groupBy(F.year("review_date").alias("review_year"))
        .agg(
            *(F.count_if(rating == stars).alias(f"stars_{stars}") for stars in STARS),
            F.count_if(rating.isNull() | ~rating.isin(*STARS)).alias("n_other"),
        )
    )
