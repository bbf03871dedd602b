"""Cleaning, sorting, sampling and splitting the review archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.store import write_cleaned_reviews, write_sorted_by_date
from starsift.operators.cleaning import clean, complete, usable
from starsift.operators.sampling import sample, with_split
from starsift.plans.ordering import top_n_rows, with_position
from starsift.plans.staging import scratch_path
from starsift.queries import inputs
from starsift.queries import sql_parts as sql


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned reviews used for featurization and return the written table."""
    return write_cleaned_reviews(
        inputs.reviews(spark, folder), scratch_path(spark, "cleaned")
    )


CLEAN_REVIEWS_SQL = f"""
SELECT {sql.CLEANED_COLUMNS} FROM (FROM reviews WHERE {sql.IS_COMPLETE})"""


def store_cleaned_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned reviews partitioned by year to enable partition pruning."""
    path = scratch_path(spark, "cleaned")
    return write_cleaned_reviews(inputs.reviews(spark, folder), path, by_year=True)


STORE_CLEANED_BY_YEAR_SQL = f"""
SELECT CAST(year(review_date) AS INT) AS review_year, {sql.CLEANED_COLUMNS}
FROM (FROM reviews WHERE {sql.IS_COMPLETE})"""


def preview_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 latest complete reviews, cleaned. Limiting first avoids cleaning the rest."""
    sort_order = [F.desc("review_date"), "review_id"]
    latest_reviews = top_n_rows(complete(inputs.reviews(spark, folder)), sort_order, 20)
    return clean(latest_reviews, keep=["position", "review_date"])


PREVIEW_REVIEWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY review_date DESC, review_id) AS INT) AS position,
    review_date, {sql.CLEANED_COLUMNS}
FROM (FROM reviews WHERE {sql.IS_COMPLETE}) ORDER BY position LIMIT 20"""


def sort_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full archive sorted by date and return each review's row number."""
    sorted_df = write_sorted_by_date(
        inputs.reviews(spark, folder), scratch_path(spark, "sorted")
    )
    return with_position(sorted_df).select("position", "review_id", "review_date")


SORT_REVIEWS_SQL = """
SELECT row_number() OVER (ORDER BY review_date NULLS FIRST, review_id) AS position,
    review_id, review_date
FROM reviews"""


def sample_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 25% sample of the cleaned reviews to reduce training cost."""
    return sample(clean(inputs.reviews(spark, folder)))


SAMPLE_REVIEWS_SQL = f"{CLEAN_REVIEWS_SQL} WHERE {sql.draw('sample')} < 0.25"


def split_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each usable review's label, 70/30 train/test assignment and cross-validation fold."""
    split_df = with_split(usable(inputs.reviews(spark, folder)))
    return split_df.select("review_id", "label", "split", "fold")


SPLIT_REVIEWS_SQL = f"""{sql.WITH_USABLE}
SELECT review_id, CAST(rating > 3 AS DOUBLE) AS label,
    CASE WHEN {sql.draw("split42")} < 0.7 THEN 'train' ELSE 'test' END AS split,
    CASE WHEN split = 'train' THEN CAST(floor(3 * {sql.draw("fold42")}) AS INT) END AS fold
FROM usable"""
