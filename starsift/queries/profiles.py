"""Data profiling queries for the review archive: size, missing values, trends and predictors."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import entities, predictors, profiling, sketches, trends
from starsift.operators.cleaning import usable
from starsift.queries import inputs
from starsift.queries import sql_parts as sql
from starsift.schema import STARS, TEXT_COLUMNS, WORKING_COLUMNS

_WITH_ASCII_TEXT = f"""
WITH texts AS (
    SELECT *, {sql.strip_non_ascii("review_headline")} AS clean_review_headline,
        {sql.strip_non_ascii("review_body")} AS clean_review_body
    FROM reviews)"""

_WITH_MEASURES = f"""{sql.WITH_USABLE},
measured AS (
    SELECT product_category, rating AS star_rating, helpful_votes, word_count FROM usable
    WHERE helpful_votes IS NOT NULL AND word_count IS NOT NULL)"""


def _correlation_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def review_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive's date range and its row counts before and after cleaning."""
    return profiling.overview(inputs.reviews(spark, folder))


REVIEW_OVERVIEW_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT review_id) AS n_distinct_reviews,
    count(*) FILTER ({sql.IS_COMPLETE}) AS n_complete,
    count({sql.RATING}) FILTER ({sql.IS_COMPLETE}) AS n_usable,
    min(review_date) FILTER ({sql.IS_COMPLETE}) AS earliest,
    max(review_date) FILTER ({sql.IS_COMPLETE}) AS latest
FROM reviews"""


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and approximate quartiles of ratings and votes."""
    return profiling.summarize_numeric_columns(inputs.reviews(spark, folder))


def text_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, min, max and numeric quartiles of raw and ASCII-only headline and body."""
    return profiling.summarize_text(inputs.reviews(spark, folder))


TEXT_SUMMARY_SQL = _WITH_ASCII_TEXT + " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, count({column}) AS n_values, min({column}) AS min_value,
    quantile_disc({sql.number(column)}, 0.25) AS p25,
    quantile_disc({sql.number(column)}, 0.5) AS p50,
    quantile_disc({sql.number(column)}, 0.75) AS p75, max({column}) AS max_value
FROM texts"""
    for column in (*TEXT_COLUMNS, "clean_review_headline", "clean_review_body")
)


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per working column, before and after dropping incomplete reviews."""
    return profiling.compare_missing_counts(inputs.reviews(spark, folder))


MISSING_COUNTS_SQL = _WITH_ASCII_TEXT + " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, count(*) AS missing_before,
    count(*) FILTER ({sql.IS_COMPLETE}) AS missing_after
FROM texts WHERE {column} IS NULL OR lower(trim(CAST({column} AS VARCHAR), ' ')) = 'nan'"""
    for column in (
        f"clean_{name}" if name in TEXT_COLUMNS else name for name in WORKING_COLUMNS
    )
)


def non_ascii_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the text lost per marketplace by stripping emoji and other non-ASCII characters."""
    return profiling.audit_non_ascii(inputs.reviews(spark, folder))


NON_ASCII_AUDIT_SQL = _WITH_ASCII_TEXT + " UNION ALL ".join(f"""
SELECT marketplace, '{column}' AS column_name, count({column}) AS n_values,
    count(*) FILTER (clean_{column} <> {column}) AS n_changed,
    count(*) FILTER (clean_{column} = '') AS n_emptied,
    CAST(coalesce(sum(length({column})), 0) AS BIGINT) AS n_chars,
    CAST(coalesce(sum(length({column}) - length(clean_{column})), 0) AS BIGINT) AS n_chars_removed
FROM texts GROUP BY marketplace""" for column in TEXT_COLUMNS)


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count complete reviews per month since 2005."""
    return trends.count_by_month(inputs.reviews(spark, folder))


MONTHLY_VOLUME_SQL = f"""
SELECT strftime(review_date, '%Y-%m') AS review_year_month, count(*) AS n_reviews
FROM reviews WHERE {sql.IS_COMPLETE} AND year(review_date) >= 2005 GROUP BY ALL"""


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count complete reviews per raw ``star_rating`` value."""
    return trends.count_by_rating(inputs.reviews(spark, folder))


RATING_DISTRIBUTION_SQL = f"""
SELECT star_rating, count(*) AS n_reviews FROM reviews WHERE {sql.IS_COMPLETE} GROUP BY ALL"""


def category_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's monthly review count, share of volume and mean rating since 2005."""
    return trends.category_trend(inputs.reviews(spark, folder))


CATEGORY_MONTHLY_TREND_SQL = f"""
SELECT product_category, review_year_month, n_reviews,
    n_reviews / sum(n_reviews) OVER (PARTITION BY review_year_month) AS month_share, mean_rating
FROM (
    SELECT product_category, strftime(review_date, '%Y-%m') AS review_year_month,
        count(*) AS n_reviews, avg({sql.RATING}) AS mean_rating
    FROM reviews WHERE {sql.IS_COMPLETE} AND year(review_date) >= 2005 GROUP BY ALL)"""


def ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot review counts by year and star rating to show drift in the rating distribution."""
    return trends.count_ratings_by_year(inputs.reviews(spark, folder))


RATINGS_BY_YEAR_SQL = f"""
SELECT CAST(year(review_date) AS INT) AS review_year,
    {", ".join(f"count(*) FILTER (rating = {stars}) AS stars_{stars}" for stars in STARS)},
    count(*) - count(*) FILTER (rating IN {STARS}) AS n_other
FROM (SELECT review_date, {sql.RATING} AS rating FROM reviews WHERE {sql.IS_COMPLETE})
GROUP BY ALL"""


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson correlations between rating, helpful votes and word count."""
    return predictors.compute_correlation_matrix(usable(inputs.reviews(spark, folder)))


CORRELATION_MATRIX_SQL = _WITH_MEASURES + " UNION ALL ".join(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows, {_correlation_sql(a, b)} AS r
FROM measured""" for a, b in product(predictors.MEASURES.values(), repeat=2))


def correlation_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson correlations between rating, helpful votes and word count per category."""
    return predictors.correlate_by_group(
        usable(inputs.reviews(spark, folder)), ["product_category"]
    )


CORRELATION_BY_CATEGORY_SQL = f"""{_WITH_MEASURES}
SELECT product_category, count(*) AS n_rows,
    {_correlation_sql("star_rating", "helpful_votes")} AS r_rating_votes,
    {_correlation_sql("star_rating", "word_count")} AS r_rating_words,
    {_correlation_sql("helpful_votes", "word_count")} AS r_votes_words
FROM measured GROUP BY product_category"""


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of positive reviews, overall and per value of each categorical predictor."""
    return predictors.summarize_label_balance(usable(inputs.reviews(spark, folder)))


_LABEL_BALANCE_AGGREGATES = """
    count(*) AS n_reviews, count(*) FILTER (rating > 3) AS n_positive,
    avg(CAST(rating > 3 AS INT)) AS positive_share, avg(rating) AS mean_rating FROM usable"""

LABEL_BALANCE_SQL = f"""{sql.WITH_USABLE}
SELECT 'all' AS predictor, NULL AS value, {_LABEL_BALANCE_AGGREGATES}""" + "".join(
    f" UNION ALL SELECT '{column}', {column}, {_LABEL_BALANCE_AGGREGATES} GROUP BY {column}"
    for column in predictors.CATEGORICAL_PREDICTORS
)


def length_and_votes_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quantiles of word count and helpful votes for each rating."""
    return predictors.summarize_by_rating(usable(inputs.reviews(spark, folder)))


LENGTH_AND_VOTES_BY_RATING_SQL = sql.WITH_USABLE + " UNION ALL ".join(f"""
SELECT rating AS star_rating, '{column}' AS measure, count({column}) AS n_values,
    avg({column}) AS mean, quantile_disc({column}, 0.25) AS p25,
    quantile_disc({column}, 0.5) AS p50, quantile_disc({column}, 0.75) AS p75,
    quantile_disc({column}, 0.99) AS p99, max({column}) AS max_value
FROM usable GROUP BY rating""" for column in ("word_count", "helpful_votes"))


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each product's review and customer counts, ratings and most helpful review."""
    return entities.summarize_products(usable(inputs.reviews(spark, folder)))


PRODUCT_SUMMARY_SQL = f"""{sql.WITH_USABLE}
SELECT product_parent, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
    count(DISTINCT customer_id) AS n_customers, avg(rating) AS mean_rating,
    avg(CAST(rating > 3 AS INT)) AS positive_share, min(review_date) AS first_date,
    max(review_date) AS last_date,
    first(review_id ORDER BY helpful_votes DESC NULLS LAST, review_id) AS top_review_id
FROM usable WHERE product_parent IS NOT NULL GROUP BY product_parent"""


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's reviews.

    Includes review, product and category counts, mean rating, verified share and helpful votes.
    """
    return entities.summarize_customers(usable(inputs.reviews(spark, folder)))


CUSTOMER_SUMMARY_SQL = f"""{sql.WITH_USABLE}
SELECT customer_id, count(*) AS n_reviews, count(DISTINCT product_parent) AS n_products,
    count(DISTINCT product_category) AS n_categories, avg(rating) AS mean_rating,
    count(*) FILTER (verified_purchase = 'Y') / count(*) AS verified_share,
    CAST(coalesce(sum(helpful_votes), 0) AS BIGINT) AS helpful_votes,
    min(review_date) AS first_date, max(review_date) AS last_date
FROM usable WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customer and product counts, per category and overall."""
    return sketches.estimate_distinct(inputs.reviews(spark, folder))
