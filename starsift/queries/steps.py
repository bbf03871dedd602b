"""Individual cleaning and profiling steps, each run as a standalone query on the full archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import dates, statistics, text
from starsift.operators import cleaning, profiling, terms, trends
from starsift.queries import inputs
from starsift.queries import sql_parts as sql
from starsift.schema import NUMERIC_COLUMNS, REVIEW_COLUMNS, STARS, WORKING_COLUMNS


def _select_per_review(
    spark: SparkSession, folder: str, **columns: Column
) -> DataFrame:
    return (
        inputs.reviews(spark, folder).withColumns(columns).select("review_id", *columns)
    )


def all_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review archive unchanged."""
    return inputs.reviews(spark, folder)


ALL_REVIEWS_SQL = "SELECT * FROM reviews"


def working_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the ten columns used for profiling."""
    return inputs.reviews(spark, folder).select(*WORKING_COLUMNS)


WORKING_COLUMNS_SQL = f"SELECT {', '.join(WORKING_COLUMNS)} FROM reviews"


def cleaned_without_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned reviews without the ``clean_review_body`` column."""
    return cleaning.clean(inputs.reviews(spark, folder)).drop("clean_review_body")


CLEANED_WITHOUT_TEXT_SQL = f"""
SELECT * EXCLUDE (clean_review_body)
FROM (SELECT {sql.CLEANED_COLUMNS} FROM (FROM reviews WHERE {sql.IS_COMPLETE}))"""


def ratings_as_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each usable review's rating as ``label``, MLlib's default target column."""
    ratings_df = cleaning.usable(inputs.reviews(spark, folder)).select(
        "review_id", "star_rating"
    )
    return ratings_df.withColumnRenamed("star_rating", "label")


RATINGS_AS_LABELS_SQL = (
    f"{sql.WITH_USABLE} SELECT review_id, rating AS label FROM usable"
)


def numbers_as_doubles(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the rating and both vote counts to double. Invalid values become null."""
    numeric_df = cleaning.cast_to_double(inputs.reviews(spark, folder), NUMERIC_COLUMNS)
    return numeric_df.select("review_id", *NUMERIC_COLUMNS)


NUMBERS_AS_DOUBLES_SQL = f"""
SELECT review_id, {sql.RATING} AS star_rating, CAST(helpful_votes AS DOUBLE) AS helpful_votes,
    CAST(total_votes AS DOUBLE) AS total_votes
FROM reviews"""


def complete_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews with a non-null rating, body and date."""
    return cleaning.complete(inputs.reviews(spark, folder))


COMPLETE_REVIEWS_SQL = f"SELECT * FROM reviews WHERE {sql.IS_COMPLETE}"


def recent_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews written in 2005 or later."""
    return trends.filter_since_year(inputs.reviews(spark, folder))


RECENT_REVIEWS_SQL = "SELECT * FROM reviews WHERE year(review_date) >= 2005"


def review_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label reviews above three stars as 1.0 and all others, including unrated ones, as 0.0."""
    reviews_df = cleaning.cast_to_double(inputs.reviews(spark, folder), ["star_rating"])
    label = statistics.binary_label(F.col("star_rating")).alias("label")
    return reviews_df.select("review_id", "star_rating", label)


REVIEW_LABELS_SQL = f"""
SELECT review_id, rating AS star_rating, CAST(coalesce(rating > 3, false) AS DOUBLE) AS label
FROM (SELECT review_id, {sql.RATING} AS rating FROM reviews)"""


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the archive."""
    return profiling.overview(inputs.reviews(spark, folder)).select("n_rows")


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM reviews"


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest dates among complete reviews."""
    return profiling.overview(inputs.reviews(spark, folder)).select(
        "earliest", "latest"
    )


DATE_RANGE_SQL = f"""
SELECT min(review_date) AS earliest, max(review_date) AS latest
FROM reviews WHERE {sql.IS_COMPLETE}"""


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each column of the archive."""
    return profiling.count_nulls(inputs.reviews(spark, folder))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, count(*) - count({column}) AS n_null FROM reviews"
    for column in REVIEW_COLUMNS
)


def stars_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count usable reviews per category, pivoted on whole-star rating, filling nulls with 0."""
    column_mapping = {str(stars): f"stars_{stars}" for stars in STARS}
    return (
        cleaning.usable(inputs.reviews(spark, folder))
        .groupBy("product_category")
        .pivot("star_rating", list(STARS))
        .count()
        .fillna(0)
        .withColumnsRenamed(column_mapping)
    )


STARS_BY_CATEGORY_SQL = f"""{sql.WITH_USABLE}
SELECT product_category, {", ".join(f"count(*) FILTER (rating = {s}) AS stars_{s}" for s in STARS)}
FROM usable GROUP BY ALL"""


def ascii_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove non-ASCII characters from each headline and body."""
    ascii_df = cleaning.with_ascii_text(inputs.reviews(spark, folder))
    return ascii_df.select("review_id", "clean_review_headline", "clean_review_body")


ASCII_TEXTS_SQL = f"""
SELECT review_id, {sql.strip_non_ascii("review_headline")} AS clean_review_headline,
    {sql.strip_non_ascii("review_body")} AS clean_review_body
FROM reviews"""


def lowercase_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Remove non-ASCII characters from each review body and lowercase it."""
    return _select_per_review(
        spark, folder, text=F.lower(text.strip_non_ascii(F.col("review_body")))
    )


LOWERCASE_BODIES_SQL = f"""
SELECT review_id, lower({sql.strip_non_ascii("review_body")}) AS text FROM reviews"""


def unpunctuated_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Remove punctuation from each review body."""
    return _select_per_review(
        spark, folder, text=text.strip_punctuation(F.col("review_body"))
    )


UNPUNCTUATED_BODIES_SQL = f"""
SELECT review_id, {sql.strip_punctuation("review_body")} AS text FROM reviews"""


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each cleaned review body."""
    return cleaning.with_clean_body(inputs.reviews(spark, folder)).select(
        "review_id", "word_count"
    )


WORD_COUNTS_SQL = f"SELECT review_id, {sql.WORD_COUNT} AS word_count FROM reviews"


def review_months(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the year and month from each review date."""
    return _select_per_review(
        spark, folder, review_year_month=dates.year_month(F.col("review_date"))
    )


REVIEW_MONTHS_SQL = """
SELECT review_id, strftime(review_date, '%Y-%m') AS review_year_month FROM reviews"""


def review_years(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the year from each review date."""
    return _select_per_review(spark, folder, review_year=F.year("review_date"))


REVIEW_YEARS_SQL = (
    "SELECT review_id, CAST(year(review_date) AS INT) AS review_year FROM reviews"
)


def placed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each usable review into one row per token, with its zero-based position."""
    usable_df, _ = inputs.load_corpus(spark, folder)
    tokenized_df = usable_df.withColumn(
        "tokens", text.tokenize(F.col("clean_review_body"))
    )
    return terms.explode_tokens(tokenized_df, "tokens", "review_id")


PLACED_TOKENS_SQL = f"""{sql.WITH_USABLE}
SELECT review_id, CAST(generate_subscripts(tokens, 1) - 1 AS INT) AS place, unnest(tokens) AS token
FROM (SELECT review_id, {sql.TOKENS} AS tokens FROM usable)"""


def placed_content_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Remove stop words, then return each remaining token with its renumbered position."""
    tokenized_df = terms.with_content_tokens(*inputs.load_corpus(spark, folder))
    return terms.explode_tokens(tokenized_df, "content_tokens", "review_id")


PLACED_CONTENT_TOKENS_SQL = f"""{sql.WITH_WORDS}
SELECT review_id,
    CAST(row_number() OVER (PARTITION BY doc ORDER BY words.place) - 1 AS INT) AS place, token
FROM usable JOIN words USING (doc)"""
