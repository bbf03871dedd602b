"""Schemas and column groups for the review tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVIEW_SCHEMA = StructType(
    [
        StructField("marketplace", StringType()),
        StructField("customer_id", LongType()),
        StructField("review_id", StringType()),
        StructField("product_id", StringType()),
        StructField("product_parent", LongType()),
        StructField("product_title", StringType()),
        StructField("product_category", StringType()),
        StructField("star_rating", StringType()),
        StructField("helpful_votes", IntegerType()),
        StructField("total_votes", IntegerType()),
        StructField("vine", StringType()),
        StructField("verified_purchase", StringType()),
        StructField("review_headline", StringType()),
        StructField("review_body", StringType()),
        StructField("review_date", DateType()),
    ]
)

# A delivery is a change event containing a full version of one review.
DELIVERY_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("changed_at", TimestampType()),
        *REVIEW_SCHEMA.fields,
    ]
)

SCORE_LOG_SCHEMA = StructType(
    [
        StructField("score_id", LongType()),
        StructField("scored_at", TimestampType()),
        StructField("model_name", StringType()),
        StructField("review_id", StringType()),
        StructField("star_rating", IntegerType()),
        StructField("probability", DoubleType()),
    ]
)

REVIEW_COLUMNS = tuple(REVIEW_SCHEMA.names)

# Valid star ratings.
STARS = (1, 2, 3, 4, 5)

# Expected header line of a review file.
REVIEW_HEADER = "\t".join(REVIEW_COLUMNS)

# A review is incomplete if any of these columns is null.
REQUIRED_COLUMNS = ("star_rating", "review_body", "review_date")

# Review content columns, excluding the marketplace and identifier columns.
WORKING_COLUMNS = REVIEW_COLUMNS[REVIEW_COLUMNS.index("product_title") :]

NUMERIC_COLUMNS = ("star_rating", "helpful_votes", "total_votes")

TEXT_COLUMNS = ("review_headline", "review_body")

# Classifier inputs. The headline is excluded because it often states the rating (label leakage).
PREDICTOR_COLUMNS = (
    "product_category",
    "verified_purchase",
    "helpful_votes",
    "review_body",
)

CLEANED_COLUMNS = (
    "review_id",
    "clean_review_body",
    "star_rating",
    "verified_purchase",
    "product_category",
    "helpful_votes",
    "word_count",
)
