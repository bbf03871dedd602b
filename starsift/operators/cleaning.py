"""Clean and label raw reviews without a shuffle.

A review is *complete* if its rating, body and date are all non-null. It is *usable* if its rating
is also a finite number.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.parsing import finite_number
from starsift.functions.statistics import binary_label
from starsift.functions.text import (
    clean_text,
    empty_to_null,
    strip_non_ascii,
    word_count,
)
from starsift.schema import CLEANED_COLUMNS, REQUIRED_COLUMNS, TEXT_COLUMNS


def is_complete(required_columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return whether all required columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in required_columns))


def complete(
    reviews: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop reviews with a null in any required column."""
    return reviews.filter(is_complete(required_columns))


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double. Values that are not finite numbers become null."""
    dtypes = dict(df.dtypes)

    def to_double(name: str) -> Column:
        is_integer = dtypes[name] in ("tinyint", "smallint", "int", "bigint")
        return F.col(name).cast("double") if is_integer else finite_number(F.col(name))

    return df.withColumns({name: to_double(name) for name in columns})


def with_ascii_text(
    reviews: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Add ``clean_<column>``, a copy of each text column with non-ASCII characters removed."""
    return reviews.withColumns(
        {f"clean_{name}": strip_non_ascii(F.col(name)) for name in columns}
    )


def with_clean_body(reviews: DataFrame) -> DataFrame:
    """Add ``clean_review_body`` and its ``word_count``.

    Cleaning preserves spaces, so words are counted in the raw body. This lets queries that need
    only the count skip text cleaning.
    """
    body = F.col("review_body")
    return reviews.withColumns(
        {
            "clean_review_body": clean_text(body),
            "word_count": word_count(empty_to_null(body)),
        }
    )


def clean(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean the complete reviews and select the ``keep`` columns, then ``CLEANED_COLUMNS``."""
    cleaned_df = cast_to_double(with_clean_body(complete(reviews)), ["star_rating"])
    return cleaned_df.select(*keep, *CLEANED_COLUMNS)


def get_labelled_reviews(cleaned_df: DataFrame) -> DataFrame:
    """Drop reviews without a rating and add a binary ``label``, 1.0 for a positive rating."""
    rating = F.col("star_rating")
    return cleaned_df.filter(rating.isNotNull()).withColumn(
        "label", binary_label(rating)
    )


def usable(reviews: DataFrame) -> DataFrame:
    """Return the usable reviews, cleaned and labelled, preserving all input columns."""
    extra_columns = [name for name in reviews.columns if name not in CLEANED_COLUMNS]
    return get_labelled_reviews(clean(reviews, keep=extra_columns))


def get_scorable_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a non-null body, cleaned for scoring. A rating is not required."""
    return with_clean_body(complete(reviews, ["review_body"]))
