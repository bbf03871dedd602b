"""Column profiles: counts, summary statistics, missing values and non-ASCII text.

Each profile aggregates all its columns in a single pass, then unpivots the results into rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.parsing import finite_number, is_missing
from starsift.functions.text import has_non_ascii, strip_non_ascii
from starsift.operators.cleaning import is_complete, with_ascii_text, cast_to_double
from starsift.operators.quantiles import QUARTILES, summarize_with_exact_quantiles
from starsift.schema import NUMERIC_COLUMNS, TEXT_COLUMNS, WORKING_COLUMNS
from starsift.sources.tables import local_table

_QUARTILE_NAMES = [f"p{percentile}" for percentile in QUARTILES]

# Approximate quartiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], dict[str, Column]],
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``column_name``, with the aggregates from ``build_aggs``."""
    profiles = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(aggregate.alias(name) for name, aggregate in build_aggs(column).items()),
        )
        for column in columns
    ]
    wide_df = df.groupBy(*group_columns).agg(F.array(*profiles).alias("_profiles"))
    return wide_df.select(*group_columns, F.inline("_profiles"))


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the ``position``, ``column_name`` and ``data_type`` of each column."""
    columns = [
        (position, *column) for position, column in enumerate(df.dtypes, start=1)
    ]
    schema = "position int, column_name string, data_type string"
    return local_table(df.sparkSession, columns, schema)


def overview(reviews: DataFrame) -> DataFrame:
    """Return one row with review counts and the date range of the complete reviews."""
    complete_review_date = F.when(is_complete(), F.col("review_date"))
    is_usable = is_complete() & finite_number(F.col("star_rating")).isNotNull()
    return reviews.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("review_id").alias("n_distinct_reviews"),
        F.count_if(is_complete()).alias("n_complete"),
        F.count_if(is_usable).alias("n_usable"),
        F.min(complete_review_date).alias("earliest"),
        F.max(complete_review_date).alias("latest"),
    )


def summarize_numeric_columns(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, *, exact: bool = False
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of each column's finite values.

    Quartiles are never interpolated. They are approximate unless ``exact`` is set.
    """

    def build_aggs(column: str) -> dict[str, Column]:
        quartiles = F.percentile_approx(
            column, [p / 100 for p in QUARTILES], QUANTILE_ACCURACY
        )
        return {
            "n_values": F.count(column),
            "mean": F.avg(column),
            "stddev": F.stddev_samp(column),
            "min_value": F.min(column),
            **(
                {}
                if exact
                else {name: quartiles[i] for i, name in enumerate(_QUARTILE_NAMES)}
            ),
            "max_value": F.max(column),
        }

    summary = _aggregate_per_column(cast_to_double(df, columns), columns, build_aggs)
    return _with_exact_quartiles(summary, df, columns) if exact else summary


def summarize_text(
    reviews: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Compute count, min and max per text column, before and after removing non-ASCII characters.

    The quartiles cover values that parse as numbers, which often indicate misaligned fields.
    """
    all_columns = [*columns, *(f"clean_{name}" for name in columns)]
    texts = with_ascii_text(reviews, columns)

    def build_aggs(column: str) -> dict[str, Column]:
        return {
            "n_values": F.count(column),
            "min_value": F.min(column),
            "max_value": F.max(column),
        }

    return _with_exact_quartiles(
        _aggregate_per_column(texts, all_columns, build_aggs), texts, all_columns
    )


def _with_exact_quartiles(
    summary: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Insert exact quartiles of each column's numeric values before the summary's ``max_value``."""
    numeric_df = cast_to_double(df, columns).unpivot(
        [], list(columns), "column_name", "number"
    )
    exact_summary = summarize_with_exact_quantiles(
        numeric_df.filter(F.col("number").isNotNull()), ["column_name"], "number"
    )
    quartiles_df = F.broadcast(exact_summary.select("column_name", *_QUARTILE_NAMES))
    leading_columns = [name for name in summary.columns if name != "max_value"]
    return summary.join(quartiles_df, "column_name", "left").select(
        *leading_columns, *_QUARTILE_NAMES, "max_value"
    )


def _missing_flags(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [
        is_missing(F.col(name), df.schema[name].dataType).alias(name)
        for name in columns
    ]


def count_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count nulls and NaNs per column as ``n_missing``."""
    columns = columns or df.columns
    flags = df.select(*_missing_flags(df, columns))
    return _aggregate_per_column(
        flags, columns, lambda column: {"n_missing": F.count_if(column)}
    )


def count_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count nulls per column as ``n_null``. NaNs are not counted."""
    return _aggregate_per_column(
        df,
        columns or df.columns,
        lambda column: {"n_null": F.count_if(F.isnull(column))},
    )


def compare_missing_counts(reviews: DataFrame) -> DataFrame:
    """Count missing values per working column, before and after dropping incomplete reviews."""
    columns = [
        f"clean_{name}" if name in TEXT_COLUMNS else name for name in WORKING_COLUMNS
    ]
    df = with_ascii_text(reviews)
    flags = df.select(is_complete().alias("_complete"), *_missing_flags(df, columns))

    def build_aggs(column: str) -> dict[str, Column]:
        return {
            "missing_before": F.count_if(column),
            "missing_after": F.count_if(F.col(column) & F.col("_complete")),
        }

    return _aggregate_per_column(flags, columns, build_aggs)


def audit_non_ascii(
    reviews: DataFrame,
    group_columns: Sequence[str] = ("marketplace",),
    columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Count the values and characters affected by non-ASCII removal, per group and text column."""

    def count_chars(text: Column) -> Column:
        n_removed = F.when(
            has_non_ascii(text), F.length(text) - F.octet_length(strip_non_ascii(text))
        )
        return F.struct(F.length(text).alias("all"), n_removed.alias("lost"))

    def build_aggs(column: str) -> dict[str, Column]:
        n_chars = F.col(column)["all"]
        n_removed = F.col(column)["lost"]
        return {
            "n_values": F.count(n_chars),
            "n_changed": F.count(n_removed),
            "n_emptied": F.count_if(n_removed == n_chars),
            "n_chars": F.zeroifnull(F.sum(n_chars)),
            "n_chars_removed": F.zeroifnull(F.sum(n_removed)),
        }

    char_counts = reviews.select(
        *group_columns, *(count_chars(F.col(name)).alias(name) for name in columns)
    )
    return _aggregate_per_column(char_counts, columns, build_aggs, group_columns)
