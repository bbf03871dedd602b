"""First job: load the review files in the manifest, profile them and write the cleaned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import profiling, trends
from starsift.operators.cleaning import clean, complete, with_clean_body, cast_to_double
from starsift.operators.predictors import compute_correlation_matrix
from starsift.plans.staging import Workspace
from starsift.schema import WORKING_COLUMNS
from starsift.sources.folders import require_path_absent
from starsift.sources.manifest import read_listed_reviews, read_manifest
from starsift.sources.tables import local_table, write_tables


def _build_profile_reports(reviews: DataFrame) -> dict[str, DataFrame]:
    """Build the standard profiling reports, keyed by name, from reviews with a ``word_count``.

    A loaded body is never empty, so it is null exactly when its word count is null. Reports that
    only null-check the body read the smaller ``word_count`` column instead.
    """
    without_text = reviews.withColumn("review_body", F.col("word_count"))
    return {
        "overview": profiling.overview(without_text),
        "numeric_summary": profiling.summarize_numeric_columns(reviews),
        "text_summary": profiling.summarize_text(reviews),
        "missing_counts": profiling.compare_missing_counts(reviews),
        "monthly_volume": trends.count_by_month(without_text),
        "rating_distribution": trends.count_by_rating(without_text),
        "correlation_matrix": compute_correlation_matrix(
            cast_to_double(complete(without_text), ["star_rating"])
        ),
    }


def profile_and_clean(
    spark: SparkSession, manifest_path: str, base: str, output: str
) -> DataFrame:
    """Write ``cleaned`` and ``reports/*`` to a new directory and return the cleaned table.

    The text files are parsed once and staged. Each report reads only the columns it needs.
    """
    require_path_absent(spark, output)
    manifest = read_manifest(spark, manifest_path, base)
    with Workspace(spark) as workspace:
        with Workspace(spark) as raw_workspace:
            parsed = read_listed_reviews(spark, manifest, store=raw_workspace.stage)
            projected = with_clean_body(parsed).select(
                "review_id", *WORKING_COLUMNS, "word_count"
            )
            reviews = workspace.stage(projected)
        reports = {
            "schema": profiling.describe_schema(parsed),
            "missing_files": local_table(
                spark, zip(manifest.missing), "file_name string"
            ),
            **_build_profile_reports(reviews),
        }
        tables = {f"reports/{name}": report for name, report in reports.items()}
        return write_tables({"cleaned": clean(reviews), **tables}, output)["cleaned"]
