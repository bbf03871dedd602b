"""Small streaming aggregations over deliveries and scores; read the reports with ``read_report``.

Redelivered rows are deduplicated, and late rows count toward their event date with no lateness
limit. Only the required columns are selected before the deduplication shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import utc_day, year_month
from starsift.functions.parsing import finite_number
from starsift.functions.text import has_non_ascii
from starsift.operators.cleaning import complete, is_complete
from starsift.operators.evaluation import (
    confusion_counts,
    judged,
    with_classification_metrics,
)
from starsift.operators.trends import FIRST_CHARTED_YEAR, filter_since_year
from starsift.streaming.repeats import deduplicate_by_key
from starsift.streaming.runtime import VersionedTable, for_each_batch


def _start_report_query(
    report: DataFrame, table: str, interval: str | None
) -> StreamingQuery:
    versioned_table = VersionedTable(report.sparkSession, table)

    def write_snapshot(snapshot_df: DataFrame, batch_id: int) -> None:
        versioned_table.write(batch_id, snapshot_df)

    return for_each_batch(report, write_snapshot, table, interval, mode="complete")


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """Read a monitor's report as of its last completed batch."""
    return VersionedTable(spark, table).latest()


def monitor_monthly_volume(
    deliveries: DataFrame,
    table: str,
    interval: str | None = None,
    since: int = FIRST_CHARTED_YEAR,
) -> StreamingQuery:
    """Count complete deliveries and their distinct reviews by review month."""
    # Streaming does not support distinct counts, so explode both IDs and deduplicate them together.
    ids_by_kind = F.create_map(
        F.lit("delivery"),
        F.col("delivery_id").cast("string"),
        F.lit("review"),
        F.col("review_id"),
    )
    exploded_df = filter_since_year(complete(deliveries), since).select(
        year_month(F.col("review_date")).alias("review_year_month"),
        F.explode(ids_by_kind).alias("kind", "id"),
    )
    report = (
        deduplicate_by_key(
            exploded_df.withColumn("id", F.concat_ws(" ", *exploded_df.columns)), "id"
        )
        .groupBy("review_year_month")
        .agg(
            F.count_if(F.col("kind") == "delivery").alias("n_deliveries"),
            F.count_if(F.col("kind") == "review").alias("n_reviews"),
        )
    )
    return _start_report_query(report, table, interval)


def monitor_daily_quality(
    deliveries: DataFrame, table: str, interval: str | None = None
) -> StreamingQuery:
    """Report deliveries, missing values, non-ASCII bodies and mean rating by UTC change date."""
    flags = {
        "n_null_rating": F.isnull("star_rating"),
        "n_null_body": F.isnull("review_body"),
        "n_null_date": F.isnull("review_date"),
        "n_incomplete": ~is_complete(),
        "n_non_ascii": has_non_ascii(F.col("review_body")),
    }
    flagged_df = deliveries.select(
        "delivery_id",
        utc_day(F.col("changed_at")).alias("change_day"),
        finite_number(F.col("star_rating")).alias("rating"),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    report = (
        deduplicate_by_key(flagged_df, "delivery_id")
        .groupBy("change_day")
        .agg(
            F.count("*").alias("n_deliveries"),
            *(F.count_if(name).alias(name) for name in flags),
            F.avg("rating").alias("mean_rating"),
        )
    )
    return _start_report_query(report, table, interval)


def monitor_daily_metrics(
    score_log: DataFrame, table: str, interval: str | None = None
) -> StreamingQuery:
    """Report confusion counts, accuracy, precision and recall by model and UTC scoring date."""
    score_day = utc_day(F.col("scored_at")).alias("score_day")
    scores = judged(score_log).select(
        "score_id", "model_name", score_day, "label", "probability"
    )
    counts = confusion_counts(
        deduplicate_by_key(scores, "score_id"), ["model_name", "score_day"]
    )
    return _start_report_query(
        with_classification_metrics(counts).drop("f1"), table, interval
    )
