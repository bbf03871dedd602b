"""Append-only streaming jobs that ingest, clean or score incoming reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.models.supplied import PretrainedClassifier
from starsift.operators.cleaning import clean
from starsift.plans.staging import Workspace
from starsift.schema import PREDICTOR_COLUMNS, REVIEW_SCHEMA
from starsift.sources.delimited import parse_reviews
from starsift.sources.folders import join_path
from starsift.sources.lines import data_lines, number_lines
from starsift.sources.tables import local_table
from starsift.streaming.landing import LandingZone
from starsift.streaming.repeats import deduplicate_by_key
from starsift.streaming.runtime import VersionedTable, append_to_table, for_each_batch


def ingest_files(
    spark: SparkSession,
    landing_path: str,
    table: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest each review file in the landing zone once, adding its ``file_name`` to every row.

    Files must arrive atomically, because even names starting with ``_`` or ``.`` are ingested.
    Subfolders are also read, unless their names have one of those prefixes. Both LF and CRLF line
    endings are supported. Use ``read_ingested`` to read the output.
    """
    source = LandingZone(spark, landing_path, join_path(table, "copies"))
    sink = VersionedTable(spark, table)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(spark) as workspace:
            lines_df = data_lines(number_lines(batch_df, workspace.stage))
            sink.write(batch_id, parse_reviews(lines_df, keep=["file_name"]))

    query = for_each_batch(source.scan(files_per_batch), ingest_batch, table, interval)
    if interval:
        source.watch(query)
    return query


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Read all rows written by ``ingest_files``, or an empty DataFrame if there are none yet."""
    versioned_table = VersionedTable(spark, table)
    if batch_ids := versioned_table.numbers():
        return versioned_table.read(*batch_ids)
    return local_table(spark, [], f"file_name string, {REVIEW_SCHEMA.toDDL()}")


def clean_deliveries(
    deliveries_df: DataFrame, table: str, interval: str | None = None
) -> StreamingQuery:
    """Clean complete deliveries, deduplicate them by ``delivery_id`` and append them to a table."""
    cleaned_df = deduplicate_by_key(
        clean(deliveries_df, keep=["delivery_id"]), "delivery_id"
    )
    return append_to_table(cleaned_df, table, interval)


def score_deliveries(
    deliveries_df: DataFrame,
    weights: DataFrame,
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each unique delivery with a body using a pretrained classifier; see ``read_scores``."""
    classifier = PretrainedClassifier(weights)
    sink = VersionedTable(deliveries_df.sparkSession, table)
    id_columns = ("delivery_id", "review_id")
    deduplicated_df = deduplicate_by_key(
        deliveries_df.select(*id_columns, *PREDICTOR_COLUMNS), "delivery_id"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.write(batch_id, classifier.score(batch_df, *id_columns))

    return for_each_batch(deduplicated_df, score_batch, table, interval)


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """Read all scores written by ``score_deliveries``."""
    return VersionedTable(spark, table).all()
