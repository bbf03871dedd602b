"""Registry of streaming jobs by name. Each job reads from a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.schema import DELIVERY_SCHEMA, SCORE_LOG_SCHEMA
from starsift.sources.tables import read_parquet
from starsift.streaming import appends, idf, monitors
from starsift.streaming.archive import Archive, upsert_deliveries
from starsift.streaming.runtime import read_parquet_stream


@dataclass(frozen=True)
class Setup:
    """Source and sink settings. Set ``reviews`` to initialize a new table; omit it to resume."""

    spark: SparkSession
    landing: str
    table: str
    interval: str | None
    stop_words: DataFrame
    reviews: DataFrame | None = None
    weights: DataFrame | None = None

    def arrivals(self, schema: StructType = DELIVERY_SCHEMA) -> DataFrame:
        """Read the landing directory as a Parquet stream."""
        return read_parquet_stream(self.spark, self.landing, schema)


class StreamingJob(NamedTuple):
    """Functions to start a streaming job and read its output table."""

    start: Callable[[Setup], StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]


def _ingest(setup: Setup) -> StreamingQuery:
    return appends.ingest_files(setup.spark, setup.landing, setup.table, setup.interval)


def _clean(setup: Setup) -> StreamingQuery:
    return appends.clean_deliveries(setup.arrivals(), setup.table, setup.interval)


def _score(setup: Setup) -> StreamingQuery:
    if setup.weights is None:
        raise ValueError("scoring needs a table of weights")
    return appends.score_deliveries(
        setup.arrivals(), setup.weights, setup.table, setup.interval
    )


def _upsert(setup: Setup) -> StreamingQuery:
    if setup.reviews is not None:
        Archive.create(setup.reviews, setup.table)
    return upsert_deliveries(
        setup.arrivals(), Archive(setup.spark, setup.table), setup.interval
    )


def _refresh_idf(setup: Setup) -> StreamingQuery:
    if setup.reviews is not None:
        idf.store_frequencies(setup.reviews, setup.stop_words, setup.table)
    return idf.refresh_frequencies(
        setup.arrivals(), setup.stop_words, setup.table, setup.interval
    )


def _build_monitor_job(
    start: Callable[..., StreamingQuery], schema: StructType
) -> StreamingJob:
    return StreamingJob(
        lambda setup: start(setup.arrivals(schema), setup.table, setup.interval),
        monitors.read_report,
    )


STREAMING_JOBS = {
    "ingest": StreamingJob(_ingest, appends.read_ingested),
    "clean": StreamingJob(_clean, read_parquet),
    "score": StreamingJob(_score, appends.read_scores),
    "upsert": StreamingJob(_upsert, lambda spark, table: Archive(spark, table).read()),
    "idf": StreamingJob(_refresh_idf, idf.read_weights),
    "monthly-volume": _build_monitor_job(
        monitors.monitor_monthly_volume, DELIVERY_SCHEMA
    ),
    "daily-quality": _build_monitor_job(
        monitors.monitor_daily_quality, DELIVERY_SCHEMA
    ),
    "daily-metrics": _build_monitor_job(
        monitors.monitor_daily_metrics, SCORE_LOG_SCHEMA
    ),
}
