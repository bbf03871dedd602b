"""Shared helpers for reading and preparing the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.featurize import PASSTHROUGH_COLUMNS, build_feature_table
from starsift.operators.cleaning import usable
from starsift.operators.encoding import Encodings, stage_documents
from starsift.operators.evaluation import judged
from starsift.plans.parallelism import spread
from starsift.plans.staging import Workspace, scratch_path
from starsift.schema import PREDICTOR_COLUMNS
from starsift.sources.tables import read_table, write_table


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the review archive."""
    return read_table(spark, folder, "reviews")


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stop words table."""
    return read_table(spark, folder, "stop_words")


def load_corpus(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return usable reviews, partitioned across all cores for text processing, and stop words."""
    return usable(spread(reviews(spark, folder))), stop_words(spark, folder)


def write_feature_table(spark: SparkSession, folder: str) -> str:
    """Write the feature table for all usable reviews and return its path."""
    path = scratch_path(spark, "features")
    with Workspace(spark) as workspace:
        documents = stage_documents(
            *load_corpus(spark, folder), *PASSTHROUGH_COLUMNS, store=workspace.stage
        )
        write_table(build_feature_table(documents, Encodings.fit(documents)), path)
    return path


def read_unique_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the review feed's ID and predictor columns and deduplicate the deliveries."""
    feed = read_table(spark, folder, "review_feed")
    return feed.select("delivery_id", "review_id", *PREDICTOR_COLUMNS).distinct()


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the score log rows that are valid for evaluation."""
    return judged(read_table(spark, folder, "score_log"))
