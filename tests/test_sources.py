"""Test data sources. All test files are synthetic, and many are intentionally malformed."""

import datetime
import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from starsift.sources.folders import SequentialLog, StepOutputStore
from starsift.sources.tables import read_table, write_table
from tests.made_up import line, review

LINES_SCHEMA = "line_id long, file_name string, line_text string"


def ids(reviews_df):
    return sorted(row.review_id for row in reviews_df.collect())


def test_write_table_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "table {1}")
    stored_df = write_table(
        spark.range(4).withColumn("odd", F.col("id") % 2), path, ["odd"]
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), path)
    assert sorted(stored_df.collect()) == [(0, 0), (1, 1), (2, 0), (3, 1)]


def test_failed_step_is_not_marked_finished(spark, tmp_path):
    store = StepOutputStore(spark, str(tmp_path))
    with pytest.raises(OSError), store.attempt("load") as failed_path:
        write_table(spark.range(1), failed_path)
        raise OSError("stopped")
    assert store.finished() == {}
    with store.attempt("load") as retry_path:
        write_table(spark.range(2), retry_path)
    assert store.finished() == {"load": retry_path}


def test_sequential_log_returns_latest_record(spark, tmp_path):
    log = SequentialLog(spark, str(tmp_path / "records"))
    with pytest.raises(FileNotFoundError):
        log.latest()
    for number in range(1, 10):
        log.append(f"récord {number}")
        assert (len(log), log.latest()) == (number, f"récord {number}")
