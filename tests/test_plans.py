"""Test large-table query plans on small tables by lowering the thresholds that select them."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starsift.models import examples, supplied
from starsift.operators import terms
from starsift.plans import joins, running
from starsift.plans.ordering import with_position, write_sorted
from starsift.plans.parallelism import run_concurrently, spread
from starsift.plans.staging import (
    Workspace,
    checkpoint,
    scratch_path,
    shared_folder,
    stage,
)
from starsift.queries import classifiers, features, files, metrics, profiles, text
from starsift.sources.tables import local_table
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def as_if_large(monkeypatch, configure):
    monkeypatch.setattr(running, "MIN_ROWS_PER_RANGE", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(terms, "MAX_INLINE_STOP_WORDS", 3)
    monkeypatch.setattr(supplied, "MAX_BROADCAST_WEIGHTS", 3)
    monkeypatch.setattr(examples, "MAX_INLINE_FEATURE_INDEX", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def largest_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (metrics.roc_curve, metrics.ROC_CURVE_SQL),
        (metrics.metrics_by_category, metrics.METRICS_BY_CATEGORY_SQL),
        (metrics.worst_errors, metrics.WORST_ERRORS_SQL),
        (profiles.length_and_votes_by_rating, profiles.LENGTH_AND_VOTES_BY_RATING_SQL),
        (features.one_hot_categories, features.ONE_HOT_CATEGORIES_SQL),
        (files.infer_review_schema, files.INFER_REVIEW_SCHEMA_SQL),
        (text.tokenize_reviews, text.TOKENIZE_REVIEWS_SQL),
        (classifiers.score_reviews, classifiers.SCORE_REVIEWS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_large_table_plans_match_sql(
    spark, awkward_tables, as_if_large, query, statement
):
    assert_matches_sql(query(spark, awkward_tables), statement, awkward_tables)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_avoid_skew_on_narrow_value_range(
    spark, as_if_large, descending
):
    rng = random.Random(1)
    rows = sorted(
        ((0.5 + n * 1e-15, rng.randrange(5)) for n in range(2000)), reverse=descending
    )
    cumulative_sums = list(accumulate(amount for _, amount in rows))
    df = local_table(spark, rows, "score double, n long").repartition(3)
    totals_df = running.running_totals(df, [], "score", ["n"], descending=descending)
    assert totals_df.orderBy("score", ascending=not descending).collect() == [
        (*row, total, cumulative_sums[-1]) for row, total in zip(rows, cumulative_sums)
    ]
    assert largest_partition_fraction(totals_df) < 0.3


def test_running_totals_avoid_skew_on_tied_sort_keys(spark, as_if_large):
    rows = [(5, "common", 1), *((1, f"rare {n:04d}", 1) for n in range(2000))]
    df = local_table(spark, rows, "uses long, name string, n long").repartition(3)
    totals_df = running.running_totals(
        df, [], "uses", ["n"], descending=True, then_by=["name"]
    )
    assert_same_rows(
        totals_df, [(*row, rank, 2001) for rank, row in enumerate(rows, start=1)]
    )
    assert largest_partition_fraction(totals_df) < 0.3


@pytest.mark.parametrize("hot_key", ["7", None])
def test_lookup_join_avoids_skew_on_hot_key(spark, as_if_large, hot_key):
    keys = [hot_key] * 6000 + [str(n) for n in range(2000)]
    df = local_table(spark, zip(keys), "key string").repartition(32)
    lookup_df = local_table(
        spark, [(str(n), n) for n in range(1000)], "key string, value int"
    )
    joined_df = joins.join_lookup_table(df, lookup_df, "key")
    assert_same_rows(
        joined_df, [(k, int(k) if k and int(k) < 1000 else None) for k in keys]
    )
    assert largest_partition_fraction(joined_df) < 0.35


def test_large_feature_indices_are_remapped_by_join(spark, as_if_large):
    vectors = [
        ([1, 5, 2**40], [1.0, 2.0, 3.0]),
        ([], []),
        ([1], [4.0]),
        ([1, 5, 2**40], [5.0] * 3),
    ]
    schema = "label double, features struct<size long, indices array<long>, values array<double>>"
    df = local_table(
        spark, [(n, (2**41, *vector)) for n, vector in enumerate(vectors)], schema
    )
    remapped = (
        examples.stage_for_mllib(df, np.array([5, 9, 2**40])).orderBy("label").collect()
    )
    assert [list(row.features) for row in remapped] == [
        [2, 0, 3],
        [0, 0, 0],
        [0, 0, 0],
        [5, 0, 5],
    ]


def test_write_sorted_orders_rows_across_part_files(spark, tmp_path):
    values = [None] * 5 + [50] * 3000 + list(range(100))
    df = local_table(spark, zip(values), "value int").repartition(8)
    sorted_df = write_sorted(df, ["value"], str(tmp_path / "sorted"))
    parts = [
        pq.read_table(p)["value"].to_pylist()
        for p in sorted(tmp_path.glob("*/*.parquet"))
    ]
    expected = [None] * 5 + sorted(values[5:])
    assert sum(parts, []) == expected
    assert max(map(len, parts)) < len(values) / 3
    assert sorted(with_position(sorted_df).collect()) == list(
        enumerate(expected, start=1)
    )


def test_spread_repartitions_only_scans_with_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 10, 1, 1)).rdd.getNumPartitions() == cores
    partitioned_df = spark.range(0, 10, 1, cores)
    assert spread(partitioned_df) is partitioned_df


def test_concurrent_actions_inherit_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        group_ids = run_concurrently(
            spark, [lambda: sc.getLocalProperty("spark.jobGroup.id")] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert group_ids == ["nightly", "nightly"]


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert scratch_path(spark, "a") != scratch_path(spark, "a")
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in stage(spark.range(3)).inputFiles())
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_workspace_deletes_staged_tables_on_error(spark):
    with pytest.raises(KeyError), Workspace(spark) as workspace:
        (file,) = workspace.stage(spark.range(0, 3, 1, 1)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
        raise KeyError
    assert not Path(file.removeprefix("file:")).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/on/one/machine"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf=conf))
