"""Test the streaming jobs with synthetic deliveries: duplicates, late arrivals and replays."""

import datetime
import os
import time
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift import cli
from starsift.operators.cleaning import usable
from starsift.operators.idf import document_frequencies, with_idf_weights
from starsift.operators.terms import with_term_counts
from starsift.schema import DELIVERY_SCHEMA, REVIEW_HEADER, SCORE_LOG_SCHEMA
from starsift.sources.tables import local_table
from starsift.streaming import appends, idf, monitors
from starsift.streaming import archive as archives
from starsift.streaming.archive import Archive, upsert_deliveries
from starsift.streaming.repeats import is_first_in_arrow_batch
from starsift.streaming.runtime import read_parquet_stream
from tests.comparing import assert_same_rows
from tests.made_up import NOON, make_arrow_table, delivery, make_df, line, review, score

HOURS_PER_YEAR = 365 * 24
TODAY = NOON.date()
LAST_YEAR = NOON.date() - datetime.timedelta(days=365)


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def remove_last_checkpoint_commit(table: str) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = Path(table, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, landing, table):
    """Return a helper that runs one batch, simulates a crash and restarts with a second batch."""
    file_numbers = count()

    def run_batch(start_query, rows, schema):
        pq.write_table(
            make_arrow_table(rows, schema), landing / f"{next(file_numbers)}.parquet"
        )
        start_query(read_parquet_stream(spark, str(landing), schema)).awaitTermination()

    def run_with_restart(start_query, batch1, batch2, schema=DELIVERY_SCHEMA):
        run_batch(start_query, batch1, schema)
        remove_last_checkpoint_commit(table)
        run_batch(start_query, batch2, schema)

    return run_with_restart


def test_ingests_each_file_exactly_once(spark, landing, table):
    (landing / "a b+c%.tsv").write_text(
        "\n".join([REVIEW_HEADER, line("A"), line("A")])
    )
    (landing / "header only.tsv").write_text(REVIEW_HEADER)
    appends.ingest_files(
        spark, str(landing), table, files_per_batch=1
    ).awaitTermination()
    remove_last_checkpoint_commit(table)
    (landing / "d.tsv").write_text(
        "\n".join(["", REVIEW_HEADER, line("D", total_votes="n/a")])
    )
    appends.ingest_files(spark, str(landing), table).awaitTermination()
    expected = [("a b+c%.tsv", review("A"))] * 2 + [
        ("d.tsv", review("D", total_votes=None))
    ]
    assert_same_rows(
        appends.read_ingested(spark, table), [(n, *r.values()) for n, r in expected]
    )


def test_ingests_each_file_exactly_once_regardless_of_name_or_age(
    spark, landing, table
):
    initial_files = {"a[1].tsv": "A", "b.tsv": "B", "_d.tsv": "D", "10:30.tsv": "E"}
    for files in (
        initial_files,
        {"from the backup.tsv": "C", ".f": "F", "_g=1.tsv": "G"},
    ):
        for name, review_id in files.items():
            (landing / name).write_text("\n".join([REVIEW_HEADER, line(review_id)]))
            if "backup" in name:
                os.utime(landing / name, (NOON.timestamp(), NOON.timestamp()))
        appends.ingest_files(spark, str(landing), table).awaitTermination()
    assert_same_rows(appends.read_ingested(spark, table).select("review_id"), "ABCDEFG")


def test_ingest_handles_crlf_and_preserves_file_names_and_control_chars(
    spark, landing, table
):
    (landing / "_a.tsv").write_bytes(
        "\r\n".join([REVIEW_HEADER, line(), "\x0c", ""]).encode()
    )
    appends.ingest_files(spark, str(landing), table).awaitTermination()
    df = appends.read_ingested(spark, table).select(
        "file_name", "marketplace", "review_date"
    )
    assert_same_rows(
        df, [("_a.tsv", "US", review()["review_date"]), ("_a.tsv", "\x0c", None)]
    )


def test_job_with_trigger_interval_keeps_running(spark, landing, table):
    query = appends.ingest_files(
        spark, str(landing), table, interval="100 milliseconds"
    )
    try:
        for name in ("A", "B", "_C"):
            (landing.parent / name).write_text("\n".join([REVIEW_HEADER, line(name)]))
            (landing.parent / name).rename(landing / name)
            query.processAllAvailable()
        deadline = time.monotonic() + 60
        while (
            appends.read_ingested(spark, table).count() < 3
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    ingested_df = appends.read_ingested(spark, table).select("review_id")
    assert_same_rows(ingested_df, [("A",), ("B",), ("_C",)])


def test_deduplicates_within_arrow_batches_before_shuffle(spark):
    df = spark.range(0, 30_000, 1, 3).selectExpr("IF(id % 100 = 0, id, -1) AS key")
    deduplicated_keys = [
        row.key for row in df.filter(is_first_in_arrow_batch(df.key)).collect()
    ]
    assert sorted(deduplicated_keys) == [-1, -1, -1, *range(0, 30_000, 100)]


def test_cleans_each_delivery_exactly_once(spark, feed, table):
    batch1 = [delivery(1, review_body="So-so!"), delivery(2, review_date=None)]
    batch2 = [
        *batch1,
        delivery(3, hours=-HOURS_PER_YEAR, review_body="", star_rating="N"),
    ]
    feed(lambda df: appends.clean_deliveries(df, table), batch1 * 2, batch2)
    assert_same_rows(
        spark.read.parquet(table),
        [
            (1, "R1", "soso", 5.0, "Y", "Kitchen", 0, 1),
            (3, "R1", None, None, "Y", "Kitchen", 0, None),
        ],
    )


def test_scores_each_delivery_exactly_once(spark, feed, table):
    weights = [
        ("intercept", 0.5),
        ("token=bad", -1.0),
        ("words=2", 0.25),
        ("token=intercept", 8.0),
    ]
    weights = local_table(spark, weights, "feature string, weight double")
    batch1 = [delivery(1, review_body="Bad, bad"), delivery(2, review_body=None)]
    batch2 = [*batch1, delivery(3, review_body="", star_rating=None)]
    feed(lambda df: appends.score_deliveries(df, weights, table), batch1, batch2)
    scores_df = appends.read_scores(spark, table).select(
        "delivery_id", "margin", "prediction"
    )
    assert_same_rows(scores_df, [(1, -1.25, 0.0), (3, 0.5, 1.0)])


def test_monthly_volume_counts_versions_and_reviews(spark, feed, table):
    cutoff = datetime.date(2005, 1, 1)
    before_cutoff = datetime.date(2004, 12, 31)
    batch1 = [
        delivery(1, "2"),
        delivery(2, "1"),
        delivery(3, "C", review_date=before_cutoff),
    ]
    batch2 = [*batch1, delivery(4, "1"), delivery(5, "1", review_date=cutoff)]
    feed(lambda df: monitors.monitor_monthly_volume(df, table), batch1, batch2)
    assert_same_rows(
        monitors.read_report(spark, table), [("2005-01", 1, 1), ("2014-05", 3, 2)]
    )


def test_daily_quality_includes_late_arriving_rows(spark, feed, table):
    batch1 = [
        delivery(1, review_body="Café"),
        delivery(2, review_body=None, star_rating=" 2"),
    ]
    batch2 = [*batch1, delivery(3, hours=-HOURS_PER_YEAR, star_rating=None)]
    feed(lambda df: monitors.monitor_daily_quality(df, table), batch1, batch2)
    assert_same_rows(
        monitors.read_report(spark, table),
        [(LAST_YEAR, 1, 1, 0, 0, 1, 0, None), (TODAY, 2, 0, 1, 0, 1, 1, 3.5)],
    )


def test_daily_metrics_count_each_score_once(spark, feed, table):
    batch1 = [score(1, 0.9, 5), score(2, 0.5, 5), score(3, float("nan"), 5)]
    batch2 = [*batch1, score(4, 0.9, 3), score(5, 0.1, 1, hours=-HOURS_PER_YEAR)]
    feed(
        lambda df: monitors.monitor_daily_metrics(df, table),
        batch1,
        batch2,
        SCORE_LOG_SCHEMA,
    )
    assert_same_rows(
        monitors.read_report(spark, table),
        [
            ("m", LAST_YEAR, 0, 0, 0, 1, 1.0, None, None),
            ("m", TODAY, 1, 1, 1, 0, 1 / 3, 0.5, 0.5),
        ],
    )


def test_incremental_idf_weights_match_full_recompute(spark, feed, table, stop_words):
    archived = [review("A", review_body="sturdy kettle")] * 2
    batch1 = [
        delivery(1, "A", review_body="kettles leak"),
        delivery(2, review_body="the"),
    ]
    batch2 = [delivery(3, review_body="leaking lid"), delivery(4, star_rating="N")]
    idf.store_frequencies(make_df(spark, archived), stop_words, table)
    feed(
        lambda df: idf.refresh_frequencies(df, stop_words, table),
        batch1,
        batch1 + batch2,
    )
    corpus_df = with_term_counts(
        usable(make_df(spark, archived + batch1 + batch2)), stop_words
    )
    refreshed_df = idf.read_weights(spark, table)
    assert_same_rows(refreshed_df, with_idf_weights(document_frequencies(corpus_df)))
    assert refreshed_df.first().n_docs == 5


@pytest.mark.parametrize("fold_share", [0, 2])
def test_upsert_keeps_latest_version_of_each_review(spark, feed, table, fold_share):
    archive = Archive.create(
        make_df(spark, [review("kept"), review("kept"), review("edited")]), table
    )
    null_update = delivery(1, "edited", review_body=None)
    tie_winner = delivery(5, "new", hours=1)
    batch1 = [null_update, delivery(2, "new"), delivery(3, "new", hours=1)]
    batch2 = [
        *batch1,
        delivery(9, "edited", hours=-1),
        delivery(4, "new", hours=1),
        tie_winner,
    ]
    feed(lambda df: upsert_deliveries(df, archive, None, fold_share), batch1, batch2)

    expected = [
        null_update,
        review("kept") | {"delivery_id": None, "changed_at": None},
        tie_winner,
    ]
    assert archive.read().orderBy("review_id").toArrow().to_pylist() == expected
    archive.merge(make_df(spark, batch2, DELIVERY_SCHEMA))
    assert (
        Archive(spark, table).read().orderBy("review_id").toArrow().to_pylist()
        == expected
    )


@pytest.fixture
def large_archive(spark, table):
    return Archive.create(make_df(spark, [review(f"R{n}") for n in range(400)]), table)


def list_paths_recursively(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))


def test_replayed_batch_writes_no_new_files(spark, large_archive, table):
    batch_df = make_df(spark, [delivery(1, "R1"), delivery(2, "new")], DELIVERY_SCHEMA)
    large_archive.merge(batch_df)
    for _ in ("pending", "folded in"):
        paths_before = list_paths_recursively(table)
        large_archive.merge(batch_df)
        assert list_paths_recursively(table) == paths_before
        large_archive.compact()


def test_compaction_rewrites_only_buckets_above_change_threshold(spark, large_archive):
    _, original = large_archive.layout()
    large_archive.merge(make_df(spark, [delivery(1, "R1", vine="Y")], DELIVERY_SCHEMA))
    _, merged = large_archive.layout()
    (change_part,) = set(merged) - set(original)
    large_archive.compact(archives.FOLD_SHARE)
    assert large_archive.layout()[1] == merged

    large_archive.compact()
    _, compacted = large_archive.layout()
    assert {part.bucket for part in set(compacted) ^ set(original)} == {
        change_part.bucket
    }
    assert dict(large_archive.read().groupBy("vine").count().collect()) == {
        "N": 399,
        "Y": 1,
    }


def test_compaction_merges_small_change_parts_without_reading_base_files(
    spark, large_archive, table, monkeypatch
):
    monkeypatch.setattr(archives, "MAX_CHANGE_PARTS", 2)
    for path in Path(table).rglob("*.parquet"):
        path.write_text("made unreadable for the test")
    for delivery_id in (1, 2):
        large_archive.merge(
            make_df(spark, [delivery(delivery_id, "R1")], DELIVERY_SCHEMA)
        )
    large_archive.compact(archives.FOLD_SHARE)
    assert [
        part.n_rows for part in large_archive.layout()[1] if part.kind == "changes"
    ] == [1]


def test_starting_job_leaves_session_config_unchanged(spark, landing, table):
    conf_before = spark.conf.getAll
    appends.ingest_files(spark, str(landing), table).awaitTermination()
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    ("job", "option", "shown"),
    [
        ("upsert", "reviews", "changed_at"),
        ("idf", "reviews", "doc_freq"),
        ("score", "weights", "probability"),
        ("daily-quality", None, "n_non_ascii"),
    ],
)
def test_jobs_run_from_cli(spark, landing, table, capsys, job, option, shown):
    pq.write_table(
        make_arrow_table([delivery(1)], DELIVERY_SCHEMA), landing / "0.parquet"
    )
    pq.write_table(make_arrow_table([review()]), landing.parent / "reviews")
    pq.write_table(
        pa.table({"feature": ["intercept"], "weight": [1.0]}),
        landing.parent / "weights",
    )
    extra_args = [f"--{option}={landing.parent / option}"] if option else []
    cli.main(["stream", job, f"--landing={landing}", f"--table={table}", *extra_args])
    assert shown in capsys.readouterr().out
