"""End-to-end tests that run the batch jobs through the CLI on synthetic review files."""

import datetime
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import VectorUDT
from pytest import approx

from starsift import cli
from starsift.jobs import stages
from starsift.jobs.featurize import VECTOR_COLUMNS
from starsift.queries import files
from starsift.schema import REVIEW_HEADER
from starsift.sources.folders import StepOutputStore
from tests import made_up, plain
from tests.comparing import assert_same_rows

N_REVIEWS = 120


def run(command: str, **options: object) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def read_parquet_rows(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def get_modification_times(folder: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> dict[str, Path]:
    rng = random.Random(5)
    words_by_rating = {
        "5": "loved superb great kettle lid",
        "1": "broke awful waste kettle lid",
    }
    lines = [
        made_up.line(
            f"R{n}",
            star_rating=stars,
            review_body=" ".join(rng.sample(words_by_rating[stars].split(), 3)),
            helpful_votes=n % 4,
        )
        for n, stars in enumerate(rng.choices("551", k=N_REVIEWS))
    ]
    bad_lines = [
        made_up.line(review_body=None),
        made_up.line(star_rating="N"),
        made_up.line(None),
    ]
    folder = tmp_path_factory.mktemp("export")
    (folder / "a.tsv").write_text("\n".join([REVIEW_HEADER, *lines[:50], *bad_lines]))
    (folder / "_windows.tsv").write_bytes(
        "\r\n".join([REVIEW_HEADER, *lines[50:], ""]).encode()
    )
    (folder / "empty.tsv").touch()
    (folder / "list.csv").write_text("FileName\na.tsv\n_windows.tsv\ngone.tsv\n")
    return {"manifest": folder / "list.csv", "base": folder}


@pytest.fixture(scope="module")
def finished(spark, export, tmp_path_factory) -> dict[str, Path]:
    """Return the stage output paths of a run resumed after an intentional stop and a failure."""
    output = tmp_path_factory.mktemp("output")
    store = StepOutputStore(spark, str(output))
    run("run", **export, output=output, stop_after="clean")
    clean_mtimes = get_modification_times(Path(store.finished()["clean"]))

    def fail_after_partial_write(spark, _source, folder, *_):
        spark.range(1).write.parquet(f"{folder}/features")
        raise OSError("lost the cluster")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stages, "featurize", fail_after_partial_write)
        run("run", **export, output=output, fraction=1)
    assert list(store.finished()) == ["clean"]

    run("run", **export, output=output, fraction=1)
    assert get_modification_times(Path(store.finished()["clean"])) == clean_mtimes
    return {stage: Path(folder) for stage, folder in store.finished().items()}


def test_completed_run_reports_counts_without_rewriting_output(
    spark, export, finished, stop_words
):
    output = finished["clean"].parent
    mtimes_before = get_modification_times(output)
    paths = map(str, [*export.values(), output])
    summary = stages.run_stages(spark, *paths, stop_words, fraction=1)
    review_ids = ["", *(f"R{n}" for n in range(N_REVIEWS))]
    n_test = sum(plain.draw("split42", review_id) >= 0.7 for review_id in review_ids)
    assert [row[:4] for row in summary.collect()] == [
        ("clean", N_REVIEWS + 3, N_REVIEWS + 2, None),
        ("featurize", N_REVIEWS + 2, N_REVIEWS + 1, None),
        ("train", N_REVIEWS + 1, n_test, approx(1)),
    ]
    assert get_modification_times(output) == mtimes_before


def test_restart_rejects_changed_arguments(export, finished, tmp_path):
    output = finished["clean"].parent
    with pytest.raises(ValueError, match="featurize stage with another fraction"):
        run("run", **export, output=output, fraction=0.5)
    (tmp_path / "other.csv").write_text("FileName\na.tsv\na.tsv\n")
    with pytest.raises(ValueError, match="clean stage with another manifest"):
        run(
            "run",
            manifest=tmp_path / "other.csv",
            base=export["base"],
            output=output,
            fraction=1,
        )


def test_check_writes_audit_validation_and_schema_tables(spark, export, tmp_path):
    run("check", **export, output=tmp_path / "out")
    types = "string,int,string,string,int,string,string,{},int,int,string,string,string,string,date"
    assert_same_rows(
        pq.read_table(tmp_path / "out/files"),
        [
            (
                "_windows.tsv",
                1,
                "ok",
                True,
                "crlf",
                70,
                70,
                0,
                None,
                types.format("int"),
            ),
            ("a.tsv", 1, "ok", True, "lf", 53, 50, 3, 52, types.format("string")),
            (
                "empty.tsv",
                0,
                "unlisted",
                None,
                None,
                0,
                0,
                0,
                None,
                ",".join(["string"] * 15),
            ),
            ("gone.tsv", 1, "missing", None, None, 0, 0, 0, None, None),
        ],
    )
    assert_same_rows(
        pq.read_table(
            tmp_path / "out/quarantine", columns=["file_name", "line_number", "reason"]
        ),
        [
            ("a.tsv", 52, "missing_value"),
            ("a.tsv", 53, "bad_rating"),
            ("a.tsv", 54, "missing_value"),
        ],
    )
    assert pq.read_table(tmp_path / "out/accepted").shape == (N_REVIEWS, 15)
    schema = pq.read_table(tmp_path / "out/schema").sort_by("position")
    assert ",".join(schema["data_type"].to_pylist()) == types.format("string")


@pytest.mark.parametrize(
    ("command", "tables"),
    [("audit", []), ("infer", ["schema"]), ("validate", ["accepted", "quarantine"])],
)
def test_each_check_runs_independently(spark, export, tmp_path, command, tables):
    run(command, **export, output=tmp_path / "out")
    assert {path.name for path in (tmp_path / "out").iterdir()} == {"files", *tables}


def test_file_based_checks_match_table_based_checks(spark, small_tables, tmp_path):
    (tmp_path / "base").mkdir()
    for row in sorted(
        plain.read(small_tables, "review_lines"), key=lambda row: row["line_id"]
    ):
        with open(tmp_path / "base" / row["file_name"], "ab") as file:
            file.write(f"{row['line_text']}\n".encode())
    file_names = [
        row["file_name"] or "" for row in plain.read(small_tables, "file_manifest")
    ]
    (tmp_path / "list.csv").write_text("\n".join(["FileName", *file_names]))
    run(
        "check",
        manifest=tmp_path / "list.csv",
        base=tmp_path / "base",
        output=tmp_path / "out",
    )
    expected_tables = {
        "files": files.audit_manifest(spark, small_tables),
        "schema": files.infer_review_schema(spark, small_tables),
        "quarantine": files.validate_review_files(spark, small_tables).drop("line_id"),
    }
    for name, expected in expected_tables.items():
        assert_same_rows(
            pq.read_table(tmp_path / "out" / name, columns=expected.columns), expected
        )


def test_archive_is_written_sorted_or_partitioned_by_year(spark, tmp_path):
    days = {"new": datetime.date(2015, 1, 1), "old": datetime.date(2001, 1, 1)}
    reviews = made_up.make_arrow_table(
        made_up.review(review_id, review_date=day) for review_id, day in days.items()
    )
    pq.write_table(reviews, tmp_path / "reviews")
    run("sort", reviews=tmp_path / "reviews", output=tmp_path / "sorted")
    assert read_parquet_rows(tmp_path / "sorted") == reviews.to_pylist()[::-1]
    paths = [f"--reviews={tmp_path / 'reviews'}", f"--output={tmp_path / 'years'}"]
    cli.main(["clean-table", *paths, "--by-year"])
    assert [
        row["review_id"]
        for row in read_parquet_rows(tmp_path / "years/review_year=2001")
    ] == ["old"]


def test_clean_stage_writes_reports(finished):
    reports = {
        path.name: read_parquet_rows(path)
        for path in (finished["clean"] / "reports").iterdir()
    }
    assert {name: len(rows) for name, rows in reports.items()} == {
        "schema": 15,
        "missing_files": 1,
        "overview": 1,
        "numeric_summary": 3,
        "text_summary": 4,
        "missing_counts": 10,
        "monthly_volume": 1,
        "rating_distribution": 3,
        "correlation_matrix": 9,
    }
    assert reports["missing_files"] == [{"file_name": "gone.tsv"}]
    assert reports["monthly_volume"] == [
        {"review_year_month": "2014-05", "n_reviews": N_REVIEWS + 2}
    ]


def test_feature_table_reads_back_as_mllib_vectors(spark, finished):
    features = spark.read.parquet(str(finished["featurize"] / "features"))
    assert features.columns == ["review_id", "label", "words_stemmed", *VECTOR_COLUMNS]
    assert all(features.schema[name].dataType == VectorUDT() for name in VECTOR_COLUMNS)
    row = features.filter("review_id IS NULL").first()
    assert row.words_stemmed == ["work", "well"]
    assert list(row.text_vector.indices) == sorted(map(plain.slot, row.words_stemmed))
    assert list(row.votes_vector.toArray()) == [1, 0, 0]
    assert read_parquet_rows(finished["featurize"] / "reports/row_count") == [
        {"n_rows": N_REVIEWS + 2}
    ]


def test_training_reports_are_consistent_with_metrics(finished):
    (metrics,) = read_parquet_rows(finished["train"] / "metrics")
    reports = {
        path.name: read_parquet_rows(path)
        for path in (finished["train"] / "reports").iterdir()
    }
    (best,) = [row for row in reports["cross_validation"] if row["is_best"]]
    assert (best["reg"], len(reports["cross_validation"])) == (metrics["best_reg"], 18)
    assert {"param": "regParam", "value": str(best["reg"])} in reports["parameters"]
    assert reports["confusion_matrix"] == [
        {"label": 0, "pred_0": metrics["tn"], "pred_1": metrics["fp"]},
        {"label": 1, "pred_0": metrics["fn"], "pred_1": metrics["tp"]},
    ]
    assert {(0, 0), (0, 1), (1, 1)} < {
        (p["fpr"], p["tpr"]) for p in reports["training_roc"]
    }


def test_saved_encodings_and_model_score_new_reviews(finished, tmp_path):
    bodies = {"glad": "Loving it, superb!", "sad": "Awful. It broke.", "silent": None}
    reviews = [
        made_up.review(review_id, review_body=body, star_rating=None)
        for review_id, body in bodies.items()
    ]
    pq.write_table(made_up.make_arrow_table(reviews), tmp_path / "new.parquet")
    run(
        "score",
        reviews=tmp_path / "new.parquet",
        encodings=finished["featurize"] / "encodings",
        model=finished["train"] / "model",
        output=tmp_path / "scores",
    )
    predictions = {
        row["review_id"]: row["prediction"]
        for row in read_parquet_rows(tmp_path / "scores")
    }
    assert predictions == {"glad": 1, "sad": 0}


def test_featurize_samples_25_percent_by_default(finished, tmp_path):
    cleaned_path = finished["clean"] / "cleaned"
    run("featurize", cleaned=cleaned_path, output=tmp_path / "out", slots=64)
    rated_ids = [
        row["review_id"] or ""
        for row in read_parquet_rows(cleaned_path)
        if row["star_rating"]
    ]
    rows = read_parquet_rows(tmp_path / "out/features")
    assert {row["review_id"] or "" for row in rows} == {
        review_id for review_id in rated_ids if plain.draw("sample", review_id) < 0.25
    }
    assert {row["text_vector"]["size"] for row in rows} == {64}


def test_jobs_reject_existing_output_directory(spark, export, tmp_path):
    commands = {
        "clean": export,
        "featurize": {"cleaned": "any"},
        "train": {"features": "any"},
    }
    for command, options in commands.items():
        with pytest.raises(FileExistsError):
            run(command, **options, output=tmp_path)


def test_query_command_prints_and_writes_result(spark, small_tables, tmp_path, capsys):
    cli.main(
        [
            "query",
            "row_count",
            "--tables",
            small_tables,
            "--output",
            str(tmp_path / "count"),
        ]
    )
    assert "n_rows" in capsys.readouterr().out
    assert read_parquet_rows(tmp_path / "count") == [
        {"n_rows": len(plain.read(small_tables, "reviews"))}
    ]
