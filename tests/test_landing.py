"""Test ingestion from a landing directory. All input files are synthetic."""

from starsift.schema import REVIEW_HEADER
from starsift.streaming.appends import ingest_files, read_ingested
from tests.made_up import line


def test_hidden_files_in_subdirectories_are_ingested_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table_path = str(tmp_path / "table")
    first_batch = ["_a.tsv", "may/_a.tsv", "may/b.tsv", "may/_c=1.tsv"]
    second_batch = ["june/_a.tsv", "may/late/.d.tsv"]
    for names in (first_batch, [*second_batch, "_temporary/_unfinished.tsv"]):
        for name in names:
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_text(f"{REVIEW_HEADER}\n{line(name)}")
        ingest_files(spark, str(landing_dir), table_path).awaitTermination()

    loaded = read_ingested(spark, table_path).select("review_id", "file_name").collect()
    assert sorted(loaded) == [
        (name, name.split("/")[-1]) for name in sorted(first_batch + second_batch)
    ]
