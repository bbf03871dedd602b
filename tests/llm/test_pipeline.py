"""Test the pipeline on the sample documents, with synthetic cases added for each stage."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starsift.plans.staging import stage
from starsift.sources.tables import local_table, read_table
from tests import plain
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES

NO_LETTER = 1000
FIRST_SHARER = 1001
KEEPER = 1003
ORIGINAL = 1004
NEAR_COPY = 1005
LEAK = 1006


@pytest.fixture(scope="module")
def planted(odd_corpus, tmp_path_factory) -> str:
    base_table = pq.read_table(f"{odd_corpus}/documents.parquet")
    english_texts = (
        row["text"] for row in base_table.to_pylist() if row["lang"] == "en"
    )
    words = " ".join(english_texts).split()[::-1]
    passages = [" ".join(words[start : start + 200]) for start in range(0, 1200, 200)]
    texts = [
        "12 34",
        *(f"{unique_line}\n{passages[3]}" for unique_line in passages[:3]),
        passages[4],
        f"{passages[4]} and more",
        f"{passages[5]} {plain.read(odd_corpus, 'benchmark')[0]['text']}",
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
    rows = [
        {"doc_id": n, "text": text, **extra_columns}
        for n, text in enumerate(texts, NO_LETTER)
    ]
    synthetic_table = pa.Table.from_pylist(
        [*rows, {"text": "a row without an id"}], base_table.schema
    )
    data_dir = tmp_path_factory.mktemp("planted")
    pq.write_table(
        pa.concat_tables([base_table, synthetic_table]), data_dir / "documents.parquet"
    )
    shutil.copy(f"{odd_corpus}/benchmark.parquet", data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, planted) -> dict[str, dict]:
    docs_df, rows_by_stage = read_table(spark, planted, "documents"), {}
    for name, transform in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, stage(transform(spark, docs_df, planted))
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        rows_by_stage[name] = {row.doc_id: row for row in docs_df.collect()}
    return rows_by_stage


def test_language_id_drops_texts_without_language_and_keeps_sample_documents(
    results, small_tables
):
    retained = results["language_id"]
    assert NO_LETTER not in retained and None not in retained
    assert {
        row["doc_id"] for row in plain.read(small_tables, "documents")
    } <= retained.keys()


def test_line_dedup_removes_duplicate_lines_and_preserves_other_columns(results):
    before = results["language_id"]
    after = results["line_dedup"]
    assert after.keys() == before.keys() and after[KEEPER] == before[KEEPER]
    unique_line = before[FIRST_SHARER].text.partition("\n")[0]
    changes = {"text": unique_line, "n_chars": len(unique_line)}
    assert after[FIRST_SHARER].asDict() == before[FIRST_SHARER].asDict() | changes


def test_near_dedup_keeps_one_of_two_near_duplicates(results):
    assert NEAR_COPY in results["line_dedup"].keys() - results["near_dedup"].keys()
    assert results["near_dedup"][ORIGINAL] == results["line_dedup"][ORIGINAL]


def test_drops_contaminated_document_and_packs_the_rest(results):
    assert LEAK in results["near_dedup"].keys() - results["decontamination"].keys()
    assert (
        results["packing"].keys()
        == results["decontamination"].keys()
        >= {ORIGINAL, KEEPER}
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 1, 2]),
        ("line_dedup", [1, 1, 2, 3, 4]),
        ("near_dedup", [1, 1, 3, 4]),
        ("decontamination", [1, 1, 2, 3, 4]),
        ("packing", [1, 1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_nulls_ties_and_duplicate_rows(
    spark, small_tables, name, kept
):
    texts = {1: "the same words", 2: "the same words", 3: None, 4: "", None: "no id"}
    rows = {
        doc_id: (doc_id, text, None, None, "extra") for doc_id, text in texts.items()
    }
    schema = "doc_id long, text string, lang string, n_chars long, kept string"
    docs_df = local_table(spark, [rows[1], *rows.values()], schema)
    actual = sorted(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_tables).collect()
    )
    assert [row.doc_id for row in actual] == kept
    assert name == "packing" or actual == [rows[doc_id] for doc_id in kept]


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
