"""Test queries against reference SQL (edge cases, conflicting columns) and on empty tables."""

import pickle
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from starsift.llm import html_extraction, language_model, queries
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    (queries.shared_lines, queries.SHARED_LINES_SQL),
    (queries.exact_copies, queries.EXACT_COPIES_SQL),
    (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
]
QUERIES_WITHOUT_SQL = [
    queries.language_model_scores,
    queries.packed_sequences,
    queries.document_languages,
    queries.license_mentions,
    queries.page_texts,
]


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERIES_WITH_SQL,
    ids=[q.__name__ for q, _ in QUERIES_WITH_SQL],
)
def test_matches_reference_sql_on_edge_cases(spark, odd_corpus, query, statement):
    assert_matches_sql(query(spark, odd_corpus), statement, odd_corpus)


@pytest.mark.parametrize(
    "query", [query for query, _ in QUERIES_WITH_SQL] + QUERIES_WITHOUT_SQL
)
def test_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_partition_functions_unpickle_without_package_installed(tmp_path):
    partition_funcs = [
        html_extraction._extract_partition,
        language_model._score_partition,
    ]
    script = "import pickle, sys; sys.modules['starsift'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(partition_funcs, pickle.HIGHEST_PROTOCOL)
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
