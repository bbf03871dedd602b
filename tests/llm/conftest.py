import pytest
from pyspark.sql import DataFrame

from starsift.plans import joins
from starsift.sources.tables import local_table
from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus(small_tables, tmp_path_factory) -> str:
    return made_up.write_tables(small_tables, tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(small_tables, tmp_path_factory) -> str:
    return made_up.write_tables(
        small_tables, tmp_path_factory.mktemp("no_corpus"), keep_rows=False
    )


@pytest.fixture(scope="session")
def repeated_rows(spark) -> DataFrame:
    """Document 1 three times, document 2 with the same text, and a row without an id."""
    rows = [
        (doc_id, "Released under the MIT License", "en")
        for doc_id in (1, 1, 1, 2, None)
    ]
    return local_table(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture
def no_broadcasts(monkeypatch, configure) -> None:
    """Disable broadcast joins to force the query plans used for large tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
