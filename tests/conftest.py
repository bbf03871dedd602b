import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from starsift.operators.terms import english_stop_words
from starsift.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler is not worth its overhead on tables this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for the duration of one test."""
    original_values = {}

    def set_for_test(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_for_test
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def stop_words(spark) -> DataFrame:
    return english_stop_words(spark)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    """Return the path to a copy of the small tables with all synthetic edge-case rows added."""
    return made_up.write_edge_case_tables(
        small_tables, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_tables(small_tables, tmp_path_factory) -> str:
    return made_up.write_tables(
        small_tables, tmp_path_factory.mktemp("empty"), keep_rows=False
    )
