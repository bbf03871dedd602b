import datetime

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType
from pytest import approx

from starsift.functions import dates, parsing, statistics, text, vectors
from starsift.sources.tables import local_table
from tests import made_up, plain


def apply(spark, function, values, data_type="string"):
    df = local_table(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("body", "cleaned", "n_words", "tokens"),
    [
        ("Great book!", "great book", 2, ["great", "book"]),
        ("Don't buy.<br />So-so", "dont buybr soso", 3, ["dont", "buybr", "soso"]),
        ("Café 😀 OK", "caf  ok", 3, ["caf", "ok"]),
        ("😀", "", 1, []),
        ("", None, None, None),
        (None, None, None, None),
        ("a`b c_d", "a`b cd", 2, ["a", "b", "cd"]),
        ("one\ntwo", "one\ntwo", 1, ["one", "two"]),
        (" 5/5 ", " 55 ", 3, ["55"]),
        ("300K", "300", 1, ["300"]),
    ],
)
def test_clean_text_word_count_and_tokenize(spark, body, cleaned, n_words, tokens):
    assert apply(spark, text.clean_text, [body]) == [cleaned]
    assert apply(spark, text.word_count, [cleaned]) == [n_words]
    assert apply(spark, text.tokenize, [cleaned]) == [tokens]


@settings(max_examples=10, deadline=None, database=None)
@example(texts=[f"a{chr(code)}b" for code in range(256)])
@given(
    st.lists(
        st.text(st.characters(codec="ascii") | st.characters(codec="utf-8")),
        min_size=20,
    )
)
def test_clean_text_matches_reference_on_arbitrary_input(spark, texts):
    assert apply(spark, text.clean_text, texts) == [
        plain.clean(value) for value in texts
    ]
    expected_tokens = apply(
        spark, lambda value: text.tokenize(text.clean_text(value)), texts
    )
    assert apply(spark, text.clean_tokens, texts) == expected_tokens


def test_tokenize_matches_mllib_tokenizer(spark):
    texts = [value for value in made_up.EDGE_CASE_TEXTS if value is not None]
    tokenizer = RegexTokenizer(
        inputCol="value", outputCol="tokens", pattern=r"\w+", gaps=False
    )
    tokenized = tokenizer.transform(local_table(spark, zip(texts), "value string"))
    assert apply(spark, text.tokenize, texts) == [
        row.tokens for row in tokenized.collect()
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_malformed_values_parse_to_null_regardless_of_ansi_mode(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    ratings = made_up.EDGE_CASE_RATINGS
    assert apply(spark, parsing.finite_number, ratings) == [
        plain.number(r) for r in ratings
    ]

    integers = {
        "7": 7,
        "+7": 7,
        "-007": -7,
        " 7": None,
        "7.0": None,
        "2147483648": None,
    }
    parsed = apply(spark, lambda value: parsing.parse_integer(value, "int"), integers)
    assert parsed == list(integers.values())

    days = [
        "2012-02-29",
        "2013-02-29",
        "2013-2-3",
        "2013",
        "2013-02-03T1",
        "0000-01-01",
    ]
    assert apply(spark, parsing.calendar_day, days) == [
        datetime.date(2012, 2, 29),
        *[None] * 5,
    ]


def test_is_missing_depends_on_data_type(spark):
    def flag_missing(values, data_type):
        return apply(
            spark,
            lambda value: parsing.is_missing(value, data_type),
            values,
            data_type.typeName(),
        )

    assert flag_missing([None, " nAn ", "", "NaN\n"], StringType()) == [
        True,
        True,
        False,
        False,
    ]
    assert flag_missing([None, float("nan"), 0.0], DoubleType()) == [True, True, False]
    assert flag_missing([None, datetime.date(2015, 1, 1)], DateType()) == [True, False]


def test_three_star_and_null_ratings_get_negative_label(spark):
    ratings = [3.0, 3.5, 5.0, None]
    assert apply(spark, statistics.binary_label, ratings, "double") == [
        0.0,
        1.0,
        1.0,
        0.0,
    ]


def test_hash_uniform_is_deterministic_for_salt_and_key(spark):
    actual = apply(
        spark, lambda key: statistics.hash_uniform(key, "salt"), ["R1", "é", "", None]
    )
    assert actual == [plain.draw("salt", key) for key in ["R1", "é", "", ""]]


def test_extreme_margins_do_not_overflow(spark):
    margins = [-2000.0, 0.0, 2000.0]
    assert apply(spark, statistics.sigmoid, margins, "double") == [0.0, 0.5, 1.0]
    losses = apply(
        spark, lambda m: statistics.log_loss(m, F.lit(1.0)), margins, "double"
    )
    assert losses == approx([2000, np.log(2), 0])


def test_utc_day_and_year_month_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    timestamps = [
        datetime.datetime(year, 12, 31, 23, 59, 59, 999_999, datetime.timezone.utc)
        for year in (1969, 2015)
    ]
    assert apply(spark, dates.utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert apply(spark, dates.year_month, [datetime.date(2015, 1, 1)], "date") == [
        "2015-01"
    ]


@pytest.fixture
def ml_vectors(spark):
    rows = [
        (Vectors.sparse(6, {1: 2.0, 4: 3.0}), 7.0, Vectors.dense(1.0, 0.0)),
        (Vectors.sparse(6, {}), 0.0, Vectors.sparse(2, {1: 5.0})),
        (Vectors.dense(range(6)), 1.0, Vectors.sparse(2, {})),
    ]
    return spark.createDataFrame(rows, ["a", "b", "c"]).coalesce(1)


def test_concatenate_matches_mllib_vector_assembler(ml_vectors):
    a, b, c = map(F.col, "abc")
    concatenated = vectors.concatenate(
        [vectors.from_ml(a), vectors.scalar_vector(b), vectors.from_ml(c)]
    )
    assembled = VectorAssembler(inputCols=["a", "b", "c"], outputCol="all").transform(
        ml_vectors
    )
    for actual, expected in assembled.select(
        vectors.to_ml(v=concatenated)["v"], "all"
    ).collect():
        assert list(actual.toArray()) == list(expected.toArray())


def test_feature_selection_and_dot_products_across_arrow_batches(ml_vectors, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    vector = vectors.from_ml(F.col("a"))
    features = np.array([2, 4])
    weights = np.array([[1.0, 10.0], [0.0, -1.0]])
    intercepts = np.array([0.5, 0.0])
    positions = vectors.lookup_feature_positions(vector["indices"], features)
    rows = ml_vectors.select(
        vectors.to_ml(v=vectors.reindex_vector(vector, positions, len(features)))["v"],
        vectors.dot_products(vector, features, weights, intercepts),
    ).collect()
    assert [list(selected.toArray()) for selected, _ in rows] == [
        [0, 3],
        [0, 0],
        [2, 4],
    ]
    assert [products for _, products in rows] == [[30.5, -3], [0.5, 0], [42.5, -4]]


@pytest.mark.parametrize(
    "features", [[], [0, 63, 64, 127, 300], range(200), range(1, 300, 7)]
)
def test_lookup_feature_positions_at_every_bitmap_offset(spark, features):
    selected = np.array(features, int)
    indices = [*range(400), 2**32 + 1]
    (positions,) = apply(
        spark,
        lambda i: vectors.lookup_feature_positions(i, selected),
        [indices],
        "array<long>",
    )
    assert positions == [features.index(i) if i in features else None for i in indices]
