import datetime
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import functions as F
from pytest import approx

from starsift.operators import (
    cleaning,
    predictors,
    profiling,
    sampling,
    sketches,
    trends,
)
from starsift.queries import inputs, profiles, text
from starsift.schema import NUMERIC_COLUMNS
from starsift.sources.tables import local_table
from tests import plain
from tests.comparing import assert_same_rows
from tests.made_up import make_df, review


def within_5_percent(exact):
    return approx(exact, abs=max(2, 0.05 * exact))


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_numeric_summary_has_exact_moments_and_approximate_quartiles(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = profiles.numeric_summary(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(NUMERIC_COLUMNS)
    for row in rows:
        numbers = (
            plain.number(str(r[row.column_name]))
            for r in plain.read(data_dir, "reviews")
        )
        values = sorted(number for number in numbers if number is not None)
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert (row.mean, row.stddev) == approx(
            (statistics.mean(values), statistics.stdev(values))
        )
        tolerance = 0.001 * len(values) + 1
        for fraction, quartile in zip((0.25, 0.5, 0.75), (row.p25, row.p50, row.p75)):
            first = bisect_left(values, quartile) + 1
            last = bisect_right(values, quartile)
            assert (
                first <= last
                and first - tolerance <= fraction * len(values) <= last + tolerance
            )


@pytest.mark.parametrize("exact", [False, True])
def test_quartiles_are_never_interpolated(spark, exact):
    rows = [(1, "7", None), (2, "x", None), (3, None, None), (4, "NaN", None)]
    df = local_table(spark, rows, "a int, b string, c double")
    assert_same_rows(
        profiling.summarize_numeric_columns(df, "abc", exact=exact),
        [
            ("a", 4, 2.5, statistics.stdev([1, 2, 3, 4]), 1.0, 1.0, 2.0, 3.0, 4.0),
            ("b", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
            ("c", 0, *[None] * 7),
        ],
    )


def test_count_missing_includes_nulls_and_nans(spark):
    df = local_table(
        spark, [(None, None), ("NaN", float("nan")), ("", 0.0)], "a string, b double"
    )
    assert_same_rows(profiling.count_missing(df), [("a", 2), ("b", 2)])
    assert_same_rows(profiling.count_nulls(df), [("a", 1), ("b", 1)])


def test_correlations_match_mllib(spark, small_tables):
    columns = list(predictors.MEASURES.values())
    df = cleaning.usable(inputs.reviews(spark, small_tables))
    assembler = VectorAssembler(
        inputCols=columns, outputCol="all", handleInvalid="skip"
    )
    matrix = Correlation.corr(assembler.transform(df), "all").first()[0].toArray()
    assert [
        row.r for row in predictors.compute_correlation_matrix(df).collect()
    ] == approx(matrix.ravel())


def test_operators_accept_inferred_column_types(spark):
    days = [
        datetime.date(2004, 12, 31),
        datetime.date(2005, 1, 1),
        datetime.date(2005, 1, 31),
    ]
    reviews_df = make_df(spark, [review(review_date=day) for day in days]).withColumns(
        {
            "review_date": F.col("review_date").cast("timestamp"),
            "star_rating": F.col("star_rating").cast("int"),
        }
    )
    assert trends.count_by_month(reviews_df).collect() == [("2005-01", 2)]
    assert {row.star_rating for row in cleaning.clean(reviews_df).collect()} == {5.0}


@pytest.mark.parametrize(
    "query", [profiles.monthly_volume, profiles.rating_distribution]
)
def test_chart_data_is_sorted_ascending(spark, small_tables, query):
    rows = query(spark, small_tables).collect()
    assert rows == sorted(rows)


def test_keyed_samples_and_splits_are_independent_of_partitioning(spark):
    df = spark.range(4000).select(F.floor(F.col("id") / 2).alias("review_id"))
    sampled = sampling.with_split(sampling.sample(df)).collect()
    assert_same_rows(sampling.with_split(sampling.sample(df.repartition(7))), sampled)
    assert set(Counter(sampled).values()) == {2}
    assert len(sampled) == approx(1000, rel=0.15)
    fold_counts = Counter(row.fold for row in sampled)
    assert fold_counts == approx({None: 300, 0: 233, 1: 233, 2: 233}, rel=0.25)
    assert {row[0] for row in sampling.sample(df, 0.1).collect()} < {
        row[0] for row in sampled
    }


def test_sample_and_split_without_key(spark):
    df = spark.range(4000)
    assert sampling.sample(df, key=None, seed=1).count() == approx(1000, rel=0.15)
    train, test = (
        split.collect()
        for split in sampling.split_train_test(sampling.with_split(df, key=None))
    )
    assert sorted(row.id for row in train + test) == list(range(4000))
    assert Counter(row.fold for row in train) == approx(
        {0: 933, 1: 933, 2: 933}, rel=0.15
    )


def test_approx_distinct_counts_are_within_tolerance(spark, awkward_tables):
    groups = defaultdict(list)
    for row in plain.read(awkward_tables, "reviews"):
        groups["category", row["product_category"]].append(row)
        groups["all", None].append(row)
    estimates = profiles.approx_distinct_counts(spark, awkward_tables).collect()
    assert Counter(row[:2] for row in estimates) == Counter(groups.keys())
    for scope, category, n_rows, *counts in estimates:
        rows = groups[scope, category]
        exact_counts = [
            len({r[column] for r in rows} - {None})
            for column in ("customer_id", "product_id")
        ]
        assert [n_rows, *counts] == [len(rows), *map(within_5_percent, exact_counts)]


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "string(id % 2) AS product_category",
        "id AS customer_id",
        "string(null) AS product_id",
    )
    estimates = {
        row.product_category: row[3:]
        for row in sketches.estimate_distinct(df).collect()
    }
    per_category = (within_5_percent(300_000), 0)
    overall = (within_5_percent(600_000), 0)
    assert estimates == {"0": per_category, "1": per_category, None: overall}


def assert_frequent_tokens(rows, counts):
    total = counts.total()
    assert {row.token for row in rows} >= {
        t for t, n in counts.items() if n >= 0.001 * total
    }
    for row in rows:
        assert row.n_total == total
        assert counts[row.token] >= 0.0005 * total
        assert row.est_count == approx(counts[row.token], abs=0.00025 * total)


def test_finds_frequent_terms(spark, awkward_tables):
    counts = Counter(
        token for document in plain.usable(awkward_tables) for token in document.tokens
    )
    assert_frequent_tokens(
        text.approx_frequent_terms(spark, awkward_tables).collect(), counts
    )


def test_finds_frequent_terms_when_vocabulary_exceeds_sketch_capacity(
    spark, stop_words
):
    words = [
        f"w{n % 400}" if n % 997 < n % 400 * 2 else f"rare{n}" for n in range(400_000)
    ]
    bodies = [
        (" ".join(words[start : start + 100]),) for start in range(0, len(words), 100)
    ]
    cleaned_df = local_table(spark, bodies, "clean_review_body string").repartition(5)
    rows = sketches.estimate_frequent_tokens(cleaned_df, stop_words).collect()
    assert 100 < len(rows) < 400
    assert_frequent_tokens(rows, Counter(words))


def test_approx_vocabulary_growth_is_within_tolerance(spark, medium_tables):
    tokens_by_year = defaultdict(list)
    for document in plain.usable(medium_tables):
        tokens_by_year[document.row["review_date"].year] += document.tokens
    rows = sorted(text.approx_vocabulary_growth(spark, medium_tables).collect())
    vocabulary = set()
    for row, (year, tokens) in zip(rows, sorted(tokens_by_year.items()), strict=True):
        vocabulary.update(tokens)
        assert row[:2] == (year, len(tokens))
        assert row[2:] == (
            within_5_percent(len(set(tokens))),
            within_5_percent(len(vocabulary)),
        )


def test_approx_queries_on_empty_tables(spark, empty_tables):
    counts_df = profiles.approx_distinct_counts(spark, empty_tables)
    assert counts_df.collect() == [("all", None, 0, 0, 0)]
    assert text.approx_frequent_terms(spark, empty_tables).collect() == []
    assert text.approx_vocabulary_growth(spark, empty_tables).collect() == []
