import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pytest import approx

from starsift.jobs.featurize import build_feature_table
from starsift.operators.cleaning import usable
from starsift.operators.encoding import CountEncoding, Encodings
from starsift.operators.idf import fit_idf
from starsift.operators.terms import slot_values, with_content_tokens, with_term_counts
from starsift.sources.tables import local_table
from tests.comparing import assert_same_rows
from tests.made_up import make_df, review


@pytest.fixture
def documents(spark, stop_words):
    def build(*rows, **options):
        return with_term_counts(usable(make_df(spark, rows)), stop_words, **options)

    return build


def test_stop_word_removal_preserves_order_and_duplicates(spark, stop_words):
    df = usable(
        make_df(spark, [review(review_body="It is NOT good, don't buy; not good")])
    )
    assert with_content_tokens(df, stop_words).first().content_tokens == [
        *("good", "dont", "buy", "good")
    ]


def test_tfidf_indices_and_weights_on_small_corpus(documents):
    bodies = {"A": "good good book", "B": "bad book", "C": "book great"}
    corpus = documents(
        *(review(review_id, review_body=body) for review_id, body in bodies.items())
    )
    entries = slot_values(fit_idf(corpus).transform(corpus), "tfidf", "review_id")
    assert sorted(entries.collect()) == [
        ("A", 113432, approx(1.3863, abs=1e-4)),
        ("B", 145380, approx(0.6931, abs=1e-4)),
        ("C", 261870, approx(0.6931, abs=1e-4)),
    ]


def test_one_hot_encoding_matches_mllib(documents):
    values = zip("bacc", (0, 1, 5, 1))
    corpus = documents(
        *(review(c + str(n), product_category=c, helpful_votes=n) for c, n in values)
    )
    indexer = StringIndexer(inputCol="product_category", outputCol="number")
    indexed = indexer.fit(corpus).transform(corpus)
    encoder = OneHotEncoder(
        inputCols=["number", "helpful_votes"], outputCols=["category", "votes"]
    )
    expected = encoder.fit(indexed).transform(indexed)
    actual = build_feature_table(corpus, Encodings.fit(corpus))
    assert sorted(
        actual.select("review_id", "category_vector", "votes_vector").collect()
    ) == sorted(expected.select("review_id", "category", "votes").collect())


def test_count_encoding_width_equals_max_count(spark):
    df = local_table(
        spark, [(0, 1), (9, 2), (47_000, 3)], "helpful_votes int, word_count int"
    )
    encoding = CountEncoding.fit(df)
    assert encoding.widths == {"votes": 47_000, "words": 3}
    assert [row.votes_position for row in encoding.transform(df).collect()] == [
        0,
        9,
        None,
    ]


def test_large_count_does_not_overflow_feature_indices(documents):
    corpus = documents(
        review("A", helpful_votes=2**31 - 1, review_body="good"), review("B")
    )
    entries = (
        Encodings.fit(corpus).entries(corpus, "review_id").filter("block = 'text'")
    )
    assert min(entries.collect())[:2] == ("A", 2**31 - 1 + 2 + 113432)


def test_saved_encodings_round_trip_and_ignore_unseen_values(
    spark, documents, tmp_path
):
    corpus = documents(
        review("A", helpful_votes=3, review_body="sturdy kettle indeed"),
        review("B", product_category="Toys", verified_purchase="N"),
        n_slots=4096,
    )
    encodings = Encodings.fit(corpus)
    encodings.save(str(tmp_path))
    loaded = Encodings.load(spark, str(tmp_path))
    assert loaded.widths == {
        "category": 1,
        "verified": 1,
        "votes": 3,
        "words": 3,
        "text": 4096,
    }
    assert_same_rows(
        loaded.entries(corpus, "review_id"), encodings.entries(corpus, "review_id")
    )

    overrides = {
        "product_category": "New",
        "verified_purchase": None,
        "helpful_votes": 4,
    }
    unseen = documents(
        review(**overrides, review_body="four quite unknown words"), n_slots=4096
    )
    assert loaded.entries(unseen).collect() == []
