from itertools import product

from starsift.llm import exact_dedup
from starsift.llm.exact_dedup import find_exact_duplicates
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents


def test_distinct_short_texts_get_unique_identities_regardless_of_plan(
    spark, request, monkeypatch
):
    texts = ["".join(letters) for n in range(8) for letters in product("a😀", repeat=n)]
    corpus = documents(spark, texts + [f"\n{' '.join(text)}" for text in texts])
    rows = sorted(find_exact_duplicates(corpus, block_size=2).collect())
    assert [row.keep_id for row in rows] == 2 * list(range(len(texts), 2 * len(texts)))
    assert len({row.identity for row in rows}) == len(texts)

    request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(exact_dedup, "MIN_CROWDED_ROWS", 3)
    monkeypatch.setattr(exact_dedup, "MAX_CROWDED_BUCKETS", 3)
    assert (
        sorted(find_exact_duplicates(corpus.repartition(5), block_size=2).collect())
        == rows
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    texts = spark.range(300_000).selectExpr("md5(string(id)) AS text")
    buckets = texts.selectExpr("hash(text) AS bucket", "text").groupBy("bucket")
    collisions = (
        buckets.agg({"text": "collect_list"})
        .toDF("bucket", "texts")
        .filter("size(texts) > 1")
    )
    result = find_exact_duplicates(documents(spark, collisions.first().texts))
    assert [row.kept for row in result.collect()] == [True, True]


def test_deduplicates_rows_and_breaks_ties_by_smallest_id(repeated_rows):
    result = find_exact_duplicates(repeated_rows).drop("identity")
    assert_same_rows(result, [(1, 1, 2, True), (2, 1, 2, False)])
