import pytest
from pyspark.sql import functions as F

from starsift.llm import bloom_cascade, url_filter
from starsift.llm.url_filter import apply_url_rules
from starsift.sources.tables import local_table
from tests.comparing import assert_same_rows


def make_rules_df(spark, *rows):
    return local_table(spark, rows, "host string, path string, verdict string")


def pages(spark, *rows):
    return local_table(spark, rows, "page_id long, url string")


def test_bloom_cascade_is_compact_and_exact_for_known_keys(spark):
    keys_df = spark.range(100_000).select(
        "id", bloom_cascade.hash_key(F.col("id")).alias("key")
    )
    universe_df = keys_df.filter("id >= 1000").select("key.*")
    cascade = bloom_cascade.build_cascade(
        keys_df.filter("id % 50 = 0").select("key.*"), universe_df
    )
    known_keys_df = keys_df.filter("id >= 1000 OR id % 50 = 0")
    (batch,) = (
        known_keys_df.select("id", "key.*").toArrow().combine_chunks().to_batches()
    )
    matched_ids = batch["id"].filter(bloom_cascade.cascade_contains(batch, cascade))
    assert matched_ids.to_pylist() == list(range(0, 100_000, 50))
    assert len(cascade) > 2
    assert sum(level.words.value.nbytes for level in cascade) < 2 * len(matched_ids)


def test_applies_longest_matching_rule_without_joining_pages(spark, capsys):
    rules_df = make_rules_df(
        spark,
        ("ORG", None, "block"),
        ("a.org", "/xy", "block"),
        ("b.a.org", "/", "allow"),
        ("c.org", "/", "allow"),
        ("c.org", "/", "block"),
        ("c.org", "/", "block"),
        (None, "/", "block"),
        ("net", "/", None),
    )
    urls = [
        (1, "x://b.a.org/xyz"),
        (2, "x://c.org/"),
        (2, "x://c.org/"),
        (None, "x://a.org"),
    ]
    verdicts_df = apply_url_rules(pages(spark, *urls, (4, "x://a.net/")), rules_df)
    assert_same_rows(
        verdicts_df.select("page_id", "rule", "verdict"),
        [
            (1, "b.a.org/", "allow"),
            (2, "c.org/", "block"),
            (2, "c.org/", "block"),
            (None, "org", "block"),
            (4, None, "allow"),
        ],
    )
    verdicts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_applies_all_rules_when_split_across_cascades(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "RULES_PER_CASCADE", 20)
    host_rules = [(f"s{n}.org", "/", "allow") for n in range(0, 60, 2)]
    path_rules = [(f"s{n}.org", "/private/", "block") for n in range(0, 60, 3)]
    urls = [(n, f"x://www.s{n}.org/private/a") for n in range(60)]
    verdicts_df = apply_url_rules(
        pages(spark, *urls, (60, None)),
        make_rules_df(spark, ("org", "/", "block"), *host_rules, *path_rules),
    )
    expected = {n: ("org/", "block") for n in range(60)} | {60: (None, "allow")}
    expected |= {n: (f"s{n}.org/", "allow") for n in range(0, 60, 2)}
    expected |= {n: (f"s{n}.org/private/", "block") for n in range(0, 60, 3)}
    assert_same_rows(
        verdicts_df.select("page_id", "rule", "verdict"),
        [(n, *rest) for n, rest in expected.items()],
    )


def test_uses_default_verdict_when_rules_are_empty(spark):
    verdicts_df = apply_url_rules(
        pages(spark, (1, "x://a.org/b")), make_rules_df(spark), default="block"
    )
    assert verdicts_df.collect() == [(1, "a.org", "/b", None, "block")]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="not maybe"):
        apply_url_rules(pages(spark), make_rules_df(spark, ("org", "/", "maybe")))
