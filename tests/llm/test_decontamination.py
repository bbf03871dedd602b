import pytest

from starsift.llm import decontamination, queries
from starsift.llm.decontamination import find_contamination
from starsift.sources.tables import local_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.made_up import documents, generate_text, words

BENCHMARK_ITEM = words("item", 13)


def benchmark(spark, **items):
    return local_table(spark, items.items(), "item_id string, text string")


def test_multi_block_benchmark_matches_sql(spark, odd_corpus, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(decontamination, "CANDIDATES_AT_ONCE", 7)
    result = queries.benchmark_overlap(spark, odd_corpus)
    assert_matches_sql(result, queries.BENCHMARK_OVERLAP_SQL, odd_corpus)


@pytest.mark.parametrize("options", [{"min_containment": 8 / 11}, {"window_words": 2}])
def test_large_benchmark_is_not_indexed_in_single_process(spark, monkeypatch, options):
    edited = [
        " ".join([*BENCHMARK_ITEM[:n], "x", *BENCHMARK_ITEM[n + 1 :]])
        for n in range(13)
    ]
    base_corpus = documents(
        spark,
        [
            *edited,
            " ".join(BENCHMARK_ITEM[1:]),
            None,
            generate_text("long", 30),
            "Up, down!",
        ],
    )
    corpus = base_corpus.union(documents(spark, ["down", edited[1]]))
    items = benchmark(
        spark,
        q=" ".join(BENCHMARK_ITEM),
        r=generate_text("long", 40),
        s="up down",
        t="down",
        u="?",
    )
    expected = find_contamination(corpus, items, **options).collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    monkeypatch.delattr(decontamination, "_read_items")
    assert sorted(find_contamination(corpus, items, **options).collect()) == sorted(
        expected
    )


def test_flags_contamination_at_five_percent_word_overlap(spark):
    item = " ".join(BENCHMARK_ITEM)
    texts = [
        f"{generate_text(1, 247)} {item}",
        f"{item} {generate_text(2, 248)}",
        " ".join(reversed(BENCHMARK_ITEM)),
    ]
    rows = sorted(
        find_contamination(documents(spark, texts), benchmark(spark, q=item)).collect()
    )
    assert [(row.hit_words, row.item_ids, row.contaminated) for row in rows] == [
        (list(range(247, 260)), ["q"], True),
        (list(range(13)), ["q"], False),
        ([], [], False),
    ]


def test_windows_do_not_cross_document_boundaries(spark):
    corpus = documents(
        spark, [" ".join(BENCHMARK_ITEM[:6]), " ".join(BENCHMARK_ITEM[6:])] * 40
    )
    result = find_contamination(corpus, benchmark(spark, q=" ".join(BENCHMARK_ITEM)))
    assert {row.n_hit for row in result.collect()} == {0}


def test_lower_containment_threshold_allows_one_substitution_at_any_position(spark):
    edits = [{position} for position in range(13)] + [{3, 9}]
    texts = [
        " ".join("x" if n in edit else w for n, w in enumerate(BENCHMARK_ITEM))
        for edit in edits
    ]
    items = benchmark(spark, q=" ".join(BENCHMARK_ITEM))
    result = find_contamination(documents(spark, texts), items, min_containment=8 / 11)
    assert [row.n_hit for row in sorted(result.collect())] == [13] * 13 + [0]


def test_deduplicates_rows_and_allows_null_item_id(spark, repeated_rows):
    rows = [(7, "mit license"), (7, "mit license"), (None, "released")]
    items = local_table(spark, rows, "item_id int, text string")
    expected = [(doc_id, 5, [0, 3, 4], [7], 3, True) for doc_id in (1, 2)]
    assert_same_rows(find_contamination(repeated_rows, items), expected)


def test_empty_benchmark_flags_no_documents(spark, repeated_rows):
    expected = [(doc_id, 5, [], [], 0, False) for doc_id in (1, 2)]
    assert_same_rows(find_contamination(repeated_rows, benchmark(spark)), expected)
