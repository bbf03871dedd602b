"""Tests for HTML article extraction. All sites and pages are synthetic."""

import html
import random
import re

import pyarrow as pa
import pytest

from starsift.llm import html_extraction, queries, wrappers
from starsift.llm.html_extraction import extract_main_text
from starsift.llm.page_outline import outline
from starsift.llm.wrappers import extract_articles
from starsift.sources.tables import local_table
from tests import plain
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_PAGES, generate_text

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>{title}"
    "</header>{body}<footer>{other}</footer></article><section id='comments'><article>{long}"
    "</article></section></main><aside>{other}</aside><form>{other}</form>",
    "named boxes": "<div class='page with-sidebar'><div class='cookieNotice'>{other}</div>"
    "<div class='post'>{title}<div class='ad-slot'>{other}</div><div class='text'>{body}</div>"
    "</div><div class='comment-list'>{long}</div></div>",
    "meaningless names": "<div class='q'>{menu}</div><div class='r'><p>We use cookies.</p></div>"
    "<div class='s'><div class='t'>{title}{body}<div class='u'>Tell a friend!</div></div>"
    "<div class='v'>{other}</div></div><div class='w'>The Made-Up Times</div>",
    "bare boxes": "<div>{menu}</div><div>{title}{body}<p>Thanks for reading.</p></div>"
    "<div>The Made-Up Times</div>",
    "table": "<form><table><tr><td>{menu}<td>{title}{body}<td>The Made-Up Times</table></form>",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page's HTML and its expected article text."""
    title, *body = [
        generate_text((seed, block), 5 + 20 * bool(block))
        for block in range(2 + seed % 4)
    ]
    page_html = LAYOUTS[layout].format(
        title=f"<h1>{title}</h1>",
        body="".join(f"<p>{paragraph}" for paragraph in body) + "</p>",
        menu=f"<ul><li><a href='/'>{generate_text((seed, 'menu'), 2)}</a></ul>",
        other=generate_text((seed, "other"), 4),
        long=generate_text((seed, "comment"), 300),
    )
    return page_html, "\n".join([title, *body])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    sources, expected = zip(*(page(layout, n) for n in range(10)))
    assert extract_articles([outline(source) for source in sources]) == list(expected)


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    source, article = page("meaningless names", 0)
    assert extract_articles([outline(source)]) == [f"{article}\nTell a friend!"]
    shifted = (
        "<div class='z'><a href='/'>Live</a></div>" + page("meaningless names", 1)[0]
    )
    assert extract_articles([outline(source), outline(shifted)])[0] == article


def test_preserves_text_of_duplicate_and_near_duplicate_pages():
    source, article = page("semantic", 3)
    last_word = article.split()[-1]
    edited = [source.replace(last_word, f"edit{n}") for n in range(20)]
    assert set(extract_articles([outline(source) for _ in range(20)])) == {article}
    assert extract_articles(list(map(outline, edited)))[5] == article.replace(
        last_word, "edit5"
    )


def test_pages_with_thousands_of_elements_are_not_truncated():
    blocks_by_page = [
        [f"page {page_idx} box {block_idx}" for block_idx in range(5000)]
        for page_idx in range(3)
    ]
    pages = [
        outline("".join(f"<div>{block}</div>" for block in blocks))
        for blocks in blocks_by_page
    ]
    assert extract_articles(pages) == ["\n".join(blocks) for blocks in blocks_by_page]


@pytest.mark.parametrize("n_boxes", [40, 60, 600])
@pytest.mark.parametrize("box", ["<div><a href='/'>{}</a></div>", "<div>{}</div>"])
def test_sibling_element_count_does_not_affect_article(n_boxes, box):
    bodies = [generate_text(n, 2000) for n in range(10)]
    siblings_by_page = [
        [box.format(generate_text((n, i), 1)) for i in range(n_boxes + n)]
        for n in range(10)
    ]
    sources = [
        f"{''.join(siblings)}<div><p>{body}</div>"
        for siblings, body in zip(siblings_by_page, bodies)
    ]
    assert extract_articles(list(map(outline, sources))) == bodies


def test_vectorized_and_loop_based_tree_matching_agree(monkeypatch):
    rng = random.Random(0)
    tags = ["<div>", "<div class='a'>", "<div class='a b'>", "<p>", *["</div>"] * 4]

    def to_layout_slot(node):
        slot = wrappers.LayoutSlot(node)
        slot.children = list(map(to_layout_slot, node.children))
        return slot

    for _ in range(200):
        first, second = (outline("".join(rng.choices(tags, k=80))) for _ in range(2))
        root, results = to_layout_slot(first), []
        for n_pairs in (1, 10**9):
            monkeypatch.setattr(wrappers, "MIN_PAIRS_FOR_ARRAYS", n_pairs)
            results.append(wrappers.match_trees(root, second))
        assert results[0] == results[1]


@pytest.mark.parametrize("layout", ["meaningless names", "bare boxes"])
@pytest.mark.parametrize("n_chars", [1, 3000])
def test_pages_share_wrapper_when_total_size_exceeds_memory_limit(
    monkeypatch, layout, n_chars
):
    monkeypatch.setattr(html_extraction, "MAX_CHARS_AT_ONCE", n_chars)
    sources, expected = zip(*(page(layout, n) for n in [*range(10), 3, 3]))
    rows = [
        {"host": "a.example", "salt": 0, "html": text + "<div>" * 200}
        for text in sources
    ]
    batches = html_extraction._extract_partition(
        [pa.RecordBatch.from_pylist(rows)], pa.schema({"text": pa.string()})
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == list(
        expected
    )


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("n_words", [5, 40])
def test_prefers_body_over_single_teaser_in_semantic_tag(tag, n_words):
    bodies = [generate_text(n, 100) for n in range(10)]
    sources = [
        f"<{tag}>{generate_text(body, n_words)}</{tag}><div><p>{body}</div>"
        for body in bodies
    ]
    assert extract_articles(list(map(outline, sources))) == bodies


def test_prefers_article_tag_with_title_over_longer_unmarked_comments():
    parts_by_page = [
        (
            generate_text(n, 5),
            generate_text((n, "body"), 30),
            generate_text((n, "comment"), 300),
        )
        for n in range(10)
    ]
    sources = [
        "<article><h1>{}</h1><p>{}</article><div>{}</div>".format(*parts)
        for parts in parts_by_page
    ]
    assert extract_articles(list(map(outline, sources))) == [
        "\n".join(parts[:2]) for parts in parts_by_page
    ]


def test_decodes_html_entities_and_collapses_whitespace():
    source = (
        "<title>T</title><script>'</p>'</script><article><p> A&amp;B \n <b>bo</b>ld&#33;<!-- c -->"
        "<p>&lt;i&gt;<br>next<ul><li>one<li><a href='/'>two</a></ul>loose<p> </p></article>"
    )
    assert extract_articles([outline(source)]) == [
        "A&B bold!\n<i>\nnext\none\ntwo\nloose"
    ]


def test_extracts_full_article_from_valid_and_malformed_pages(spark, odd_corpus):
    expected_by_html = dict(
        zip(
            EDGE_CASE_PAGES,
            ["", "", "plain text", "cut", "\ufffd", "deep"],
            strict=True,
        )
    )

    def get_expected_text(source):
        if source in expected_by_html:
            return expected_by_html[source]
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    rows = [
        (r["page_id"], r["url"], get_expected_text(r["html"]))
        for r in plain.read(odd_corpus, "pages")
    ]
    assert_same_rows(
        queries.page_texts(spark, odd_corpus), [(*row, len(row[2])) for row in rows]
    )


def test_splitting_large_host_preserves_all_rows(spark):
    seeds = [*range(200), *[7] * 300]
    rows = [
        (n or None, "https://a.example/", *page("meaningless names", n)) for n in seeds
    ]
    pages = local_table(
        spark, rows, "page_id long, url string, html string, text string"
    )
    assert_same_rows(extract_main_text(pages, pages_per_wrapper=50), pages.drop("html"))
