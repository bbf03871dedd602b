"""Detect license text with a positional index of rare words, using only Spark SQL functions.

Each template's anchor is the word in its key phrases with the lowest document frequency. A match
must contain every key phrase, so looking up only anchors loses no recall. Around each anchor hit,
every start position that passes the key phrase check is scored against the full template.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import ascii_lower
from starsift.llm.license_templates import TEMPLATES, LicenseTemplate
from starsift.llm.tables import select_id_and_text
from starsift.plans.parallelism import spread
from starsift.sources.tables import local_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum distance, in words, that a key phrase may fall outside the span of an exact match.
SLACK_WORDS = 8
MAX_TEMPLATE_WORDS = 200_000

POSTING_SCHEMA = (
    "word string, template int, offset int, phrase string, n_before int, n_after int, "
    "label string, wording array<string>, shares array<double>, slack int, "
    "key_phrases array<string>"
)


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_document_frequencies(
    tokenized_docs: DataFrame, vocabulary: Sequence[str]
) -> Counter:
    """Return each template word's document frequency, with the document count keyed by None."""
    template_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    )
    # Emit one null per document so that the null count is the total number of documents.
    exploded = tokenized_docs.select(
        F.explode(F.array_append(template_words, F.lit(None))).alias("word")
    )
    return Counter(dict(exploded.groupBy("word").count().collect()))


def _idf_weight(word: str, doc_freqs: Counter) -> float:
    """Return the smoothed IDF. Unseen words get the minimum weight regardless of corpus size."""
    return (
        1 + math.log((doc_freqs[None] + 1) / (doc_freqs[word] + 1))
        if doc_freqs[word]
        else 1.0
    )


def _build_posting(
    template_id: int, template: LicenseTemplate, doc_freqs: Counter
) -> tuple:
    """Build a template's posting, keyed by anchor, with its phrase and normalised IDF weights."""
    words = _words(template.text)
    phrases = [_words(phrase) for phrase in template.key_phrases or [template.text]]
    _, anchor_pos, anchor_phrase = min(
        (doc_freqs[w], i, phrase) for phrase in phrases for i, w in enumerate(phrase)
    )
    phrase_start = next(
        (
            i
            for i in range(len(words))
            if words[i : i + len(anchor_phrase)] == anchor_phrase
        ),
        0,
    )
    anchor = (
        anchor_phrase[anchor_pos],
        template_id,
        phrase_start + anchor_pos,
        " ".join(anchor_phrase),
        anchor_pos,
        len(anchor_phrase) - anchor_pos - 1,
    )
    total_weight = sum(_idf_weight(word, doc_freqs) for word in words)
    weights = [_idf_weight(word, doc_freqs) / total_weight for word in words]
    slack = SLACK_WORDS if template.key_phrases else 0
    return *anchor, template.label, words, weights, slack, list(map(" ".join, phrases))


def _find_anchor_hits(
    tokenized_docs: DataFrame, anchors: Sequence[str], radius: int
) -> DataFrame:
    """Return each anchor hit with its ``context``, or a null hit for a document that has none."""
    positions = F.transform(
        "words", lambda word, position: F.when(word.isin(anchors), position)
    )

    def build_hit(position: Column) -> Column:
        context_start = F.greatest(position - radius, F.lit(0))
        # Look up words by index, since a slice would scan the whole document for every hit.
        context_indices = F.sequence(
            context_start, F.least(position + radius, F.size("words") - 1)
        )
        return F.struct(
            F.col("words")[position].alias("word"),
            position.alias("place"),
            context_start.alias("context_start"),
            F.transform(context_indices, lambda i: F.col("words")[i]).alias("context"),
        )

    hits = F.transform(F.array_compact(positions), build_hit)
    return tokenized_docs.select(
        "doc_id", F.size("words").alias("n_words"), hits.alias("hits")
    ).select("doc_id", "n_words", F.inline_outer("hits"))


def _best_match() -> Column:
    """Return the best template alignment around an anchor hit, or null if none is valid."""
    position = F.col("place")
    offset = F.col("offset")
    slack = F.col("slack")
    length = F.size("wording")
    phrase_start = position - F.col("n_before")
    phrase_end = position + F.col("n_after") + 1
    min_start = phrase_end - length - slack
    max_start = phrase_start + slack

    def is_word_at(word: Column, index: Column) -> Column:
        return F.get("context", index - F.col("context_start")).eqNullSafe(word)

    def contains_phrases(phrases: Column, start: Column, end: Column) -> Column:
        start = F.greatest(start, "context_start")
        span_words = F.slice("context", start - F.col("context_start") + 1, end - start)
        passage = F.concat_ws(" ", F.lit(""), span_words, F.lit(""))
        return F.forall(
            phrases, lambda p: passage.contains(F.concat(F.lit(" "), p, F.lit(" ")))
        )

    def has_key_phrases(start: Column) -> Column:
        return contains_phrases(
            F.col("key_phrases"), start - slack, start + length + slack
        )

    def score_alignment(start: Column) -> Column:
        matched_weights = F.filter(
            "shares", lambda _, i: is_word_at(F.col("wording")[i], start + i)
        )
        score = F.round(
            F.aggregate(matched_weights, F.lit(0.0), lambda acc, x: acc + x), 9
        )
        # Rank starts aligned with another hit last, so a notice does not mask an adjacent one.
        belongs_to_hit = (start + offset == position) | ~is_word_at(
            F.col("word"), start + offset
        )
        match = F.struct(
            F.greatest(start, F.lit(0)).alias("start"),
            "template",
            "label",
            score.alias("score"),
        )
        return F.when(
            F.size(matched_weights) > 0,
            F.struct(belongs_to_hit, score, -start, match.alias("match")),
        )

    alignments = F.transform(
        F.filter(F.sequence(min_start, max_start), has_key_phrases), score_alignment
    )
    has_anchor_phrase = contains_phrases(F.array("phrase"), phrase_start, phrase_end)
    return F.when(
        position.isNotNull() & has_anchor_phrase, F.array_max(alignments)["match"]
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its template ``matches`` and word count, ``n_words``.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. Each match holds
    the ``start`` word position, the ``template`` index, its ``label`` and a ``score``: the
    IDF-weighted fraction of template words found at their expected positions. Only key phrases
    determine whether a template matches, so a document's labels do not depend on other documents.
    ``labels`` lists the sorted distinct labels, and ``score`` is the highest match score, or 0.
    Matches may overlap. A fuzzy match is reported at its highest-scoring start position, with ties
    resolved to the earliest.

    A null or empty text has no words, and long texts are scanned in full. Duplicate rows produce
    one output row. Rows with a null id and extra columns are ignored, and empty input returns no
    rows.
    """
    template_words = [_words(template.text) for template in templates]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates must each have words, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    tokenized_docs = spread(select_id_and_text(documents, id_col, text_col)).select(
        "doc_id",
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    doc_freqs = _compute_document_frequencies(
        tokenized_docs, sorted(set().union(*template_words))
    )
    postings = [_build_posting(*entry, doc_freqs) for entry in enumerate(templates)]
    index = F.broadcast(local_table(documents.sparkSession, postings, POSTING_SCHEMA))
    context_radius = max(map(len, template_words)) + 2 * SLACK_WORDS
    return (
        _find_anchor_hits(
            tokenized_docs, sorted({row[0] for row in postings}), context_radius
        )
        .join(index, "word", "left")
        .select("doc_id", F.col("n_words").cast("long"), _best_match().alias("match"))
        .groupBy("doc_id", "n_words")
        # Use a set to deduplicate matches from duplicate input rows.
        .agg(F.sort_array(F.collect_set("match")).alias("matches"))
        .withColumn("labels", F.sort_array(F.array_distinct("matches.label")))
        .withColumn("score", F.zeroifnull(F.array_max("matches.score")))
    )
