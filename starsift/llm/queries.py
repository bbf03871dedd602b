"""Queries that run each corpus operator on full tables and return a compact report.

``sf_dir`` contains the tables ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import language_id, language_model
from starsift.llm.decontamination import find_contamination
from starsift.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from starsift.llm.html_extraction import extract_main_text
from starsift.llm.license_templates import FAMILY_TEMPLATES, TEMPLATES
from starsift.llm.licenses import scan_licenses
from starsift.llm.line_dedup import drop_duplicate_lines
from starsift.llm.near_dedup import find_near_duplicates
from starsift.llm.packing import pack
from starsift.llm.tables import in_fold
from starsift.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from starsift.sources.tables import local_table, read_table

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_LOWER_SQL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_TEXT_SQL = f"translate(coalesce(text, ''), {_LOWER_SQL})"
_SPACED_WORDS_SQL = rf"regexp_extract_all({_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_PLACED_WORDS_SQL = (
    "(SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS start FROM texts)"
)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with attention and word-count models, holding out 1/7 from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 2, 7)
    model = language_model.train(documents.filter(~held_out))
    return language_model.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    return pack(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    overlap = find_contamination(
        *(read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS_SQL} AS w, least(len(w), 13) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS words
    FROM items WHERE n > 0),
passages AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next
    FROM {_PLACED_WORDS_SQL}),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM passages JOIN windows ON next[1] = words[1] AND next[:n] = words),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a digest of the kept text."""
    return drop_duplicate_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


SHARED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        {_LOWER_SQL}) AS key
    FROM lines),
keepers AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
    SELECT *, coalesce(keeper = doc_id, true) AS stays FROM keyed LEFT JOIN keepers USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and return keep flags and text digests."""
    documents = read_table(spark, sf_dir, "documents")
    digest = F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256")
    digests = documents.select("doc_id", digest).distinct()
    return find_exact_duplicates(documents).drop("identity").join(digests, "doc_id")


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY squeezed ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size, keep_id = doc_id AS kept,
       sha256(squeezed) AS text_sha256
FROM texts
"""


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 1/4 from classifier training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 2, 4)
    classifier = language_id.train(documents.filter(~held_out))
    return language_id.identify_languages(documents, classifier).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``. Pages that match no rule are allowed."""
    rules = local_table(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, sf_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules(domain, prefix, decision) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_SQL}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
       coalesce(arg_max(decision, length(domain || prefix)), 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 85%."""
    documents = read_table(spark, sf_dir, "documents")
    return find_near_duplicates(documents, shingle_words=3, min_percent=85)


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS_SQL} AS w FROM documents),
runs AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM {_PLACED_WORDS_SQL}),
held AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT DISTINCT doc_id, shingle FROM runs WHERE start = 0 OR len(shingle) = 3)),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = component_id AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, n FROM held) USING (doc_id) GROUP BY doc_id
"""


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report where each document mentions a license family, and all the licenses it matches."""
    family_ids = [TEMPLATES.index(template) for template in FAMILY_TEMPLATES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_ids)
    )
    return (
        scan_licenses(read_table(spark, sf_dir, "documents"))
        .withColumn("named", family_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("named").cast("long").alias("n_base"),
            F.array_min("named.start").cast("long").alias("first_word"),
            F.array_max("named.start").cast("long").alias("last_word"),
            F.array_join(F.sort_array(F.array_distinct("named.label")), ",").alias(
                "base_labels"
            ),
            F.array_join("labels", ",").alias("labels"),
            "score",
        )
    )


# Covers only the `license_mentions` columns for mentions of the three license families.
LICENSE_FAMILIES_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS w FROM documents),
places AS (
    SELECT doc_id, start,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER onward = 'public'
                    AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS label
    FROM {_PLACED_WORDS_SQL}
    WINDOW onward AS (PARTITION BY doc_id ORDER BY start))
SELECT doc_id, any_value(len(w)) AS n_words, count(label) AS n_base, min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id
"""


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site templates and boilerplate."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
