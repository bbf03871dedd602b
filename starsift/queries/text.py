"""Text queries on usable reviews: tokenization, stemming, hashing, TF-IDF and term reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import sketches, term_reports, terms
from starsift.operators.idf import document_frequencies, fit_idf, with_idf_weights
from starsift.plans.staging import checkpoint, stage
from starsift.queries import inputs
from starsift.queries import sql_parts as sql


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's space-separated tokens and token count, with and without stop words."""
    return terms.with_content_tokens(*inputs.load_corpus(spark, folder)).select(
        "review_id",
        F.array_join("tokens", " ").alias("tokens"),
        F.array_join("content_tokens", " ").alias("content_tokens"),
        F.array_size("tokens").alias("n_tokens"),
        F.array_size("content_tokens").alias("n_content_tokens"),
    )


TOKENIZE_REVIEWS_SQL = f"""{sql.WITH_WORDS},
kept AS (SELECT doc, list(token ORDER BY place) AS content FROM words GROUP BY doc)
SELECT review_id, coalesce(array_to_string({sql.TOKENS}, ' '), '') AS tokens,
    coalesce(array_to_string(content, ' '), '') AS content_tokens,
    CAST(len({sql.TOKENS}) AS INT) AS n_tokens,
    CAST(coalesce(len(content), 0) AS INT) AS n_content_tokens
FROM usable LEFT JOIN kept USING (doc)"""


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token in the corpus vocabulary with its English stem and frequency."""
    return terms.vocabulary(*inputs.load_corpus(spark, folder))


STEM_VOCABULARY_SQL = f"""{sql.WITH_STEMS}
SELECT token, stem, count(*) AS n_occurrences FROM stems GROUP BY ALL"""


def stem_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's space-separated stems, in token order, and its stem count."""
    return terms.with_stems(*inputs.load_corpus(spark, folder)).select(
        "review_id",
        F.array_join("words_stemmed", " ").alias("words_stemmed"),
        F.array_size("words_stemmed").alias("n_stems"),
    )


STEM_REVIEWS_SQL = f"""{sql.WITH_STEMS}
SELECT review_id, coalesce(string_agg(stem, ' ' ORDER BY place), '') AS words_stemmed,
    CAST(count(stem) AS INT) AS n_stems
FROM usable LEFT JOIN stems USING (doc) GROUP BY doc, review_id"""


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries of each review's term-frequency vector over 262,144 hash slots."""
    documents_df = terms.with_term_counts(*inputs.load_corpus(spark, folder))
    entries_df = terms.slot_values(documents_df, "term_counts", "review_id")
    return entries_df.select(
        "review_id", "slot", F.col("value").cast("int").alias("term_count")
    )


HASHED_TERM_COUNTS_SQL = f"""{sql.WITH_TERM_WEIGHTS}
SELECT review_id, slot, term_count FROM usable JOIN term_counts USING (doc)"""


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the inverse document frequency of each hash slot used by the corpus."""
    documents_df = terms.with_term_counts(*inputs.load_corpus(spark, folder))
    return with_idf_weights(checkpoint(document_frequencies(documents_df)))


IDF_WEIGHTS_SQL = f"{sql.WITH_TERM_WEIGHTS} SELECT * FROM idf"


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of each review's TF-IDF vector."""
    term_counts_df = terms.with_term_counts(*inputs.load_corpus(spark, folder))
    documents_df = stage(term_counts_df.select("review_id", "term_counts"))
    tfidf_df = fit_idf(documents_df).transform(documents_df)
    return terms.slot_values(tfidf_df, "tfidf", "review_id").withColumnRenamed(
        "value", "tfidf"
    )


TFIDF_VECTORS_SQL = f"""{sql.WITH_TERM_WEIGHTS}
SELECT review_id, slot, tfidf FROM usable JOIN tfidf USING (doc)"""


def hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Count stem hash collisions at five candidate vector sizes, to help choose one."""
    return term_reports.count_collisions(
        terms.with_stems(*inputs.load_corpus(spark, folder))
    )


HASH_COLLISIONS_SQL = f"{sql.WITH_STEMS}, {sql.HASHES}" + " UNION ALL ".join(
    f"""
SELECT {width} AS width, CAST(coalesce(sum(held), 0) AS BIGINT) AS n_stems,
    count(*) AS n_slots_used, count(*) FILTER (held > 1) AS n_shared_slots,
    CAST(coalesce(sum(held) FILTER (held > 1), 0) AS BIGINT) AS n_colliding_stems,
    coalesce(sum(occurrences) FILTER (held > 1), 0) / sum(occurrences) AS colliding_share
FROM (
    SELECT count(DISTINCT stem) AS held, count(*) AS occurrences
    FROM stems JOIN hashes USING (stem) GROUP BY hash % {width})"""
    for width in term_reports.CANDIDATE_WIDTHS
)


def top_terms_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 stems by total TF-IDF in each product category."""
    return term_reports.top_terms(terms.with_stems(*inputs.load_corpus(spark, folder)))


TOP_TERMS_BY_CATEGORY_SQL = f"""{sql.WITH_STEMS},
scored AS (
    SELECT *, n_occurrences * ln(((SELECT count(*) FROM usable) + 1) / (doc_freq + 1)) AS score
    FROM (SELECT product_category, stem, count(*) AS n_occurrences
          FROM usable JOIN stems USING (doc) GROUP BY ALL)
    JOIN (SELECT stem, count(DISTINCT doc) AS doc_freq FROM stems GROUP BY stem) USING (stem))
SELECT product_category,
    CAST(row_number() OVER (PARTITION BY product_category ORDER BY score DESC, stem) AS INT)
        AS term_rank,
    stem, n_occurrences, doc_freq, score
FROM scored QUALIFY term_rank <= 20"""


def term_label_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stem's smoothed odds ratio of appearing in positive versus negative reviews."""
    return term_reports.label_odds(terms.with_stems(*inputs.load_corpus(spark, folder)))


TERM_LABEL_ODDS_SQL = f"""{sql.WITH_STEMS}
SELECT *,
    (n_positive + 1) / ((SELECT count(*) FROM usable WHERE rating > 3) - n_positive + 1)
    / ((n_negative + 1) / ((SELECT count(*) FROM usable WHERE rating <= 3) - n_negative + 1))
        AS odds_ratio
FROM (
    SELECT stem, count(DISTINCT doc) FILTER (rating > 3) AS n_positive,
        count(DISTINCT doc) FILTER (rating <= 3) AS n_negative
    FROM usable JOIN stems USING (doc) GROUP BY stem)"""


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find stop word candidates: tokens estimated to make up at least 0.1% of the corpus."""
    return sketches.estimate_frequent_tokens(*inputs.load_corpus(spark, folder))


def approx_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate vocabulary growth by year, to size the stemming workload and the hash space."""
    return sketches.estimate_vocabulary_growth(*inputs.load_corpus(spark, folder))
