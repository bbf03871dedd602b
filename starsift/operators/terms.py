"""Tokenization, stop word removal, stemming and feature hashing, without shuffling the text.

Each step adds one column: ``tokens``, ``content_tokens``, ``words_stemmed``, ``term_counts``.
"""

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.parsing import is_full_match
from starsift.functions.stemming import stem, stem_tokens
from starsift.functions.text import ascii_lower, clean_tokens
from starsift.functions.vectors import explode_entries, from_ml
from starsift.plans.joins import join_array_elements
from starsift.sources.tables import local_table

N_SLOTS = 2**18

# Stop word lists up to this size are inlined in the query plan. Longer lists use a join.
MAX_INLINE_STOP_WORDS = 10_000


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words as a DataFrame with a ``word`` column."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return local_table(spark, [(word,) for word in words], "word string")


def with_tokens(cleaned: DataFrame) -> DataFrame:
    """Add the cleaned ``tokens`` of the review body; a null body gives an empty array.

    The raw body is tokenized directly when available, which saves a pass over the text.
    """
    body = F.col(
        "review_body" if "review_body" in cleaned.columns else "clean_review_body"
    )
    return cleaned.withColumn("tokens", F.coalesce(clean_tokens(body), F.array()))


def with_content_tokens(cleaned: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``content_tokens`` (no stop words), preserving order and duplicates."""
    tokenized_df = with_tokens(cleaned)
    lowercase_df = stop_words.select(ascii_lower(F.col("word")).alias("word"))
    # Only alphanumeric words can match a token, and they need no escaping in SQL.
    valid_stop_words = lowercase_df.filter(is_full_match(F.col("word"), "[a-z0-9]+"))
    words = [row.word for row in valid_stop_words.take(MAX_INLINE_STOP_WORDS + 1)]
    if len(words) <= MAX_INLINE_STOP_WORDS:
        sql_in_list = "', '".join(words)
        content_tokens = F.expr(
            f"filter(tokens, token -> token NOT IN ('{sql_in_list}'))"
        )
        return tokenized_df.withColumn("content_tokens", content_tokens)

    lookup_df = valid_stop_words.distinct().withColumn("is_stop_word", F.lit(True))
    content_structs = F.collect_list(
        F.when(F.isnull("is_stop_word"), F.struct("position", "word"))
    )
    ordered_tokens = F.sort_array(content_structs)["word"].alias("content_tokens")
    joined_df = join_array_elements(
        tokenized_df, "tokens", lookup_df, "word", ordered_tokens
    )
    return joined_df.withColumn(
        "content_tokens", F.coalesce("content_tokens", "tokens")
    )


def with_stems(cleaned: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``words_stemmed``, the stemmed content tokens in their original order."""
    tokenized_df = with_content_tokens(cleaned, stop_words)
    stemmed_df = tokenized_df.withColumn(
        "words_stemmed", stem_tokens(F.col("content_tokens"))
    )
    return stemmed_df.drop("tokens", "content_tokens")


def with_term_counts(
    cleaned: DataFrame, stop_words: DataFrame, n_slots: int = N_SLOTS
) -> DataFrame:
    """Add the stems and their hashed term frequency vector. Colliding stems' counts are summed."""
    hashing_tf = HashingTF(
        inputCol="words_stemmed", outputCol="term_counts", numFeatures=n_slots
    )
    return hashing_tf.transform(with_stems(cleaned, stop_words))


def slot_count(documents: DataFrame) -> int:
    """Return the ``term_counts`` vector size from the schema metadata set by ``HashingTF``."""
    return documents.schema["term_counts"].metadata["ml_attr"]["num_attrs"]


def slot_values(df: DataFrame, vector_col: str, *keep: str) -> DataFrame:
    """Explode an MLlib vector column into one (``slot``, ``value``) row per non-zero entry."""
    entries = explode_entries(from_ml(F.col(vector_col))).alias("slot", "value")
    return (
        df.select(*keep, entries)
        .filter(F.col("value") != 0)
        .withColumn("slot", F.col("slot").cast("int"))
    )


def explode_tokens(df: DataFrame, tokens_col: str, *keep: str) -> DataFrame:
    """Explode a token array into one row per ``token``, with its array index as ``place``.

    Uses an outer explode because for an inner one Spark infers a filter that recomputes the array.
    """
    exploded_df = df.select(
        *keep, F.posexplode_outer(tokens_col).alias("place", "token")
    )
    return exploded_df.filter(F.col("place").isNotNull())


def vocabulary(cleaned: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each distinct content token with its ``stem`` and ``n_occurrences``."""
    tokens = explode_tokens(with_content_tokens(cleaned, stop_words), "content_tokens")
    counts = tokens.groupBy("token").agg(F.count("*").alias("n_occurrences"))
    return counts.select("token", stem(F.col("token")).alias("stem"), "n_occurrences")
