"""Reports on the stemmed corpus: hash collisions, top TF-IDF terms and label odds ratios."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.idf import inverse_document_frequency
from starsift.operators.terms import explode_tokens
from starsift.plans.ordering import top_n_per_group
from starsift.plans.projection import computed_once
from starsift.plans.staging import checkpoint
from starsift.sources.tables import local_table

CANDIDATE_WIDTHS = (2**12, 2**14, 2**16, 2**18, 2**20)

# Sentinel appended to every document to count documents in the same pass. No real stem is empty.
_ALL_DOCUMENTS_STEM = ""


def count_stems(stemmed_df: DataFrame) -> DataFrame:
    """Return ``n_occurrences`` for each distinct ``stem``."""
    stems_df = explode_tokens(stemmed_df, "words_stemmed").withColumnRenamed(
        "token", "stem"
    )
    return stems_df.groupBy("stem").agg(F.count("*").alias("n_occurrences"))


def with_slots(stems_df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Emit each row once per hash ``width``, with its ``stem``'s feature index as ``slot``."""
    hashed_df = stems_df.withColumn("_terms", F.array("stem"))
    slot_structs = []
    for width in widths:
        vector_col = f"_hashed_{width}"
        hashed_df = HashingTF(
            inputCol="_terms", outputCol=vector_col, numFeatures=width
        ).transform(hashed_df)
        slot = F.unwrap_udt(vector_col)["indices"][0]
        slot_structs.append(F.struct(F.lit(width).alias("width"), slot.alias("slot")))
    return hashed_df.select(*stems_df.columns, F.inline(F.array(*slot_structs)))


def count_collisions(
    stemmed_df: DataFrame, widths: Sequence[int] = CANDIDATE_WIDTHS
) -> DataFrame:
    """Count colliding stems and their share of all occurrences for each hash width."""
    slot_counts = (
        with_slots(count_stems(stemmed_df), widths)
        .groupBy("width", "slot")
        .agg(F.count("*").alias("stems"), F.sum("n_occurrences").alias("occurrences"))
    )
    has_collision = F.col("stems") > 1

    def sum_colliding(count_col: str) -> Column:
        return F.sum(F.when(has_collision, F.col(count_col)).otherwise(0))

    widths_df = local_table(
        stemmed_df.sparkSession, [(width,) for width in widths], "width int"
    )
    return (
        slot_counts.unionByName(widths_df, allowMissingColumns=True)
        .groupBy("width")
        .agg(
            F.zeroifnull(F.sum("stems")).alias("n_stems"),
            F.count("slot").alias("n_slots_used"),
            F.count_if(has_collision).alias("n_shared_slots"),
            sum_colliding("stems").alias("n_colliding_stems"),
            (sum_colliding("occurrences") / F.sum("occurrences")).alias(
                "colliding_share"
            ),
        )
    )


def _split_off_totals(
    counts: DataFrame, *count_cols: str
) -> tuple[DataFrame, list[Column]]:
    """Return the non-sentinel rows and the totals over ``_ALL_DOCUMENTS_STEM`` as literals."""
    counts = checkpoint(counts)
    is_total = F.col("stem") == _ALL_DOCUMENTS_STEM
    totals = (
        counts.filter(is_total).agg(*(F.sum(column) for column in count_cols)).first()
    )
    return counts.filter(~is_total), [F.lit(total).cast("long") for total in totals]


def top_terms(
    stemmed_df: DataFrame, group_col: str = "product_category", n: int = 20
) -> DataFrame:
    """Return the top ``n`` stems per group by total TF-IDF, using corpus-wide IDF."""
    stems = F.sort_array(F.array_append("words_stemmed", _ALL_DOCUMENTS_STEM))
    documents = stemmed_df.select(group_col, computed_once(stems).alias("stems"))
    occurrences = documents.select(
        group_col, "stems", F.posexplode("stems").alias("place", "stem")
    )
    is_first_in_document = ~F.get("stems", F.col("place") - 1).eqNullSafe(F.col("stem"))
    counts, (n_docs,) = _split_off_totals(
        occurrences.groupBy(group_col, "stem").agg(
            F.count("*").alias("n_occurrences"),
            F.count_if(is_first_in_document).alias("documents"),
        ),
        "documents",
    )
    doc_freq = F.sum("documents").over(Window.partitionBy("stem"))
    scored_df = counts.withColumn("doc_freq", doc_freq).withColumn(
        "score",
        F.col("n_occurrences") * inverse_document_frequency(F.col("doc_freq"), n_docs),
    )
    top_terms_df = top_n_per_group(
        scored_df, [group_col], [F.desc("score"), "stem"], n, "term_rank"
    )
    return top_terms_df.select(
        group_col, "term_rank", "stem", "n_occurrences", "doc_freq", "score"
    )


def label_odds(stemmed_df: DataFrame) -> DataFrame:
    """Compute each stem's smoothed odds ratio of appearing in positive versus negative reviews."""
    stems = F.array_append(F.array_distinct("words_stemmed"), _ALL_DOCUMENTS_STEM)
    document_stems = stemmed_df.select("label", F.explode(stems).alias("stem"))
    counts, (total_positive, total_negative) = _split_off_totals(
        document_stems.groupBy("stem").agg(
            F.count_if(F.col("label") == 1).alias("n_positive"),
            F.count_if(F.col("label") == 0).alias("n_negative"),
        ),
        "n_positive",
        "n_negative",
    )

    def smoothed_odds(count_col: str, total: Column) -> Column:
        return (F.col(count_col) + 1) / (total - F.col(count_col) + 1)

    return counts.withColumn(
        "odds_ratio",
        smoothed_odds("n_positive", total_positive)
        / smoothed_odds("n_negative", total_negative),
    )
