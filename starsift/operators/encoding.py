"""Encode documents as feature vectors for the classifier.

A *document* is a cleaned review with its ``term_counts``. Its vector has five blocks: the product
category, the verified flag, the helpful votes and the word count, each one-hot, then the TF-IDF of
its text. Fitting is separate from encoding, so test rows and new reviews can be encoded without
data leakage. Nulls, unseen categories and out-of-range counts are encoded as all zeros.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import IDFModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starsift.functions.vectors import (
    concatenate,
    explode_entries,
    from_ml,
    one_hot,
    to_ml,
)
from starsift.operators.idf import fit_idf
from starsift.operators.terms import N_SLOTS, slot_count, with_term_counts
from starsift.plans.joins import join_lookup_table, estimate_row_bytes
from starsift.plans.parallelism import run_concurrently
from starsift.plans.running import running_totals
from starsift.plans.staging import checkpoint, stage
from starsift.sources.folders import join_path
from starsift.sources.tables import local_table, read_parquet, write_tables

# The column that each one-hot block encodes.
CATEGORY_BLOCKS = {"category": "product_category", "verified": "verified_purchase"}
COUNT_BLOCKS = {"votes": "helpful_votes", "words": "word_count"}
ONE_HOT_BLOCKS = CATEGORY_BLOCKS | COUNT_BLOCKS

BLOCKS = (*ONE_HOT_BLOCKS, "text")


def stage_documents(
    cleaned_df: DataFrame,
    stop_words: DataFrame,
    *keep: str,
    n_slots: int = N_SLOTS,
    store: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Compute term counts once and materialize the encoder inputs with the ``keep`` columns."""
    documents = with_term_counts(cleaned_df, stop_words, n_slots)
    return store(documents.select(*keep, *ONE_HOT_BLOCKS.values(), "term_counts"))


def index_by_frequency(df: DataFrame, columns: list[str]) -> DataFrame:
    """Index each column's non-null values from 0 by descending frequency, then by value."""
    counts = (
        df.unpivot([], columns, "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"), F.lit(1).alias("values"))
    )
    ranked_df = running_totals(
        counts,
        ["column_name"],
        "n_rows",
        ["values"],
        descending=True,
        then_by=["value"],
    )
    index = (F.col("running_values") - 1).cast("int")
    return ranked_df.select(
        "column_name", "value", "n_rows", index.alias("category_index")
    )


@dataclass(frozen=True)
class CategoryEncoding:
    """One-hot encoding of categories. The least frequent value is encoded as all zeros."""

    index: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> "CategoryEncoding":
        """Index the category values in ``df`` by frequency."""
        return cls(checkpoint(index_by_frequency(df, list(CATEGORY_BLOCKS.values()))))

    @cached_property
    def _sizes(self) -> Row:
        cardinalities = [
            F.count_if(F.col("column_name") == column).alias(block)
            for block, column in CATEGORY_BLOCKS.items()
        ]
        n_bytes = F.zeroifnull(F.sum(estimate_row_bytes(self.index))).alias("n_bytes")
        return self.index.agg(*cardinalities, n_bytes).first()

    @property
    def widths(self) -> dict[str, int]:
        """The width of each block."""
        return {block: max(self._sizes[block] - 1, 0) for block in CATEGORY_BLOCKS}

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<block>_position``: the block's one-hot index, or null for all zeros."""
        for block, column in CATEGORY_BLOCKS.items():
            category_index = F.col("category_index")
            positions = self.index.filter(
                (F.col("column_name") == column) & (category_index < self.widths[block])
            ).select(
                F.col("value").alias(column), category_index.alias(f"{block}_position")
            )
            df = join_lookup_table(df, positions, column, self._sizes.n_bytes)
        return df


@dataclass(frozen=True)
class CountEncoding:
    """One-hot encoding indexed by count. The largest fitted count is encoded as all zeros."""

    widths: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame) -> "CountEncoding":
        """Set each block's width to the maximum count in its column."""
        max_counts = [
            F.greatest(F.max(column), F.lit(0)).alias(block)
            for block, column in COUNT_BLOCKS.items()
        ]
        return cls(df.agg(*max_counts).first().asDict())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<block>_position``: the block's one-hot index, or null for all zeros."""
        counts = {block: F.col(column) for block, column in COUNT_BLOCKS.items()}
        return df.withColumns(
            {
                f"{block}_position": F.when(
                    count.between(0, self.widths[block] - 1), count
                )
                for block, count in counts.items()
            }
        )


@dataclass(frozen=True)
class Encodings:
    """The fitted category, count and IDF encodings needed to encode any document."""

    categories: CategoryEncoding
    counts: CountEncoding
    idf: IDFModel
    n_slots: int

    @classmethod
    def fit(cls, documents: DataFrame) -> "Encodings":
        """Fit all encodings. Materialize ``documents`` first, as each fit scans it separately."""
        fit_tasks = [
            lambda: CategoryEncoding.fit(documents),
            lambda: CountEncoding.fit(documents),
            lambda: fit_idf(documents),
        ]
        return cls(
            *run_concurrently(documents.sparkSession, fit_tasks), slot_count(documents)
        )

    def save(self, path: str) -> None:
        """Save the encodings to a directory. Fails if it already contains encodings."""
        spark = self.categories.index.sparkSession
        tables = {
            "categories": self.categories.index,
            "widths": local_table(
                spark, self.widths.items(), "block string, width int"
            ),
        }
        idf_path = join_path(path, "idf")
        run_concurrently(
            spark, [lambda: write_tables(tables, path), lambda: self.idf.save(idf_path)]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encodings":
        """Load encodings written by ``save``."""
        widths = dict(read_parquet(spark, join_path(path, "widths")).take(len(BLOCKS)))
        return cls(
            CategoryEncoding(read_parquet(spark, join_path(path, "categories"))),
            CountEncoding({block: widths[block] for block in COUNT_BLOCKS}),
            IDFModel.load(join_path(path, "idf")),
            widths["text"],
        )

    @property
    def widths(self) -> dict[str, int]:
        """The width of each block, in block order."""
        return self.categories.widths | self.counts.widths | {"text": self.n_slots}

    @property
    def spans(self) -> dict[str, range]:
        """The feature index range of each block in the assembled vector."""
        widths = self.widths
        ends = accumulate(widths.values())
        return {
            block: range(end - widths[block], end) for block, end in zip(widths, ends)
        }

    @property
    def n_features(self) -> int:
        """The width of the assembled vector."""
        return sum(self.widths.values())

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add ``features``: the five blocks as one sparse vector."""
        features = concatenate([*self._one_hots().values(), from_ml(F.col("tfidf"))])
        return self._placed(documents).select(
            *documents.columns, features.alias("features")
        )

    def with_block_vectors(self, documents: DataFrame) -> DataFrame:
        """Add ``<block>_vector``, an MLlib vector, for each of the five blocks."""
        one_hot_vectors = {
            f"{block}_vector": vector for block, vector in self._one_hots().items()
        }
        return (
            self._placed(documents)
            .withColumn("_one_hots", to_ml(**one_hot_vectors))
            .select(
                *documents.columns, "_one_hots.*", F.col("tfidf").alias("text_vector")
            )
        )

    def entries(self, documents: DataFrame, *keep: str) -> DataFrame:
        """Return one row with ``feature_index``, ``block`` and ``value`` per non-zero feature."""
        entry = explode_entries(F.col("features")).alias("feature_index", "value")
        index = F.col("feature_index")
        block = F.coalesce(
            *(F.when(index < span.stop, name) for name, span in self.spans.items())
        )
        return (
            self.transform(documents)
            .select(*keep, entry)
            .filter(F.col("value") != 0)
            .select(*keep, index, block.alias("block"), "value")
        )

    def _placed(self, documents: DataFrame) -> DataFrame:
        return self.idf.transform(
            self.counts.transform(self.categories.transform(documents))
        )

    def _one_hots(self) -> dict[str, Column]:
        return {
            b: one_hot(F.col(f"{b}_position"), self.widths[b]) for b in ONE_HOT_BLOCKS
        }


def describe_features(entries: DataFrame, n_vectors: int) -> DataFrame:
    """Compute the non-zero count, mean, standard deviation and max of each feature in ``entries``.

    The statistics include implicit zeros without materializing them, by treating them as an extra
    group with mean and variance 0.
    """
    n = F.lit(float(n_vectors))
    n_nonzero = F.count("*")
    nonzero_mean = F.avg("value")
    squared_deviations = n_nonzero * (
        F.var_pop("value") + nonzero_mean**2 * (n - n_nonzero) / n
    )
    return entries.groupBy("feature_index", "block").agg(
        n_nonzero.alias("n_nonzero"),
        (F.sum("value") / n).alias("mean"),
        F.sqrt(F.try_divide(squared_deviations, n - 1)).alias("stddev"),
        F.greatest(F.max("value"), F.when(n_nonzero < n, 0.0)).alias("max_value"),
    )
