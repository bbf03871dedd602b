"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All but the
last preserve the input columns, including any extra ones. Rows with a null id are dropped, rows
with the same id are kept or dropped together, and empty input produces empty output.
Text is never truncated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import language_id
from starsift.llm.decontamination import find_contamination
from starsift.llm.line_dedup import drop_duplicate_lines
from starsift.llm.near_dedup import find_near_duplicates
from starsift.llm.packing import pack
from starsift.llm.tables import without
from starsift.plans.staging import Workspace, stage
from starsift.sources.tables import read_table

# Text scoring below this threshold matches none of the trained languages.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the ``lang`` labels and drop documents that match no known language.

    Documents with null text or no letters are dropped. Unlabelled documents are scored like any
    other. If there are no labels to train on, every document that contains a letter is kept.
    """
    classifier = language_id.train(docs)
    if not classifier.languages:
        return docs.filter(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    predictions = language_id.identify_languages(docs, classifier)
    return without(docs, predictions.filter(F.col("score") < MIN_LANGUAGE_SCORE))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents and recompute ``n_chars``.

    All documents are kept, even if they end up empty. Documents with no lines removed, including
    those with null or empty text, are unchanged.
    """
    updates = {"text": F.col("text"), "n_chars": F.length("text")}

    def build_output_column(name: str) -> Column:
        original = F.col("original")[name]
        if name not in updates:
            return original.alias(name)
        return (
            F.when(F.col("n_dropped") > 0, updates[name])
            .otherwise(original)
            .alias(name)
        )

    return drop_duplicate_lines(docs).select(*map(build_output_column, docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% similarity on five-word shingles.

    The smallest id in each group is kept. Null, empty and blank texts never match and are kept.
    """
    groups = find_near_duplicates(docs, shingle_words=5, min_percent=80)
    return without(docs, groups.filter(~F.col("kept")))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table.

    Null and empty texts have no words and are kept.
    """
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, contamination.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the chunks with their token ids.

    Null or empty text yields only the end token. Duplicate rows are packed once per occurrence.
    """
    return pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, filter_stage in filter_stages:
            docs = workspace.stage(filter_stage(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))
