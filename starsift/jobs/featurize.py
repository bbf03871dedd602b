"""Second job: read the cleaned table and write a feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.vectors import concatenate, from_ml
from starsift.operators.cleaning import get_labelled_reviews
from starsift.operators.encoding import BLOCKS, Encodings, stage_documents
from starsift.operators.profiling import count_missing
from starsift.operators.sampling import SAMPLE_FRACTION, sample
from starsift.operators.terms import N_SLOTS
from starsift.plans.parallelism import run_concurrently, spread
from starsift.plans.staging import Workspace
from starsift.sources.folders import join_path, require_path_absent
from starsift.sources.tables import read_parquet, write_table, write_tables

PASSTHROUGH_COLUMNS = ("review_id", "label", "words_stemmed")
VECTOR_COLUMNS = tuple(f"{block}_vector" for block in BLOCKS)


def build_feature_table(documents: DataFrame, encodings: Encodings) -> DataFrame:
    """Return each review's id, label and stems, plus one MLlib vector per feature block."""
    return encodings.with_block_vectors(documents).select(
        *PASSTHROUGH_COLUMNS, *VECTOR_COLUMNS
    )


def assemble(feature_table: DataFrame) -> DataFrame:
    """Concatenate the five vector columns into ``features``, keeping the id and label."""
    features = concatenate([from_ml(F.col(name)) for name in VECTOR_COLUMNS])
    return feature_table.select("review_id", "label", features.alias("features"))


def featurize(
    spark: SparkSession,
    cleaned_path: str,
    output: str,
    stop_words: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    n_slots: int = N_SLOTS,
) -> DataFrame:
    """Write ``features``, ``encodings`` and ``reports/*`` to a new directory.

    Encodings are fitted on a sampled ``fraction`` of the cleaned reviews, excluding unrated ones.
    Returns the feature table.
    """
    require_path_absent(spark, output)
    cleaned = read_parquet(spark, cleaned_path)
    sampled = sample(cleaned, fraction)
    reports = {
        "row_count": sampled.agg(F.count("*").alias("n_rows")),
        "missing_counts": count_missing(sampled),
    }
    labelled = get_labelled_reviews(sample(spread(cleaned), fraction))
    with Workspace(spark) as workspace:
        documents = stage_documents(
            labelled,
            stop_words,
            *PASSTHROUGH_COLUMNS,
            n_slots=n_slots,
            store=workspace.stage,
        )
        encodings = Encodings.fit(documents)
        write_tasks = [
            lambda: write_table(
                build_feature_table(documents, encodings), join_path(output, "features")
            ),
            lambda: encodings.save(join_path(output, "encodings")),
            lambda: write_tables(reports, join_path(output, "reports")),
        ]
        return run_concurrently(spark, write_tasks)[0]
