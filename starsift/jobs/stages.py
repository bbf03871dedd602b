"""Resumable end-to-end pipeline from review files to test metrics."""

import hashlib
import json
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.clean import profile_and_clean
from starsift.jobs.featurize import featurize
from starsift.jobs.train import tune_and_test
from starsift.operators.sampling import SAMPLE_FRACTION
from starsift.sources.folders import StepOutputStore, join_path
from starsift.sources.manifest import read_manifest
from starsift.sources.tables import local_table, read_parquet, write_table

logger = logging.getLogger(__name__)

STAGES = ("clean", "featurize", "train")

_SUMMARY_SCHEMA = (
    "stage string, rows_in long, rows_out long, auc double, arguments string"
)

# A stage's input row count, output row count and test ROC AUC.
_Summary = tuple[int, int, float | None]


def run_stages(
    spark: SparkSession,
    manifest_path: str,
    base: str,
    output: str,
    stop_words: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    stop_after: str = STAGES[-1],
) -> DataFrame:
    """Run the stages not yet completed in ``output``, each reading the previous stage's table.

    Completed stages are skipped and left unchanged. An interrupted stage restarts in a new
    subdirectory. Returns one row per stage, with its row counts and output ``folder``.

    Raises ValueError if a stage was completed with different arguments: the manifest must list the
    same files under the same ``base``, and ``fraction`` and the stop words must match.
    """
    store = StepOutputStore(spark, output)
    requested_stages = STAGES[: STAGES.index(stop_after) + 1]
    manifest_json = json.dumps(read_manifest(spark, manifest_path, base).times_listed)
    stop_words_hash = (
        stop_words.select("word").distinct().agg(F.bit_xor(F.xxhash64("word")))
    )
    stage_args = {
        "clean": {
            "base": join_path(base),
            "manifest": hashlib.sha256(manifest_json.encode()).hexdigest(),
        },
        "featurize": {
            "fraction": fraction,
            "list of stop words": stop_words_hash.first()[0],
        },
        "train": {},
    }
    for name, folder in store.finished().items():
        saved_args = (
            json.loads(_read_summary(spark, folder).first().arguments)
            if name in requested_stages
            else {}
        )
        if changed := [
            key for key, value in saved_args.items() if stage_args[name][key] != value
        ]:
            raise ValueError(
                f"{output} holds a {name} stage with another {' and '.join(changed)}"
            )

    def run_clean(folder: str) -> _Summary:
        cleaned = profile_and_clean(spark, manifest_path, base, folder)
        overview = read_parquet(spark, join_path(folder, "reports", "overview")).first()
        return overview.n_rows, cleaned.count(), None

    def run_featurize(folder: str) -> _Summary:
        input_path = join_path(store.finished()["clean"], "cleaned")
        features = featurize(spark, input_path, folder, stop_words, fraction)
        return read_parquet(spark, input_path).count(), features.count(), None

    def run_train(folder: str) -> _Summary:
        input_path = join_path(store.finished()["featurize"], "features")
        metrics = tune_and_test(spark, input_path, folder).first()
        return metrics.n_train + metrics.n_test, metrics.n_test, metrics.auc

    for name, run_stage in zip(requested_stages, (run_clean, run_featurize, run_train)):
        if name in store.finished():
            logger.info("stage %s is already finished", name)
            continue
        with store.attempt(name) as folder:
            row = (name, *run_stage(folder), json.dumps(stage_args[name]))
            write_table(
                local_table(spark, [row], _SUMMARY_SCHEMA), join_path(folder, "summary")
            )

    folders = store.finished()
    summaries = (_read_summary(spark, folders[name]) for name in requested_stages)
    return reduce(DataFrame.union, summaries).drop("arguments")


def _read_summary(spark: SparkSession, folder: str) -> DataFrame:
    summary = read_parquet(spark, join_path(folder, "summary"), schema=_SUMMARY_SCHEMA)
    return summary.withColumn("folder", F.lit(folder))
