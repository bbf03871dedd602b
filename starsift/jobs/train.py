"""The third job: tune, train and test the logistic classifier on a stored feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.featurize import assemble
from starsift.models import logistic
from starsift.models.tuning import GRID, Tuned, describe_fit, tune
from starsift.operators import roc
from starsift.operators.evaluation import confusion_table
from starsift.operators.sampling import split_train_test, with_split
from starsift.plans.parallelism import run_concurrently
from starsift.sources.folders import join_path, require_path_absent
from starsift.sources.tables import local_table, read_parquet, write_table, write_tables

METRICS_SCHEMA = (
    "n_train long, n_test long, n_test_positive long, best_reg double, best_l1_ratio double, "
    "tp long, fp long, fn long, tn long, "
    "auc double, accuracy double, precision double, recall double, f1 double"
)


def tune_and_test(
    spark: SparkSession,
    features_path: str,
    output_path: str,
    grid: Sequence[logistic.Penalty] = GRID,
) -> DataFrame:
    """Write ``metrics``, ``model``, ``test_scores`` and ``reports/*`` to a new output directory.

    Returns the single-row metrics DataFrame. If a class is missing from the training set, no model
    is trained and only the row counts are populated.
    """
    require_path_absent(spark, output_path)
    train_df, test_df = split_train_test(
        with_split(assemble(read_parquet(spark, features_path)))
    )
    tuned = tune(train_df, grid)
    if tuned.model is not None:
        tables = _evaluate_on_test_set(tuned, train_df, test_df, output_path)
    else:
        n_test_positive = F.count_if(F.col("label") == 1).alias("n_test_positive")
        tables = {"metrics": test_df.agg(F.count("*").alias("n_test"), n_test_positive)}
    metrics_df = tables["metrics"].withColumn("n_train", F.lit(tuned.profile.n_rows))
    empty_df = local_table(spark, [], METRICS_SCHEMA)
    tables["metrics"] = empty_df.unionByName(metrics_df, allowMissingColumns=True)
    return write_tables(tables, output_path)["metrics"]


def _evaluate_on_test_set(
    tuned: Tuned, train_df: DataFrame, test_df: DataFrame, output_path: str
) -> dict[str, DataFrame]:
    """Write the tuned model's test scores and return the remaining output tables."""
    spark = train_df.sparkSession
    model = tuned.model
    best_params = tuned.validation.best

    def score_test_set() -> dict[str, DataFrame]:
        scores_df = write_table(
            model.score(test_df).select(
                "review_id", "label", "margin", "probability", "prediction"
            ),
            join_path(output_path, "test_scores"),
        )
        metrics_df = (
            roc.compute_metrics(scores_df)
            .withColumnsRenamed({"n_rows": "n_test", "n_positive": "n_test_positive"})
            .withColumns(
                {
                    "best_reg": F.lit(best_params.reg),
                    "best_l1_ratio": F.lit(best_params.l1_ratio),
                }
            )
        )
        return {
            "metrics": metrics_df,
            "reports/confusion_matrix": confusion_table(scores_df),
        }

    test_tables, roc_df = run_concurrently(
        spark, [score_test_set, lambda: roc.compute_roc_curve(model.score(train_df))]
    )
    return test_tables | {
        "model": model.to_table(spark),
        "reports/cross_validation": tuned.validation.to_table(spark),
        "reports/parameters": describe_fit(spark, model),
        "reports/training_roc": roc_df,
    }
