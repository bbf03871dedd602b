"""Scoring and persistence for linear classifiers over sparse feature vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.statistics import predicted_label, sigmoid
from starsift.functions.vectors import dot_products

# Sentinel feature index that represents the intercept in tables.
INTERCEPT = -1

# Cap the model size, since coefficients are held in memory and sent to every executor.
MAX_MODEL_FEATURES = 10_000_000


def aggregate_per_feature(
    examples: DataFrame,
    group_col: str | None = None,
    n_groups: int = 1,
    **aggregates: Column,
) -> pd.DataFrame:
    """Aggregate the ``label`` and ``value`` of non-zero entries by feature and ``group_col``.

    The result is indexed by ascending feature index, with the group in the ``part`` column. The
    intercept is included as a feature that is 1 in every row, which provides the row count.
    """
    entries = F.arrays_zip(
        F.array_append("features.indices", INTERCEPT),
        F.array_append("features.values", 1.0),
    )
    entry = F.inline(entries).alias("feature_index", "value")
    return _collect_per_feature(
        examples.withColumn("part", F.col(group_col) if group_col else F.lit(0))
        .select("label", "part", entry)
        .where(F.col("value") != 0)
        .groupBy("feature_index", "part")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items())),
        n_groups,
    )


def _collect_per_feature(df: DataFrame, rows_per_feature: int = 1) -> pd.DataFrame:
    arrow_table = df.limit(rows_per_feature * MAX_MODEL_FEATURES + 1).toArrow()
    if len(arrow_table["feature_index"].unique()) > MAX_MODEL_FEATURES:
        raise ValueError(
            f"over {MAX_MODEL_FEATURES:,} features are in use; hash into fewer slots"
        )
    return arrow_table.to_pandas().set_index("feature_index").sort_index()


@dataclass(frozen=True, eq=False)
class LinearModel:
    """An intercept and sparse coefficients sorted by feature index. Omitted features have weight 0.

    A newly fitted model also records its training ``parameters``, keyed by MLlib parameter name.
    """

    features: np.ndarray
    coefficients: np.ndarray
    intercept: float
    parameters: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def constant(cls, intercept: float, **parameters: object) -> "LinearModel":
        """Create an intercept-only model."""
        return cls(np.zeros(0, np.int64), np.zeros(0), intercept, parameters)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` columns computed from ``features``."""
        return (
            df.withColumn("margin", margins([self])[0])
            .withColumn("probability", sigmoid(F.col("margin")))
            .withColumn("prediction", predicted_label(F.col("probability")))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame of ``feature_index`` and ``coefficient``."""
        columns = {
            "feature_index": pa.array(np.append(INTERCEPT, self.features), pa.int64()),
            "coefficient": np.append(self.intercept, self.coefficients),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        """Load a model from a DataFrame produced by ``to_table``."""
        coefficients = _collect_per_feature(df).coefficient
        weights = coefficients.drop(INTERCEPT)
        return cls(
            weights.index.to_numpy(), weights.to_numpy(), float(coefficients[INTERCEPT])
        )


def margins(models: Sequence[LinearModel]) -> Column:
    """Return an array column of each model's margin, computed in one pass over ``features``."""
    features = reduce(np.union1d, (model.features for model in models))
    weights = np.zeros((len(models), len(features)))
    for row, model in zip(weights, models):
        row[np.searchsorted(features, model.features)] = model.coefficients
    intercepts = np.array([model.intercept for model in models])
    return dot_products(F.col("features"), features, weights, intercepts)


def with_weighted_sum(
    df: DataFrame, vector_col: str, weights: Sequence[float], output_col: str
) -> DataFrame:
    """Add the dot product of an MLlib vector column and dense ``weights``, computed in the JVM."""
    weighted_df = ElementwiseProduct(
        scalingVec=DenseVector(weights), inputCol=vector_col, outputCol=output_col
    ).transform(df)
    products = F.unwrap_udt(output_col)["values"]
    return weighted_df.withColumn(
        output_col, F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    )
