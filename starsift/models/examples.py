"""Training example preparation and the feature statistics used by the solvers.

An *example* is a row with a 0/1 ``label`` and a sparse ``features`` vector.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.vectors import (
    to_ml_struct,
    lookup_feature_positions,
    reindex_vector,
)
from starsift.models.linear import INTERCEPT, aggregate_per_feature
from starsift.operators.encoding import Encodings, stage_documents
from starsift.operators.sampling import with_split
from starsift.operators.terms import N_SLOTS
from starsift.plans.joins import join_array_elements
from starsift.plans.shipping import register_pickle_by_value
from starsift.plans.staging import Workspace, stage

register_pickle_by_value(__name__)

EXAMPLE_COLUMNS = ("review_id", "star_rating", "label")

# Feature selections up to this index are inlined in the plan as a bitmap. Larger ones use a join.
MAX_INLINE_FEATURE_INDEX = 2**23


def stage_examples(
    reviews: DataFrame, stop_words: DataFrame, n_slots: int = N_SLOTS
) -> tuple[DataFrame, Encodings]:
    """Fit the encodings on all usable reviews and stage them as examples with split and fold."""
    with Workspace(reviews.sparkSession) as workspace:
        return encode_examples(
            stage_documents(
                reviews,
                stop_words,
                *EXAMPLE_COLUMNS,
                n_slots=n_slots,
                store=workspace.stage
            )
        )


def encode_examples(documents: DataFrame) -> tuple[DataFrame, Encodings]:
    """Fit the encodings on already staged documents and stage the resulting examples."""
    encodings = Encodings.fit(documents)
    examples = encodings.transform(documents).select(*EXAMPLE_COLUMNS, "features")
    return stage(with_split(examples)), encodings


def compute_feature_moments(
    examples: DataFrame, n_folds: int | None = None
) -> pd.DataFrame:
    """Compute mergeable per-feature statistics in a single pass.

    If ``n_folds`` is set, they are computed per ``fold``, which is returned in the ``part`` column.
    """
    value = F.col("value")
    return aggregate_per_feature(
        examples,
        "fold" if n_folds else None,
        n_folds or 1,
        n_set=F.count("*"),
        mean_when_set=F.avg(value),
        variance_when_set=F.var_pop(value),
        smallest=F.min(value),
        largest=F.max(value),
        sum_when_positive=F.sum(value * F.col("label")),
        sum_of_sizes=F.sum(F.abs(value)),
    )


def merge_moments(*parts: pd.DataFrame) -> pd.DataFrame:
    """Merge partial results of ``compute_feature_moments`` into one row per feature."""

    def sum_by_feature(values: pd.Series) -> pd.Series:
        return values.groupby(level=0).sum()

    moments = pd.concat(parts)
    by_feature = moments.groupby(level=0)
    merged = by_feature[["n_set", "sum_when_positive", "sum_of_sizes"]].sum()
    merged["smallest"], merged["largest"] = (
        by_feature.smallest.min(),
        by_feature.largest.max(),
    )
    merged["mean_when_set"] = (
        sum_by_feature(moments.n_set * moments.mean_when_set) / merged.n_set
    )
    mean_delta = moments.mean_when_set - merged.mean_when_set.reindex(moments.index)
    squared_deviations = moments.n_set * (moments.variance_when_set + mean_delta**2)
    merged["variance_when_set"] = sum_by_feature(squared_deviations) / merged.n_set
    return merged


@dataclass(frozen=True)
class FeatureProfile:
    """Summary statistics for the non-constant features in a set of examples.

    ``varying`` is indexed by ascending feature index and has these columns:

    * ``n_set``: the number of examples in which the feature is non-zero.
    * ``mean`` and ``stddev``: its mean and sample standard deviation.
    * ``signal``: the absolute log loss gradient for the standardized feature at the intercept-only
      model. This equals its absolute covariance with the label.
    * ``max_signal``: an upper bound on that gradient for any model, since no residual exceeds 1.
    """

    n_rows: int
    n_positive: int
    varying: pd.DataFrame

    @classmethod
    def of(cls, examples: DataFrame) -> "FeatureProfile":
        """Profile the examples in one pass."""
        return cls.merging(compute_feature_moments(examples))

    @classmethod
    def merging(cls, moments: pd.DataFrame) -> "FeatureProfile":
        """Build a profile by merging partial results of ``compute_feature_moments``."""
        stats = merge_moments(moments)
        n = int(stats.n_set.get(INTERCEPT, 0))
        n_positive = int(stats.sum_when_positive.get(INTERCEPT, 0))
        stats = stats[(stats.n_set < n) | (stats.smallest < stats.largest)]
        zero_fraction = (n - stats.n_set) / n
        squared_deviations = stats.n_set * (
            stats.variance_when_set + stats.mean_when_set**2 * zero_fraction
        )
        stddev = np.sqrt(squared_deviations / (n - 1))
        covariance = (
            stats.sum_when_positive - stats.n_set * stats.mean_when_set * n_positive / n
        ) / n
        varying = {
            "n_set": stats.n_set,
            "mean": stats.n_set * stats.mean_when_set / n,
            "stddev": stddev,
            "signal": covariance.abs() / stddev,
            "max_signal": stats.sum_of_sizes / n / stddev,
        }
        return cls(n, n_positive, pd.DataFrame(varying))

    @property
    def features(self) -> np.ndarray:
        """The indices of the non-constant features."""
        return self.varying.index.to_numpy()

    @property
    def has_both_labels(self) -> bool:
        """Whether the examples include both positive and negative labels."""
        return 0 < self.n_positive < self.n_rows

    def without(self, span: range) -> "FeatureProfile":
        """Return a profile excluding the features whose indices are in ``span``."""
        outside_span = (self.features < span.start) | (self.features >= span.stop)
        return replace(self, varying=self.varying[outside_span])

    def viable_under(self, l1_strength: float) -> "FeatureProfile":
        """Return a profile excluding features that the L1 penalty is guaranteed to zero out."""
        return replace(
            self, varying=self.varying[self.varying.max_signal > l1_strength]
        )

    def strongest(self, n: int) -> "FeatureProfile":
        """Return a profile of the ``n`` features most correlated with the label."""
        return replace(self, varying=self.varying.nlargest(n, "signal").sort_index())


def stage_for_mllib(
    examples: DataFrame,
    features: np.ndarray,
    keep: Sequence[str] = (),
    store: Callable[[DataFrame, StructType], DataFrame] = stage,
) -> DataFrame:
    """Stage the ``keep`` columns, the label and an MLlib vector of ``features``, reindexed from 0.

    Dropping the other features, which would get zero weight anyway, keeps them out of every
    coefficient broadcast and every task's gradient.
    """
    df = examples.select(*keep, "label", "features", "features.indices")
    if features.max(initial=0) <= MAX_INLINE_FEATURE_INDEX:
        indexed_df = df.withColumn(
            "places", lookup_feature_positions(F.col("indices"), features)
        )
    else:
        index_mapping = pa.table(
            {"feature": features, "place": np.arange(len(features))}
        )
        lookup_df = examples.sparkSession.createDataFrame(index_mapping)
        new_indices = F.sort_array(F.collect_list(F.struct("position", "place")))[
            "place"
        ]
        indexed_df = join_array_elements(
            df, "indices", lookup_df, "feature", new_indices.alias("places")
        )
        indexed_df = indexed_df.withColumn("places", F.coalesce("places", "indices"))
    reindexed = reindex_vector(F.col("features"), F.col("places"), len(features))
    schema = StructType([*examples.select(*keep, "label").schema]).add(
        "features", VectorUDT()
    )
    return store(
        indexed_df.select(*keep, "label", to_ml_struct(reindexed).alias("features")),
        schema,
    )
