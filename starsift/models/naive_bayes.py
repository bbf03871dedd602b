"""Multinomial naive Bayes on hashed term counts: a baseline that trains in a single pass."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.vectors import from_ml
from starsift.models.linear import INTERCEPT, aggregate_per_feature, with_weighted_sum
from starsift.operators.terms import slot_count


@dataclass(frozen=True, eq=False)
class NaiveBayes:
    """A binary model: the prior log odds of label 1 and a log-likelihood ratio per hash slot."""

    prior_log_odds: float
    slot_log_odds: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "NaiveBayes":
        """Fit on ``label`` and ``term_counts`` with Laplace (add-one) smoothing.

        MLlib's estimator aggregates all counts for a label in one task and cannot score a label
        that is absent from the training data. This implementation aggregates by slot instead.
        """
        count, label = F.col("value"), F.col("label")
        totals = aggregate_per_feature(
            documents.select("label", from_ml(F.col("term_counts")).alias("features")),
            positive=F.sum(count * label),
            negative=F.sum(count * (1 - label)),
        )
        smoothed = (
            totals.reindex(range(INTERCEPT, slot_count(documents)), fill_value=0) + 1
        )
        n_rows = smoothed.loc[INTERCEPT]
        n_terms = smoothed.drop(INTERCEPT)
        likelihood = n_terms / n_terms.sum()
        slot_log_odds = np.log(likelihood.positive / likelihood.negative).to_numpy()
        return cls(math.log(n_rows.positive / n_rows.negative), slot_log_odds)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``prediction`` columns, predicting 1.0 when ``log_odds`` > 0."""
        log_odds = F.col("log_odds")
        return (
            with_weighted_sum(documents, "term_counts", self.slot_log_odds, "log_odds")
            .withColumn("log_odds", log_odds + self.prior_log_odds)
            .withColumn("prediction", (log_odds > 0).cast("double"))
        )
