"""Score reviews with a pretrained linear classifier supplied as a table of feature weights.

The table has a unique ``feature`` and its ``weight``. A review has the feature ``intercept``, one
each of ``category=``, ``verified=``, ``votes=`` and ``words=`` followed by its value, and
``token=`` followed by each word of its cleaned body. Features missing from the table have weight 0.
"""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.parsing import is_full_match
from starsift.functions.statistics import sigmoid
from starsift.models.linear import with_weighted_sum
from starsift.operators.cleaning import get_scorable_reviews
from starsift.operators.encoding import ONE_HOT_BLOCKS
from starsift.operators.terms import with_tokens
from starsift.plans.joins import join_array_elements

# Maximum number of weights to broadcast to executors. Larger tables fall back to a join.
MAX_BROADCAST_WEIGHTS = 200_000


def _lookup_key(feature: Column) -> Column:
    """Return the bare token for token features; prefix others with ``#`` to avoid collisions."""
    is_token = is_full_match(feature, "token=[a-z0-9]+")
    prefixed = F.concat(F.lit("#"), feature)
    return F.when(is_token, F.substring_index(feature, "=", -1)).otherwise(prefixed)


def _review_lookup_keys() -> Column:
    one_hot_keys = [
        F.concat(F.lit(f"#{name}="), F.col(column).cast("string"))
        for name, column in ONE_HOT_BLOCKS.items()
    ]
    return F.concat(
        F.array_compact(F.array(F.lit("#intercept"), *one_hot_keys)), "tokens"
    )


class PretrainedClassifier:
    """Reads the weights once, then scores any number of tables or micro-batches."""

    def __init__(self, weights: DataFrame) -> None:
        self._table = weights.select(
            _lookup_key(F.col("feature")).alias("key"), "weight"
        )
        rows = self._table.take(MAX_BROADCAST_WEIGHTS + 1)
        self._counter = None
        if 0 < len(rows) <= MAX_BROADCAST_WEIGHTS:
            keys, self._weights = zip(*sorted(rows))
            self._counter = CountVectorizerModel.from_vocabulary(
                list(keys), "keys", "counts"
            )

    def score(self, reviews: DataFrame, *keep: str) -> DataFrame:
        """Return ``keep``, ``margin``, ``probability``, ``prediction`` per review with a body."""
        keyed_df = with_tokens(get_scorable_reviews(reviews)).select(
            *keep, _review_lookup_keys().alias("keys")
        )
        margin = F.col("margin")
        return self._with_margin(keyed_df).select(
            *keep,
            margin,
            sigmoid(margin).alias("probability"),
            (margin > 0).cast("double").alias("prediction"),
        )

    def _with_margin(self, keyed_df: DataFrame) -> DataFrame:
        if self._counter is None:
            margin = F.zeroifnull(F.sum("weight")).alias("margin")
            return join_array_elements(keyed_df, "keys", self._table, "key", margin)
        return with_weighted_sum(
            self._counter.transform(keyed_df), "counts", self._weights, "margin"
        )
