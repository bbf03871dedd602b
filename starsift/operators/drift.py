"""Measure drift in the classifier's predictors between the archive and newer reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.encoding import BLOCKS, ONE_HOT_BLOCKS
from starsift.operators.terms import with_stems
from starsift.plans.staging import stage
from starsift.sources.tables import local_table


def _unpivot_predictors(cleaned_df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Unpivot each review to ``predictor``/``value`` strings, one row per column and per stem."""
    columns = F.array(*(F.col(name).cast("string") for name in ONE_HOT_BLOCKS.values()))
    values = F.posexplode_outer(F.concat(columns, "words_stemmed")).alias(
        "place", "value"
    )
    predictor = F.lit(list(BLOCKS))[F.least("place", F.lit(len(ONE_HOT_BLOCKS)))]
    exploded_df = with_stems(cleaned_df, stop_words).select(values)
    return exploded_df.select(predictor.alias("predictor"), "value")


def measure_drift(
    archive: DataFrame, feed: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Compare value distributions in two tables of cleaned reviews, with one row per predictor.

    ``n_new_values`` counts values found only in the feed; ``new_share`` is their share of its
    observations. ``distance`` is the total variation distance: 0 for identical distributions, 1 for
    disjoint ones, and null if either table has no observations. Values are compared exactly, and
    null counts as a value.
    """
    unpivoted_dfs = (
        _unpivot_predictors(df, stop_words).withColumn("is_feed", F.lit(is_feed))
        for df, is_feed in ((archive, False), (feed, True))
    )
    counts = stage(
        DataFrame.union(*unpivoted_dfs)
        .groupBy("predictor", "value")
        .agg(
            F.count_if(~F.col("is_feed")).alias("old"),
            F.count_if("is_feed").alias("new"),
        )
    )
    sums = {
        row[0]: row[1:]
        for row in counts.groupBy("predictor").sum("old", "new").collect()
    }
    totals = local_table(
        archive.sparkSession,
        [(block, *sums.get(block, (0, 0))) for block in BLOCKS],
        "predictor string, n_archive long, n_feed long",
    )
    is_unseen = (F.col("old") == 0) & (F.col("new") > 0)
    share_diff = F.abs(F.try_divide("old", "n_archive") - F.try_divide("new", "n_feed"))
    # A zero-count row keeps a predictor in the result even if neither table has observations.
    zero_counts = totals.select("predictor", F.lit(0), F.lit(0))
    return (
        counts.drop("value")
        .union(zero_counts)
        .join(F.broadcast(totals), "predictor")
        .groupBy(*totals.columns)
        .agg(
            F.count_if(is_unseen).alias("n_new_values"),
            F.try_divide(F.sum(F.col("new") * is_unseen.cast("int")), "n_feed").alias(
                "new_share"
            ),
            (F.sum(share_diff) / 2).alias("distance"),
        )
    )
