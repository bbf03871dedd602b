"""Write the review archive in sorted or partitioned layouts for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.cleaning import clean
from starsift.plans.ordering import write_sorted
from starsift.sources.tables import write_table


def write_sorted_by_date(reviews: DataFrame, output: str) -> DataFrame:
    """Write all reviews to a new directory, globally sorted by date and id in file name order."""
    return write_sorted(reviews, ["review_date", "review_id"], output)


def write_cleaned_reviews(
    reviews: DataFrame, output: str, by_year: bool = False
) -> DataFrame:
    """Write cleaned reviews to a new directory. ``by_year`` partitions by year to allow pruning."""
    if not by_year:
        return write_table(clean(reviews), output)
    with_year = reviews.withColumn("review_year", F.year("review_date"))
    return write_table(
        clean(with_year, keep=["review_year"]), output, partition_by=["review_year"]
    )
