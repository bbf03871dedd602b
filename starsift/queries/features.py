"""Feature engineering queries: category indexing, one-hot encoding and vector assembly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.vectors import explode_entries, from_ml
from starsift.jobs.featurize import assemble, featurize
from starsift.jobs.predict import prepare_scoring_documents
from starsift.operators.cleaning import clean, get_scorable_reviews, usable
from starsift.operators.drift import measure_drift
from starsift.operators.encoding import (
    BLOCKS,
    CATEGORY_BLOCKS,
    COUNT_BLOCKS,
    ONE_HOT_BLOCKS,
    CategoryEncoding,
    CountEncoding,
    Encodings,
    describe_features,
    index_by_frequency,
    stage_documents,
)
from starsift.plans.staging import checkpoint, scratch_path
from starsift.queries import inputs
from starsift.queries import sql_parts as sql
from starsift.sources.tables import read_parquet, write_table

# The ``numbered`` and ``widths`` CTEs fit the encodings on the usable reviews. ``positions``
# applies them to the ``encoded`` CTE, which the enclosing query must define.
_CATEGORY_INDEX_CTE = """
numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1
        AS INT) AS category_index
    FROM (
        SELECT 'product_category' AS column_name, product_category AS value, count(*) AS n_rows
        FROM usable GROUP BY product_category
        UNION ALL
        SELECT 'verified_purchase', verified_purchase, count(*)
        FROM usable GROUP BY verified_purchase)
    WHERE value IS NOT NULL)"""

_POSITION_CTES = f"""{_CATEGORY_INDEX_CTE},
widths AS (
    SELECT CAST(greatest(count(DISTINCT product_category) - 1, 0) AS INT) AS category_width,
        CAST(greatest(count(DISTINCT verified_purchase) - 1, 0) AS INT) AS verified_width,
        greatest(max(helpful_votes), 0) AS votes_width, greatest(max(word_count), 0) AS words_width
    FROM usable),
sized AS (SELECT *, fitted.* FROM (SELECT *, (SELECT widths FROM widths) AS fitted FROM encoded)),
positions AS (
    SELECT sized.*,
        nullif(c.category_index, category_width) AS category_position,
        nullif(v.category_index, verified_width) AS verified_position,
        CASE WHEN helpful_votes BETWEEN 0 AND votes_width - 1 THEN helpful_votes END
            AS votes_position,
        CASE WHEN word_count < words_width THEN word_count END AS words_position
    FROM sized
    LEFT JOIN numbered c ON c.column_name = 'product_category' AND c.value = product_category
    LEFT JOIN numbered v ON v.column_name = 'verified_purchase' AND v.value = verified_purchase)"""

_FEATURE_ENTRY_CTES = """
starts AS (
    SELECT *, CAST(category_width AS BIGINT) AS verified_start,
        verified_start + verified_width AS votes_start, votes_start + votes_width AS words_start,
        words_start + words_width AS text_start
    FROM positions),
entries AS (
    SELECT * FROM (
        SELECT doc, unnest(['category', 'verified', 'votes', 'words']) AS block,
            unnest([category_position, verified_start + verified_position,
                    votes_start + votes_position, words_start + words_position]) AS feature_index,
            CAST(1 AS DOUBLE) AS value
        FROM starts)
    WHERE feature_index IS NOT NULL
    UNION ALL
    SELECT doc, 'text', text_start + slot, tfidf FROM starts JOIN tfidf USING (doc))"""

_WITH_POSITIONS = f"{sql.WITH_USABLE}, encoded AS (FROM usable), {_POSITION_CTES}"
_WITH_FEATURE_ENTRIES = f"{sql.WITH_TERM_WEIGHTS}, encoded AS (FROM usable), {_POSITION_CTES}, {_FEATURE_ENTRY_CTES}"


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Index product categories and verified purchase flags by descending frequency."""
    return index_by_frequency(
        usable(inputs.reviews(spark, folder)), [*CATEGORY_BLOCKS.values()]
    )


INDEX_CATEGORIES_SQL = (
    f"{sql.WITH_USABLE}, {_CATEGORY_INDEX_CTE} SELECT * FROM numbered"
)


def _materialize_predictors(
    spark: SparkSession, folder: str, blocks: dict[str, str]
) -> DataFrame:
    """Checkpoint the predictor columns so the ``usable`` filter scans the review text only once."""
    return checkpoint(
        usable(inputs.reviews(spark, folder)).select("review_id", *blocks.values())
    )


def _encode_widths_and_positions(
    df: DataFrame, encoding: CategoryEncoding | CountEncoding
) -> DataFrame:
    columns = []
    for block, width in encoding.widths.items():
        columns += [F.lit(width).alias(f"{block}_width"), f"{block}_position"]
    return encoding.transform(df).select("review_id", *columns)


def one_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each review's category and verified flag as vector width and position."""
    predictors = _materialize_predictors(spark, folder, CATEGORY_BLOCKS)
    return _encode_widths_and_positions(predictors, CategoryEncoding.fit(predictors))


ONE_HOT_CATEGORIES_SQL = f"""{_WITH_POSITIONS}
SELECT review_id, category_width, category_position, verified_width, verified_position
FROM positions"""


def one_hot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each review's helpful votes and word count as vector width and position."""
    predictors = _materialize_predictors(spark, folder, COUNT_BLOCKS)
    return _encode_widths_and_positions(predictors, CountEncoding.fit(predictors))


ONE_HOT_COUNTS_SQL = f"""{_WITH_POSITIONS}
SELECT review_id, votes_width, votes_position, words_width, words_position FROM positions"""


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of each review's assembled feature vector."""
    documents = stage_documents(*inputs.load_corpus(spark, folder), "review_id")
    encodings = Encodings.fit(documents)
    n_features = F.lit(encodings.n_features).cast("long").alias("n_features")
    entries = encodings.entries(documents, "review_id")
    return entries.select("review_id", "block", "feature_index", "value", n_features)


ASSEMBLE_FEATURES_SQL = f"""{_WITH_FEATURE_ENTRIES}
SELECT review_id, block, feature_index, value, text_start + 262144 AS n_features
FROM starts JOIN entries USING (doc)"""


def feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's non-zero count, mean, stddev and maximum over all usable reviews."""
    documents = stage_documents(*inputs.load_corpus(spark, folder))
    return describe_features(
        Encodings.fit(documents).entries(documents), documents.count()
    )


FEATURE_STATISTICS_SQL = f"""{_WITH_FEATURE_ENTRIES}
SELECT feature_index, block, n_nonzero, total / n AS mean,
    sqrt({sql.ratio("greatest(squares - total * total / n, 0)", "n - 1")}) AS stddev, max_value
FROM (
    SELECT feature_index, block, count(*) AS n_nonzero, sum(value) AS total,
        sum(value * value) AS squares, max(value) AS max_value, (SELECT count(*) FROM usable) AS n
    FROM entries GROUP BY feature_index, block)"""


def featurize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Run the featurization job on the full cleaned archive and summarize each output row."""
    cleaned_path = scratch_path(spark, "cleaned")
    write_table(clean(inputs.reviews(spark, folder)), cleaned_path)
    output_path = scratch_path(spark, "featurized")
    features = featurize(
        spark, cleaned_path, output_path, inputs.stop_words(spark, folder), fraction=1
    )
    vectors = {block: from_ml(F.col(f"{block}_vector")) for block in BLOCKS}
    positions = [
        F.get(vectors[block]["indices"], 0).cast("int").alias(f"{block}_position")
        for block in ONE_HOT_BLOCKS
    ]
    weights = vectors["text"]["values"]
    return features.select(
        "review_id",
        "label",
        *positions,
        F.array_join("words_stemmed", " ").alias("words_stemmed"),
        F.array_size(F.array_remove(weights, 0.0)).alias("n_slots"),
        F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight).alias(
            "tfidf_sum"
        ),
    )


FEATURIZE_REVIEWS_SQL = f"""{_WITH_FEATURE_ENTRIES}
SELECT review_id, CAST(rating > 3 AS DOUBLE) AS label, category_position, verified_position,
    votes_position, words_position, coalesce(joined, '') AS words_stemmed,
    CAST(coalesce(slots, 0) AS INT) AS n_slots, coalesce(total, 0) AS tfidf_sum
FROM positions
LEFT JOIN (SELECT doc, string_agg(stem, ' ' ORDER BY place) AS joined FROM stems GROUP BY doc)
    USING (doc)
LEFT JOIN (SELECT doc, count(*) AS slots, sum(tfidf) AS total FROM tfidf GROUP BY doc)
    USING (doc)"""


def reread_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table, read it back, and return each review's non-zero vector entries."""
    examples = assemble(read_parquet(spark, inputs.write_feature_table(spark, folder)))
    entry = explode_entries(F.col("features")).alias("feature_index", "value")
    return examples.select("review_id", "label", entry).filter(F.col("value") != 0)


REREAD_FEATURES_SQL = f"""{_WITH_FEATURE_ENTRIES}
SELECT review_id, CAST(rating > 3 AS DOUBLE) AS label, feature_index, value
FROM usable JOIN entries USING (doc)"""


def featurize_new_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the archive's encodings, then load them to encode the review feed."""
    archive, stop_words = inputs.load_corpus(spark, folder)
    path = scratch_path(spark, "encodings")
    Encodings.fit(stage_documents(archive, stop_words)).save(path)
    encodings = Encodings.load(spark, path)
    documents = prepare_scoring_documents(
        inputs.read_unique_deliveries(spark, folder), stop_words, encodings
    )
    return encodings.entries(documents, "delivery_id")


FEATURIZE_NEW_REVIEWS_SQL = f"""{sql.WITH_USABLE},
encoded AS MATERIALIZED (
    SELECT -row_number() OVER () AS doc, *, {sql.WORD_COUNT} AS word_count
    FROM (SELECT DISTINCT * FROM review_feed) WHERE review_body IS NOT NULL),
{sql.words("(FROM usable UNION ALL BY NAME FROM encoded)")},
{sql.STEMS}, {sql.HASHES}, {sql.TERM_WEIGHTS}, {_POSITION_CTES}, {_FEATURE_ENTRY_CTES}
SELECT delivery_id, feature_index, block, value FROM encoded JOIN entries USING (doc)"""


def predictor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each predictor's drift from the archive to the feed to decide when to retrain."""
    archive, stop_words = inputs.load_corpus(spark, folder)
    return measure_drift(
        archive,
        get_scorable_reviews(inputs.read_unique_deliveries(spark, folder)),
        stop_words,
    )


_ONE_HOT_OBSERVATIONS = " UNION ALL ".join(
    f"SELECT is_feed, '{block}' AS predictor, CAST({column} AS VARCHAR) AS value FROM sides"
    for block, column in ONE_HOT_BLOCKS.items()
)

PREDICTOR_DRIFT_SQL = f"""
WITH sides AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, *, delivery_id IS NOT NULL AS is_feed,
        {sql.WORD_COUNT} AS word_count
    FROM (FROM reviews WHERE {sql.IS_COMPLETE} AND {sql.RATING} IS NOT NULL
        UNION ALL BY NAME SELECT DISTINCT * FROM review_feed WHERE review_body IS NOT NULL)),
{sql.words("sides")}, {sql.STEMS},
counts AS (
    SELECT predictor, count(*) FILTER (NOT is_feed) AS before, count(*) FILTER (is_feed) AS now,
        abs({sql.ratio("before", "sum(before) OVER (PARTITION BY predictor)")}
            - {sql.ratio("now", "sum(now) OVER (PARTITION BY predictor)")}) AS gap
    FROM ({_ONE_HOT_OBSERVATIONS}
        UNION ALL SELECT is_feed, 'text', stem FROM stems JOIN sides USING (doc))
    GROUP BY predictor, value)
SELECT predictor, CAST(coalesce(sum(before), 0) AS BIGINT) AS n_archive,
    CAST(coalesce(sum(now), 0) AS BIGINT) AS n_feed, count(*) FILTER (before = 0) AS n_new_values,
    {sql.ratio("coalesce(sum(now) FILTER (before = 0), 0)", "n_feed")} AS new_share,
    sum(gap) / 2 AS distance
FROM (SELECT unnest({list(BLOCKS)}) AS predictor) LEFT JOIN counts USING (predictor)
GROUP BY predictor"""
