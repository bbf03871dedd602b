"""Evaluation metrics for the classifiers in the score log."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import error_analysis, evaluation, roc, roc_sketches
from starsift.queries import inputs
from starsift.queries import sql_parts as sql

_MODEL_GROUP_KEYS = ["model_name"]


def _ranked_sql(source: str, partition_by: str) -> str:
    """Build a subquery adding each row's mean rank by probability, used for Mann-Whitney U."""
    return f"""(
    SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY probability)
        + (count(*) OVER (PARTITION BY {partition_by}, probability) - 1) / 2 AS mean_rank
    FROM {source})"""


_AUC_EXPR = sql.ratio(
    "sum(mean_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2",
    "n_positive * (count(*) - n_positive)",
)

_WITH_STEPS = f"""{sql.with_valid_scores()},
steps AS (
    SELECT DISTINCT model_name, probability AS threshold,
        count(*) FILTER (positive) OVER from_top AS hits,
        count(*) FILTER (NOT positive) OVER from_top AS misses,
        count(*) FILTER (positive) OVER whole AS n_positive,
        count(*) FILTER (NOT positive) OVER whole AS n_negative
    FROM judged
    WINDOW whole AS (PARTITION BY model_name),
        from_top AS (PARTITION BY model_name ORDER BY probability DESC))"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confusion matrix for each model."""
    return evaluation.confusion_table(inputs.scores(spark, folder), _MODEL_GROUP_KEYS)


CONFUSION_MATRIX_SQL = f"""{sql.with_valid_scores()}
SELECT model_name, CAST(unnest([0, 1]) AS DOUBLE) AS label, unnest([tn, fn]) AS pred_0,
    unnest([fp, tp]) AS pred_1
FROM (SELECT model_name, {sql.CONFUSION_COUNTS} FROM judged GROUP BY model_name)"""


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's accuracy, plus precision, recall and F1 for the positive class."""
    return evaluation.compute_classification_metrics(
        inputs.scores(spark, folder), _MODEL_GROUP_KEYS
    )


CLASSIFICATION_METRICS_SQL = f"""{sql.with_valid_scores()}
SELECT *, {sql.ACCURACY} AS accuracy, {sql.PRECISION} AS precision, {sql.RECALL} AS recall,
    {sql.F1} AS f1
FROM (SELECT model_name, count(*) AS n_rows, {sql.CONFUSION_COUNTS} FROM judged GROUP BY ALL)"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return roc.compute_auc(inputs.scores(spark, folder), _MODEL_GROUP_KEYS)


ROC_AUC_SQL = f"""{sql.with_valid_scores()}
SELECT model_name, count(*) FILTER (positive) AS n_positive,
    count(*) FILTER (NOT positive) AS n_negative, {_AUC_EXPR} AS auc
FROM {_ranked_sql("judged", "model_name")} GROUP BY model_name"""


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's false positive and true positive rates at every distinct score."""
    return roc.compute_roc_curve(inputs.scores(spark, folder), _MODEL_GROUP_KEYS)


ROC_CURVE_SQL = f"""{_WITH_STEPS}
SELECT model_name, threshold, {sql.ratio("misses", "n_negative")} AS fpr,
    {sql.ratio("hits", "n_positive")} AS tpr
FROM (FROM steps UNION SELECT model_name, NULL, 0, 0, n_positive, n_negative FROM steps)"""


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002, without sorting or shuffling its scores."""
    return roc_sketches.estimate_auc(inputs.scores(spark, folder), _MODEL_GROUP_KEYS)


def approx_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each model's ROC curve with about 1,000 points for plotting."""
    return roc_sketches.approximate_roc_curve(
        inputs.scores(spark, folder), _MODEL_GROUP_KEYS
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's precision, recall and F1 at decision thresholds in steps of 1%."""
    return evaluation.sweep_thresholds(inputs.scores(spark, folder), _MODEL_GROUP_KEYS)


THRESHOLD_SWEEP_SQL = f"""{sql.with_valid_scores()},
decisions AS (
    SELECT *, probability > threshold_percent / 100 AS predicted
    FROM (SELECT *, CAST(unnest(range(101)) AS INT) AS threshold_percent FROM judged))
SELECT *, {sql.PRECISION} AS precision, {sql.RECALL} AS recall, {sql.F1} AS f1
FROM (
    SELECT model_name, threshold_percent,
        count(*) FILTER (positive AND predicted) AS tp,
        count(*) FILTER (NOT positive AND predicted) AS fp,
        count(*) FILTER (positive AND NOT predicted) AS fn,
        count(*) FILTER (NOT positive AND NOT predicted) AS tn
    FROM decisions GROUP BY ALL)"""


def threshold_for_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Find each model's highest-recall threshold for precision targets of 90%, 95% and 99%."""
    return roc.thresholds_for_precision(inputs.scores(spark, folder), _MODEL_GROUP_KEYS)


THRESHOLD_FOR_PRECISION_SQL = f"""{_WITH_STEPS},
chosen AS (
    SELECT model_name, target_percent,
        min(threshold) FILTER (100 * hits >= target_percent * (hits + misses)) AS threshold
    FROM (SELECT *, unnest([90, 95, 99]) AS target_percent FROM steps) GROUP BY ALL)
SELECT model_name, target_percent, threshold, hits + misses AS n_selected,
    hits / (hits + misses) AS precision, hits / n_positive AS recall
FROM chosen LEFT JOIN steps USING (model_name, threshold)"""


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's mean predicted probability with the observed positive rate per bin."""
    return evaluation.compute_calibration(
        inputs.scores(spark, folder), _MODEL_GROUP_KEYS
    )


SCORE_CALIBRATION_SQL = f"""{sql.with_valid_scores()}
SELECT model_name, CAST(least(floor(10 * probability), 9) AS INT) AS score_bin, count(*) AS n_rows,
    avg(probability) AS mean_probability, avg(CAST(positive AS INT)) AS positive_share
FROM judged GROUP BY ALL"""


def metrics_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's accuracy, precision, recall and ROC AUC by product category."""
    metrics = error_analysis.compute_metrics_by_column(
        inputs.scores(spark, folder), inputs.reviews(spark, folder)
    )
    metric_columns = ["accuracy", "precision", "recall", "auc"]
    return metrics.select(
        "model_name", "product_category", "n_rows", "n_positive", *metric_columns
    )


METRICS_BY_CATEGORY_SQL = f"""{sql.with_valid_scores()},
placed AS (
    FROM judged
    LEFT JOIN (SELECT DISTINCT review_id, product_category FROM reviews) USING (review_id))
SELECT model_name, product_category, n_rows, n_positive, {sql.ACCURACY} AS accuracy,
    {sql.PRECISION} AS precision, {sql.RECALL} AS recall, auc
FROM (
    SELECT model_name, product_category, count(*) AS n_rows,
        count(*) FILTER (positive) AS n_positive, {sql.CONFUSION_COUNTS}, {_AUC_EXPR} AS auc
    FROM {_ranked_sql("placed", "model_name, product_category")}
    GROUP BY model_name, product_category)"""


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Count correct and incorrect predictions for each model pair on the reviews both scored."""
    return error_analysis.compare_models_pairwise(inputs.scores(spark, folder))


COMPARE_MODELS_SQL = f"""{sql.with_valid_scores()},
verdicts AS (
    SELECT model_name, review_id, (probability > 0.5) = positive AS correct FROM judged
    QUALIFY row_number() OVER (
        PARTITION BY model_name, review_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_reviews,
    count(*) FILTER (a.correct AND b.correct) AS both_right,
    count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
    count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
    count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong
FROM verdicts a JOIN verdicts b ON a.review_id = b.review_id AND a.model_name < b.model_name
GROUP BY ALL"""


def worst_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's 20 most confident errors of each type (FP and FN), with review text."""
    reviews = inputs.reviews(spark, folder)
    return error_analysis.get_most_confident_errors(
        inputs.scores(spark, folder), reviews
    )


WORST_ERRORS_SQL = f"""{sql.with_valid_scores("(SELECT DISTINCT * FROM score_log)")},
errors AS (
    SELECT model_name,
        CASE WHEN positive THEN 'false_negative' ELSE 'false_positive' END AS error_kind,
        CAST(row_number() OVER (
            PARTITION BY model_name, positive
            ORDER BY CASE WHEN positive THEN probability ELSE -probability END, score_id) AS INT)
            AS error_rank,
        score_id, review_id, star_rating, probability
    FROM judged WHERE (probability > 0.5) <> positive QUALIFY error_rank <= 20)
SELECT errors.*, review_body
FROM errors LEFT JOIN (SELECT DISTINCT review_id, review_body FROM reviews) USING (review_id)"""
