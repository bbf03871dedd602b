"""Test report queries on small synthetic datasets against hand-calculated expected values."""

import datetime
from math import log, sqrt

import pytest

from starsift.queries import (
    classifiers,
    features,
    files,
    metrics,
    profiles,
    steps,
    text,
)
from starsift.schema import REVIEW_HEADER
from tests import made_up, plain
from tests.comparing import assert_same_rows
from tests.made_up import delivery, score

OLD = datetime.date(2004, 12, 31)
MAY = datetime.date(2014, 5, 6)
JUNE = datetime.date(2014, 6, 1)

COLUMNS = (
    "review_id product_category product_parent product_id customer_id star_rating helpful_votes "
    "verified_purchase review_body review_date"
).split()
# B is duplicated. E has an unparseable rating and F has a null body, leaving five valid rows.
ROWS = [
    ("A", "Toys", 10, "P1", 1, "5", 2, "Y", "good good toy", MAY),
    ("B", "Toys", 10, "P2", 1, "3", 0, "N", "bad toy", MAY),
    ("B", "Toys", 10, "P2", 1, "3", 0, "N", "bad toy", MAY),
    ("C", None, 10, None, 2, "4.0", 2, None, "good 😀", MAY),
    ("D", None, 11, "P3", None, " 1", None, "Y", "42", OLD),
    ("E", "Toys", 12, "P4", 3, "N", 0, "Y", "é", JUNE),
    ("F", "Toys", 12, "P4", 3, "5", 0, "Y", None, JUNE),
]

# Score 1 is duplicated, and scores 6 and 7 cannot be evaluated. Model n scores review B twice.
SCORES = [
    score(1, 0.9, 5, "m", "A"),
    score(1, 0.9, 5, "m", "A"),
    score(2, 0.57, 3, "m", "B"),
    score(3, 0.57, 4, "m", "C"),
    score(4, 0.5, 5, "m", "unknown"),
    score(5, 0.1, 1, "m", "D"),
    score(6, float("nan"), 5, "m", "A"),
    score(7, 0.3, None, "m", "A"),
    score(8, 1.0, 1, "n", "B"),
    score(8, 1.0, 1, "n", "B"),
    score(9, 1.0, 2, "n", "D"),
    score(10, 0.2, 3, "n", "B", hours=1),
]

FILES = {"a": ["", REVIEW_HEADER, "x", " \t", "x"], "b": ["other header"], "c": [" "]}


@pytest.fixture(scope="module")
def run(spark, small_tables, tmp_path_factory):
    lines = [(name, line) for name, file_lines in FILES.items() for line in file_lines]
    overrides = {
        "product_category": "Toys",
        "helpful_votes": 9,
        "review_body": "good kettles",
    }
    data_dir = made_up.write_tables(
        small_tables,
        tmp_path_factory.mktemp("worked"),
        keep_rows=False,
        reviews=[made_up.review(**dict(zip(COLUMNS, row))) for row in ROWS],
        review_feed=[
            delivery(1, **overrides),
            delivery(1, **overrides),
            delivery(2, review_body=None),
        ],
        score_log=SCORES,
        review_lines=[
            {"line_id": line_id, "file_name": name, "line_text": line}
            for line_id, (name, line) in enumerate(lines)
        ],
        file_manifest=[{"file_name": name} for name in ("a", "a", "b", "A", None)],
    )
    return lambda query: query(spark, data_dir)


def test_product_summary_breaks_vote_ties_by_lowest_review_id(run):
    assert_same_rows(
        run(profiles.product_summary),
        [
            (10, 4, 2, 2, 3.75, 0.5, MAY, MAY, "A"),
            (11, 1, 1, 0, 1.0, 0.0, OLD, OLD, "D"),
        ],
    )


def test_customer_summary_treats_null_flag_as_unverified(run):
    assert_same_rows(
        run(profiles.customer_summary),
        [(1, 3, 1, 1, 11 / 3, 1 / 3, 2, MAY, MAY), (2, 1, 1, 0, 4.0, 0.0, 2, MAY, MAY)],
    )


def test_monthly_share_includes_null_category(run):
    assert_same_rows(
        run(profiles.category_monthly_trend),
        [
            ("Toys", "2014-05", 3, 0.75, 11 / 3),
            (None, "2014-05", 1, 0.25, 4.0),
            ("Toys", "2014-06", 1, 1.0, None),
        ],
    )


def test_ratings_by_year_parses_decimal_and_padded_ratings(run):
    expected = [(2004, 1, 0, 0, 0, 0, 0), (2014, 0, 0, 2, 1, 1, 1)]
    assert_same_rows(run(profiles.ratings_by_year), expected)


def test_pivot_fills_empty_cells_with_zero(run):
    assert_same_rows(
        run(steps.stars_by_category), [("Toys", 0, 0, 2, 0, 1), (None, 1, 0, 0, 1, 0)]
    )


def test_label_balance_treats_three_stars_as_negative(run):
    assert_same_rows(
        run(profiles.label_balance),
        [
            ("all", None, 5, 2, 0.4, 3.2),
            ("product_category", "Toys", 3, 1, 1 / 3, 11 / 3),
            ("product_category", None, 2, 1, 0.5, 2.5),
            ("verified_purchase", "Y", 2, 1, 0.5, 3.0),
            ("verified_purchase", "N", 2, 0, 0.0, 3.0),
            ("verified_purchase", None, 1, 1, 1.0, 4.0),
            ("vine", "N", 5, 2, 0.4, 3.2),
        ],
    )


def test_non_ascii_audit_counts_emoji_as_one_character(run):
    assert_same_rows(
        run(profiles.non_ascii_audit),
        [
            ("US", "review_body", 6, 2, 1, 36, 2),
            ("US", "review_headline", 7, 0, 0, 28, 0),
        ],
    )


def test_text_summary_orders_by_code_point_and_limits_quartiles_to_numeric_values(run):
    assert_same_rows(
        run(profiles.text_summary),
        [
            ("review_body", 6, "42", 42.0, 42.0, 42.0, "é"),
            ("clean_review_body", 6, "", 42.0, 42.0, 42.0, "good good toy"),
            ("review_headline", 7, "Fine", None, None, None, "Fine"),
            ("clean_review_headline", 7, "Fine", None, None, None, "Fine"),
        ],
    )


def test_correlation_is_null_for_single_row_category(run):
    expected = [("Toys", 3, 1.0, 1.0, 1.0), (None, 1, None, None, None)]
    assert_same_rows(run(profiles.correlation_by_category), expected)


def test_top_terms_weight_term_frequency_by_global_idf(run):
    assert_same_rows(
        run(text.top_terms_by_category),
        [
            ("Toys", 1, "bad", 2, 2, 2 * log(2)),
            ("Toys", 2, "good", 2, 2, 2 * log(2)),
            ("Toys", 3, "toy", 3, 3, 3 * log(1.5)),
            (None, 1, "42", 1, 1, log(3)),
            (None, 2, "good", 1, 2, log(2)),
        ],
    )


def test_term_label_odds_counts_each_term_once_per_review(run):
    assert_same_rows(
        run(text.term_label_odds),
        [
            ("good", 2, 0, 12.0),
            ("toy", 1, 2, 2 / 3),
            ("bad", 0, 2, 2 / 9),
            ("42", 0, 1, 0.5),
        ],
    )


def test_two_stems_collide_only_at_smallest_vector_size(spark, small_tables, tmp_path):
    def collides_only_at_4096(term: str) -> bool:
        return (plain.slot(term) - plain.slot("good")) % 8192 == 4096

    colliding_term = next(filter(collides_only_at_4096, map(str, range(10**6))))
    reviews = [made_up.review(review_body=f"good good {colliding_term} bad")]
    data_dir = made_up.write_tables(
        small_tables, tmp_path, keep_rows=False, reviews=reviews
    )
    no_collisions = [
        (size, 3, 3, 0, 0, 0.0) for size in (16384, 65536, 262144, 1048576)
    ]
    assert_same_rows(
        text.hash_collisions(spark, data_dir),
        [(4096, 3, 2, 1, 2, 0.75), *no_collisions],
    )


def test_feature_statistics_include_zero_values(run):
    """The feature blocks have sizes 0, 1, 2 and 3, and "good" hashes to index 113432."""
    assert_same_rows(
        run(features.feature_statistics).filter(
            "block != 'text' OR feature_index = 6 + 113432"
        ),
        [
            (0, "verified", 2, 0.4, sqrt(0.3), 1.0),
            (1, "votes", 2, 0.4, sqrt(0.3), 1.0),
            (4, "words", 1, 0.2, sqrt(0.2), 1.0),
            (5, "words", 3, 0.6, sqrt(0.3), 1.0),
            (113438, "text", 2, 0.6 * log(2), sqrt(0.8) * log(2), 2 * log(2)),
        ],
    )


def test_predictor_drift_deduplicates_deliveries_and_counts_null_as_a_value(run):
    assert_same_rows(
        run(features.predictor_drift),
        [
            ("category", 5, 1, 0, 0.0, 0.4),
            ("verified", 5, 1, 0, 0.0, 0.6),
            ("votes", 5, 1, 1, 1.0, 1.0),
            ("words", 5, 1, 0, 0.0, 0.4),
            ("text", 9, 2, 1, 0.5, 2 / 3),
        ],
    )


def test_naive_bayes_adds_term_log_likelihood_ratios_to_prior(
    spark, small_tables, tmp_path
):
    review_ids = [f"R{n}" for n in range(30)]
    train_ids = [
        review_id for review_id in review_ids if plain.draw("split42", review_id) < 0.7
    ]
    test_ids = [review_id for review_id in review_ids if review_id not in train_ids]
    samples = [
        ("5", "good good"),
        ("4", "good"),
        ("1", "bad"),
        ("5", "good new"),
        ("2", ""),
    ]
    reviews = [
        made_up.review(review_id, star_rating=stars, review_body=body)
        for review_id, (stars, body) in zip(train_ids[:3] + test_ids, samples)
    ]
    data_dir = made_up.write_tables(
        small_tables, tmp_path, keep_rows=False, reviews=reviews
    )
    assert_same_rows(
        classifiers.naive_bayes_classifier(spark, data_dir),
        [
            (test_ids[0], 1.0, log(1.5 * 4 * (262145 / 262147) ** 2), 1.0),
            (test_ids[1], 0.0, log(1.5), 1.0),
        ],
    )


def test_threshold_sweep_treats_score_equal_to_threshold_as_negative(run):
    sweep_df = run(metrics.threshold_sweep).filter("model_name = 'm'")
    assert sweep_df.count() == 101
    assert_same_rows(
        sweep_df.filter("threshold_percent IN (49, 56, 57, 90)"),
        [
            ("m", 49, 4, 1, 0, 1, 0.8, 1.0, 8 / 9),
            ("m", 56, 3, 1, 1, 1, 0.75, 0.75, 0.75),
            ("m", 57, 2, 0, 2, 2, 1.0, 0.5, 2 / 3),
            ("m", 90, 0, 0, 4, 2, None, 0.0, None),
        ],
    )


def test_threshold_for_precision_groups_tied_scores(run):
    met_targets = [("m", percent, 0.9, 2, 1.0, 0.5) for percent in (90, 95, 99)]
    unmet_targets = [("n", percent, None, None, None, None) for percent in (90, 95, 99)]
    assert_same_rows(run(metrics.threshold_for_precision), met_targets + unmet_targets)


def test_score_calibration_assigns_probability_one_to_last_bin(run):
    assert_same_rows(
        run(metrics.score_calibration),
        [
            ("m", 1, 1, 0.1, 0.0),
            ("m", 5, 3, 1.64 / 3, 2 / 3),
            ("m", 9, 2, 0.9, 1.0),
            ("n", 2, 1, 0.2, 0.0),
            ("n", 9, 3, 1.0, 0.0),
        ],
    )


def test_metrics_by_category_assigns_unmatched_reviews_to_null_category(run):
    assert_same_rows(
        run(metrics.metrics_by_category),
        [
            ("m", "Toys", 3, 2, 2 / 3, 2 / 3, 1.0, 1.0),
            ("m", None, 3, 2, 2 / 3, 1.0, 0.5, 1.0),
            ("n", "Toys", 3, 0, 1 / 3, 0.0, None, None),
            ("n", None, 1, 0, 0.0, 0.0, None, None),
        ],
    )


def test_compare_models_uses_latest_scores(run):
    assert_same_rows(run(metrics.compare_models), [("m", "n", 2, 0, 1, 1, 0)])


def test_worst_errors_deduplicates_scores_and_breaks_ties_by_lowest_id(run):
    assert_same_rows(
        run(metrics.worst_errors),
        [
            ("m", "false_positive", 1, 2, "B", 3, 0.57, "bad toy"),
            ("m", "false_negative", 1, 4, "unknown", 5, 0.5, None),
            ("n", "false_positive", 1, 8, "B", 1, 1.0, "bad toy"),
            ("n", "false_positive", 2, 9, "D", 2, 1.0, "42"),
        ],
    )


def test_audit_manifest_matches_file_names_exactly_and_skips_blank_lines(run):
    assert_same_rows(
        run(files.audit_manifest),
        [
            ("a", 2, 2, True, "repeated"),
            ("b", 1, 0, False, "ok"),
            ("c", 0, 0, None, "unlisted"),
            ("A", 1, 0, None, "missing"),
        ],
    )
