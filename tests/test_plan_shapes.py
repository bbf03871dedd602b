"""Check the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from starsift.models.supplied import PretrainedClassifier
from starsift.operators import cleaning, error_analysis, sampling, term_reports, terms
from starsift.plans.ordering import top_n_per_group
from starsift.queries import inputs, metrics, profiles
from starsift.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def reviews(spark, small_tables):
    return inputs.reviews(spark, small_tables)


def test_monthly_volume_prunes_columns_and_pushes_down_date_filter(
    spark, small_tables, plan_of
):
    plan = plan_of(profiles.monthly_volume(spark, small_tables))
    assert "GreaterThanOrEqual(review_date,2005-01-01)" in plan
    assert (
        "ReadSchema: struct<star_rating:string,review_body:string,review_date:date>"
        in plan
    )


def test_cleaning_sampling_and_splitting_avoid_shuffles_and_python_udfs(
    reviews, plan_of
):
    plan = plan_of(sampling.with_split(sampling.sample(cleaning.usable(reviews))))
    assert not re.search("Exchange|Python", plan)


def test_pretrained_scoring_avoids_shuffles_and_python_udfs(
    spark, small_tables, reviews, plan_of
):
    classifier = PretrainedClassifier(read_table(spark, small_tables, "model_weights"))
    plan = plan_of(classifier.score(reviews, "review_id"))
    assert not re.search("Exchange|Python", plan)
    assert plan.count("translate(") == 1


def test_text_is_stemmed_once_and_never_shuffled(reviews, stop_words, plan_of):
    documents = terms.with_term_counts(cleaning.usable(reviews), stop_words)
    entries_plan = plan_of(terms.slot_values(documents, "term_counts", "review_id"))
    assert "Exchange" not in entries_plan
    for plan in (entries_plan, plan_of(term_reports.count_stems(documents))):
        assert plan.count("ArrowEvalPython") == plan.count("translate(") == 1


def test_text_cleaning_is_skipped_when_only_word_counts_are_needed(
    spark, small_tables, plan_of
):
    assert "translate(" not in plan_of(profiles.correlation_matrix(spark, small_tables))


@pytest.mark.parametrize(
    "query",
    [
        profiles.numeric_summary,
        profiles.missing_counts,
        profiles.non_ascii_audit,
        profiles.correlation_matrix,
        metrics.confusion_matrix,
    ],
)
def test_profile_query_uses_one_scan_and_one_shuffle(
    spark, small_tables, plan_of, query
):
    plan = plan_of(query(spark, small_tables))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [profiles.label_balance, profiles.approx_distinct_counts]
)
def test_grand_total_and_group_aggregates_share_one_scan(
    spark, small_tables, plan_of, query
):
    result = query(spark, small_tables)
    result.collect()
    final_plan = plan_of(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_rank_errors_applies_group_limit_before_first_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(error_analysis.rank_errors(inputs.scores(spark, small_tables), 20))
    assert re.search("WindowGroupLimit.*Partial", plan.rpartition("Exchange")[2])


def test_product_summary_distinct_counts_use_hash_aggregate(
    spark, small_tables, plan_of
):
    plan = plan_of(profiles.product_summary(spark, small_tables))
    above_expand, expand_node, _ = plan.partition("Expand")
    assert (
        expand_node
        and "HashAggregate" in above_expand
        and "SortAggregate" not in above_expand
    )


def test_top_n_per_group_applies_group_limit_before_shuffle(reviews, plan_of):
    plan = plan_of(
        top_n_per_group(reviews, ["product_id"], ["review_date"], 20, "rank")
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
