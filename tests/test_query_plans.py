"""Test the physical plan properties that determine whether a query scales to large inputs."""

import re

import pytest

from starsift.operators.ranking import ranking_order, top_k
from starsift.plans import activity, categories, estimates, ingest, reports, words
from starsift.sources.records import is_parsed, parse_reviews
from starsift.sources.tables import Tables
from tests.helpers import physical_plan

WITH_MEASURED_STOPWORDS = [
    estimates.approx_frequent_words,
    words.top_words_per_category,
]
LAZY_QUERIES = [
    activity.business_rating_history,
    activity.business_ratings,
    activity.partition_skew_comparison,
    activity.review_bursts,
    activity.reviewer_cohorts,
    activity.threshold_sweep,
    activity.top_users_per_business,
    categories.category_rating_weights,
    categories.top_categories_per_city,
    categories.top_reviewers_per_category,
    ingest.audit_input_lines,
    ingest.join_coverage,
    words.review_words,
    words.top_word_pairs,
    words.word_ratings,
    *WITH_MEASURED_STOPWORDS,
]


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_python_udf_cross_join_single_partition_or_unchecked_broadcast(
    spark, sample_dir, settings, query
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(query(spark, sample_dir))

    assert [
        node
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
        if node in plan
    ] == []
    broadcast_schemas = re.findall(
        r"BroadcastExchange.*?ReadSchema: (\S+)", plan, re.DOTALL
    )
    assert broadcast_schemas == (
        ["struct<word:string>"] if query in WITH_MEASURED_STOPWORDS else []
    )


def test_year_filter_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(reports.review_count_in_year(spark, sample_dir))
    assert "StringStartsWith(date,2018)" in plan
    assert "ReadSchema: struct<date:string>" in plan


def test_reviews_are_aggregated_before_category_join(spark, sample_dir):
    plan = physical_plan(reports.top_categories(spark, sample_dir))
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("Join")
        < plan.index("partial_sum(stars")
    )
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan


def test_top_k_applies_partial_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(
        top_k(
            Tables(spark, sample_dir).reviews,
            10,
            ranking_order("stars", "review_id"),
            ["business_id"],
        )
    )
    assert plan.index("Exchange") < plan.index("10, Partial")


def test_json_is_parsed_once_when_multiple_fields_are_referenced(spark, sample_dir):
    reviews = (
        parse_reviews(Tables(spark, sample_dir).review_lines)
        .filter(is_parsed())
        .filter("stars > 3 AND text > ''")
    )
    assert physical_plan(reviews).count("from_json") == 1
