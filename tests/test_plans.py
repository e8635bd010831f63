"""Tests for physical plans: predicate pushdown, column pruning, shuffles and Python UDF usage."""

from __future__ import annotations

import re

import pytest

from ledgerhound.plans import cards, histories, payments, preparation, scores, training


@pytest.fixture
def plan(spark, medium_data, capsys):
    def explain_query(query) -> str:
        query(spark, medium_data).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (preparation.stratified_split, 0),
        (preparation.one_hot_encode, 0),
        (cards.cumulative_overlay, 1),
        (histories.feature_table, 1),
        (histories.session_ids, 1),
        (preparation.chrono_split, 1),
        (scores.roc_curve, 1),
        (histories.session_rollup, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_row_level_plans_have_expected_shuffles_and_no_single_partition_or_python_udf(
    plan, query, expected
):
    plan_text = plan(query)
    assert count_shuffles(plan_text) == expected
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan_text)


def test_scoring_with_all_bundles_uses_one_scan_and_one_arrow_eval(plan):
    plan_text = plan(training.score_with_all_bundles)
    assert count_shuffles(plan_text) == 0 and plan_text.count("ReadSchema") == 1
    assert plan_text.count(") ArrowEvalPython") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(is_fraud,1)" in plan(cards.fraud_card_rows)
    assert "ReadSchema: struct<ts:timestamp_ntz,is_fraud:int>" in plan(
        payments.daily_fraud_rate_observed
    )


@pytest.mark.parametrize(
    "query", [payments.fraud_rate_by_country, payments.top_devices_by_fraud]
)
def test_small_ranked_report_triggers_few_spark_jobs(spark, medium_data, query):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    query(spark, medium_data).collect()
    assert scheduler.numTotalJobs() - jobs_before <= 8
