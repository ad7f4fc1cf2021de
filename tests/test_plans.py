"""Physical plan shape: no pairwise joins or Python evaluation in the
decision plans, and filters and column pruning reach the Parquet scans."""

import pytest

from eligo.plans import decisions, mart, reports
from tests.helpers import folder

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [decisions.eligibility_decisions, decisions.customer_decisions,
                                 reports.decision_summary, reports.orphan_claims, mart.resolve_surrogate_keys,
                                 mart.eligibility_rate_by_state])
def test_no_pairwise_join_or_python(spark, job):
    plan = physical(job(spark, folder("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_time_filter_reaches_scan(spark):
    plan = physical(reports.silver_state_as_of(spark, folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(ingestion_timestamp), LessThan(ingestion_timestamp" in plan


def test_log_scan_reads_only_needed_columns(spark):
    plan = physical(mart.rule_trigger_top_k(spark, folder("sf0.001")))
    assert "ReadSchema: struct<policy_code:string,rule_triggered:string,eligibility_status:string>" in plan


def test_small_dimensions_do_not_shuffle_the_log(spark):
    plan = physical(mart.resolve_surrogate_keys(spark, folder("sf0.01")))
    assert "hashpartitioning(policy_code" not in plan and plan.count("BroadcastHashJoin") >= 2


def test_claim_features_join_once(spark):
    from eligo.plans.history import claim_features_as_known

    plan = claim_features_as_known(spark, folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
