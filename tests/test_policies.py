"""Requested policies and recoveries on hand-built rows."""

import datetime as dt

from eligo.operators import policies, rule_changes


def test_each_threshold_counts_the_rules_it_fails(spark):
    # Made-up requests and rules for the test.
    register = spark.createDataFrame(
        [(1, "A", "TERM", "Requested ", 100.0), (2, "A", "TERM", "ACTIVE", 5.0), (3, "A", "TERM", "active", 5.0), (4, "A", "term", "ACTIVE", 5.0),
         (5, "A", None, "REQUESTED", 1.0), (6, "B", "TERM", "REQUESTED", None), (7, "A", "TERM", "LAPSED", 1.0)],
        "policy_no long, customer_id string, product_family string, status string, sum_assured double") \
        .withColumn("sum_assured", policies.F.col("sum_assured").cast("decimal(15,2)"))
    people = spark.createDataFrame([("A", "APPROVE", 30, "partial"), ("B", "REFER", None, "FULL")],
                                   "customer_id string, decision_status string, age long, kyc_status string")
    rules = spark.createDataFrame(
        [("TERM", 30, "MIN", 3, 100), ("TERM", 30, "MIN", 3, 100), ("TERM", 31, "FULL", 2, 99), ("TERM", None, None, None, None), ("term", 99, "FULL", 0, 0)],
        "product_family string, min_age long, require_kyc_level string, max_active_policies long, sum_assured_threshold long")
    sets = policies.rule_sets(rules)
    cells = policies.to_limits(policies.requests(register, people), sets)
    got = {r[0]: tuple(r[3:]) for r in policies.decide_requests(cells, policies.rule_failures(cells, sets)).collect()}
    assert got == {1: ("APPROVE", 4, 3, 1, 1, 1, 1), 5: ("REJECT", 0, 0, 0, 0, 0, 0), 6: ("REFER", 4, 4, 0, 0, 0, 0)}


def test_a_stop_recovers_only_by_a_later_pass_of_the_same_policy(spark):
    # Made-up checks for the test.
    day = lambda d: dt.datetime(2025, 1, d)
    log = spark.createDataFrame(
        [("A", "P", day(2), "AGE", "Failed"), ("A", "P", day(2), "SUM", None), ("A", "P", day(2), "KYC", "Passed"), ("A", "P", day(5), "KYC", "Passed"),
         ("A", "P", day(9), "KYC", "Passed"), ("A", "Q", day(3), "AGE", "PASSED"), ("B", "P", day(4), None, "Referred"), ("B", "P", day(1), "AGE", "Passed"),
         (" ", "P", day(1), "AGE", "Failed"), ("C", "P", None, "AGE", "Failed")],
        "raw_app_id string, policy_code string, check_timestamp timestamp_ntz, rule_triggered string, eligibility_status string")
    assert {tuple(r) for r in rule_changes.recovery(log, "Passed").collect()} == {("AGE", 2, 1, 3.0), (None, 1, 0, None)}
