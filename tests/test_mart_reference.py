"""Star-schema jobs against reference SQL, and approximate jobs against exact
brute-force answers within their stated error."""

import datetime as dt

import pytest

from eligo.plans import mart, mart_loads, mart_sql
from tests.helpers import assert_same, duck, folder

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("load_dim_applicant", mart.load_dim_applicant, mart_sql.LOAD_DIM_APPLICANT),
    ("load_dim_policy", mart.load_dim_policy, mart_sql.LOAD_DIM_POLICY),
    ("load_dim_rules", mart.load_dim_rules, mart_sql.LOAD_DIM_RULES),
    ("build_dim_date", mart.build_dim_date, mart_sql.BUILD_DIM_DATE),
    ("load_fact_eligibility", mart.load_fact_eligibility, mart_sql.LOAD_FACT_ELIGIBILITY),
    ("assign_surrogate_keys", mart.assign_surrogate_keys, mart_sql.ASSIGN_SURROGATE_KEYS),
    ("new_dimension_members", mart.new_dimension_members, mart_sql.NEW_DIMENSION_MEMBERS),
    ("resolve_surrogate_keys", mart.resolve_surrogate_keys, mart_sql.RESOLVE_SURROGATE_KEYS),
    ("distinct_members", mart.distinct_members, mart_sql.DISTINCT_MEMBERS),
    ("dimension_member_conflicts", mart.dimension_member_conflicts, mart_sql.DIMENSION_MEMBER_CONFLICTS),
    ("unloaded_log_rows", mart.unloaded_log_rows, mart_sql.UNLOADED_LOG_ROWS),
    ("eligibility_rate_by_policy_month", mart.eligibility_rate_by_policy_month,
     mart_sql.ELIGIBILITY_RATE_BY_POLICY_MONTH),
    ("eligibility_rate_by_state", mart.eligibility_rate_by_state, mart_sql.ELIGIBILITY_RATE_BY_STATE),
    ("star_schema_monthly_loads", mart.star_schema_monthly_loads, mart_sql.STAR_SCHEMA_MONTHLY_LOADS),
    ("rule_trigger_top_k", mart.rule_trigger_top_k, mart_sql.RULE_TRIGGER_TOP_K),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql):
    path = folder(scale)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("scale", SCALES)
def test_percentiles_within_rank_error(spark, scale):
    path = folder(scale)
    got = {r.rule_triggered: r for r in mart.processing_time_percentiles_by_rule(spark, path).collect()}
    values = duck(path).sql(
        "SELECT rule_triggered, list(processing_speed) FROM eligibility_log "
        "WHERE rule_triggered IS NOT NULL AND processing_speed IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(values)
    for rule, vals in values:
        row = got[rule]
        assert row.checks == len(vals)
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            below = sum(1 for x in vals if x < v) / len(vals)
            at_most = sum(1 for x in vals if x <= v) / len(vals)
            assert v in vals
            assert below - 0.01 <= q <= at_most + 0.01, (rule, q, v, below, at_most)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_applicants_estimate(spark, scale):
    path = folder(scale)
    got = {r.check_date: r for r in mart.approx_distinct_applicants_per_day(spark, path).collect()}
    exact = duck(path).sql(
        "SELECT CAST(check_timestamp AS DATE), count(*), count(DISTINCT raw_app_id) FROM eligibility_log "
        "WHERE check_timestamp IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, checks, distinct in exact:
        row = got[day]
        assert row.checks == checks
        allowed = 0.05 * distinct if distinct >= 1000 else max(0.10 * distinct, 3)
        assert abs(row.applicants_est - distinct) <= allowed


def test_star_schema_load_is_replaceable_per_load_id(spark, tmp_path):
    path = folder("sf0.001")
    target = str(tmp_path / "star")
    first = {r.table_name: (r.rows, r.max_key) for r in
             mart.load_star_schema(spark, path, target=target, load_id="a").collect()}
    again = {r.table_name: (r.rows, r.max_key) for r in
             mart.load_star_schema(spark, path, target=target, load_id="a").collect()}
    assert first == again
    facts = first["fact_eligibility_results"][0]
    twice = {r.table_name: r.rows for r in
             mart.load_star_schema(spark, path, target=target, load_id="b").collect()}
    assert twice["fact_eligibility_results"] == 2 * facts


def test_star_schema_report_matches_tables(spark, tmp_path):
    path = folder("odd")
    got = {r.table_name: (r.rows, r.max_key) for r in
           mart.load_star_schema(spark, path, target=str(tmp_path / "star"), load_id="x").collect()}
    con = duck(path)
    want = {}
    for name, sql, key in [("dim_applicant", mart_sql.LOAD_DIM_APPLICANT, "applicant_key"),
                           ("dim_policy", mart_sql.LOAD_DIM_POLICY, "policy_key"),
                           ("dim_rules", mart_sql.LOAD_DIM_RULES, "rule_key"),
                           ("dim_date", mart_sql.BUILD_DIM_DATE, "date_key"),
                           ("fact_eligibility_results", mart_sql.LOAD_FACT_ELIGIBILITY, "fact_id")]:
        want[name] = tuple(con.sql(f"SELECT count(*), max({key}) FROM ({sql})").fetchall()[0])
    assert got == want


def test_a_repeated_load_leaves_the_others_alone(spark, tmp_path):
    # Made-up checks for the test.
    def log(*rows):
        columns = ("raw_app_id string, app_age int, app_income decimal(15,2), app_state string, policy_code string, policy_title string, "
                   "rule_triggered string, check_timestamp timestamp_ntz, eligibility_status string, processing_speed int")
        return spark.createDataFrame([(who, 30, None, "MH", policy, policy, "AGE", day, "Passed", 1) for who, policy, day in rows], columns)

    seed = spark.createDataFrame([(7, "A", 1, None, None, "GA", None)],
                                 "applicant_key long, applicant_id string, age int, gender string, annual_income decimal(15,2), "
                                 "location_state string, employment_status string")
    day = lambda month, d: dt.datetime(2025, month, d)
    loads = {"2025-01": log(("A", "P2", day(1, 5)), ("B", "P2", day(1, 7))), "2025-03": log(("C", "P1", day(3, 2)), ("A", "P2", day(3, 3)))}
    target = str(tmp_path)
    read = lambda name: sorted(tuple(r) for r in spark.read.parquet(f"{target}/{name}").collect())
    states = []
    for load_id in ("2025-01", "2025-03", "2025-01"):
        mart_loads.write_load(loads[load_id], seed, target, load_id)
        states.append({name: read(name) for name in (*mart_loads.DIMENSIONS, mart_loads.FACTS)})
    assert states[1] == states[2]
    assert [(r[0], r[1]) for r in states[2]["dim_applicant"]] == [(7, "A"), (8, "B"), (9, "C")]
    assert [(r[0], r[1]) for r in states[2]["dim_policy"]] == [(1, "P2"), (2, "P1")]
    assert [r[1] for r in states[2]["dim_date"]] == [dt.date(2025, 1, 5) + dt.timedelta(i) for i in range(58)]  # February has no check
    assert set(states[0][mart_loads.FACTS]) < set(states[2][mart_loads.FACTS]) and len({r[0] for r in states[2][mart_loads.FACTS]}) == 4
