"""Cleaning rules on small hand-built rows, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest

from eligo import feeds
from eligo.operators import cleaning

T0 = dt.datetime(2025, 1, 1, 0, 0)


def landed(spark, payload_col, records, file_name="f_20250101_0000_1.csv"):
    rows = [(r, file_name, T0) for r in records]
    return spark.createDataFrame(rows, f"{payload_col} string, file_name string, ingestion_timestamp timestamp_ntz")


def test_customer_lines(spark):
    # Made-up customer lines for the test.
    records = [
        "C1,Ann,F,3/7/1990,9.1E+11,a@x.example,LOW,Pune,IN\r",
        "C2, Bo ,M,03/07/1990,,b@x,HIGH,Pune ,IN",
        "C3,Cy,F,2/30/1988,1,c,LOW,X,IN",
        "C4,Di,F,1988-02-03,1,d,LOW,X,IN",
        "C5,Ed,M,unknown",
        ",,,,,,,,",
        "   ",
        None,
        "   \r",
        " ,Blank,key,1/1/2000,,,,,",
        "C6,Fa,F,12/1/2027,1,e,LOW,Y,IN,extra",
    ]
    out = {r.record: r for r in cleaning.clean(landed(spark, "raw_data", records), feeds.CUSTOMER_MASTER).collect()}
    assert len(out) == 8
    c1 = out["C1,Ann,F,3/7/1990,9.1E+11,a@x.example,LOW,Pune,IN\r"]
    assert (c1.dob, c1.mobile_number, c1.country, c1.reject_reason) == (dt.date(1990, 3, 7), "9.1E+11", "IN", None)
    c2 = out["C2, Bo ,M,03/07/1990,,b@x,HIGH,Pune ,IN"]
    assert (c2.full_name, c2.dob, c2.mobile_number, c2.city) == (" Bo ", dt.date(1990, 3, 7), "", "Pune ")
    assert out["C3,Cy,F,2/30/1988,1,c,LOW,X,IN"].dob is None
    assert out["C4,Di,F,1988-02-03,1,d,LOW,X,IN"].dob is None
    c5 = out["C5,Ed,M,unknown"]
    assert (c5.dob, c5.city, c5.country, c5.reject_reason) == (None, "", "", None)
    assert out[",,,,,,,,"].reject_reason == "blank_key"
    assert out[" ,Blank,key,1/1/2000,,,,,"].reject_reason == "blank_key"
    c6 = out["C6,Fa,F,12/1/2027,1,e,LOW,Y,IN,extra"]
    assert (c6.dob, c6.country) == (dt.date(2027, 12, 1), "IN")


def test_claim_amounts_and_flags(spark):
    # Made-up claim lines for the test.
    records = [
        "K1,C1,2025-3-7,1.495,Y,TERM",
        "K2,C1,2024-13-05,-2.5,true,HEALTH",
        "K3,C2,14/05/2024, 100 ,No,MOTOR",
        "K4,C2,2024-01-01,12k,0,TERM",
        "K5,C2,2024-01-01,1,maybe,TERM",
        "K6,,yesterday,7,n,",
        " ,C2,2024-01-01,bad,bad,TERM",
        "K7,C3,2024-01-01,1,200,TERM",
    ]
    out = {r.claim_id: r for r in cleaning.clean(landed(spark, "raw_data", records), feeds.CLAIMS_HISTORY).collect()}
    assert (out["K1"].claim_date, out["K1"].claim_amount, out["K1"].is_fraud) == (dt.date(2025, 3, 7), Decimal(2), True)
    assert (out["K2"].claim_date, out["K2"].claim_amount, out["K2"].is_fraud) == (None, Decimal(-3), True)
    assert (out["K3"].claim_date, out["K3"].claim_amount, out["K3"].is_fraud) == (None, Decimal(100), False)
    assert (out["K4"].reject_reason, out["K4"].claim_amount, out["K4"].is_fraud) == ("bad_amount", None, None)
    assert (out["K5"].reject_reason, out["K5"].claim_amount) == ("bad_flag", None)
    assert (out["K6"].customer_id, out["K6"].reject_reason, out["K6"].product_family) == ("", None, "")
    assert out[" "].reject_reason == "blank_key"
    assert out["K7"].reject_reason == "bad_flag"


def test_rule_numbers(spark):
    # Made-up rule lines for the test.
    records = ["R1,TERM,2.0,twenty,FULL,1e6", "R2,health,, ,MIN,", "R3,MOTOR,x,18,,5", "R4,TERM,-2.5,17.5,,-0.4"]
    out = {r.rule_id: r for r in cleaning.clean(landed(spark, "raw_data", records), feeds.PRODUCT_FAMILY_RULES).collect()}
    assert (out["R1"].max_active_policies, out["R1"].min_age, out["R1"].sum_assured_threshold) == (
        Decimal(2), None, Decimal(1000000))
    assert (out["R2"].max_active_policies, out["R2"].sum_assured_threshold, out["R2"].reject_reason) == (None, None, None)
    assert out["R3"].reject_reason == "bad_number"
    assert (out["R4"].max_active_policies, out["R4"].min_age, out["R4"].sum_assured_threshold) == (
        Decimal(-3), Decimal(18), Decimal(0))


@pytest.mark.parametrize("text,ok", [
    ('{"customer_id": "C1", "kyc_level": "FULL"}', True),
    ('  {"customer_id": "C1"}  ', True),
    ('{"customer_id": "C1"} x', False),
    ('{"customer_id": "C1"}}', False),
    ('{"customer_id": "C1"}, {"a": 1}', False),
    ('{"customer_id": "C1"}], [2', False),
    ('{"customer_id": "C1", "customer_id": "C2"}', False),
    ('{"a": {"b": 1, "b": 2}, "customer_id": "C1"}', False),
    ('{customer_id: "C1"}', False),
    ('{"customer_id": "C1"', False),
    ('["C1"]', False),
    ('"C1"', False),
])
def test_json_strictness(spark, text, ok):
    out = cleaning.clean(landed(spark, "json_payload", [text], "kyc_20250101_0000_1.json"), feeds.KYC_RECORDS).first()
    assert (out.reject_reason != "malformed") == ok


def test_kyc_values(spark):
    # Made-up KYC documents for the test.
    records = [
        '{"customer_id": "C1", "kyc_level": 2, "kyc_completed_on": "2024-2-3", "extra": [1]}',
        '{"kyc_level": "partial", "customer_id": "C2", "kyc_completed_on": "2024-02-30"}',
        '{"customer_id": "C3", "kyc_level": null, "kyc_doc_type": "\\u0050AN"}',
        '{"customer_id": "  ", "kyc_level": "FULL"}',
        '{"kyc_level": "FULL"}',
    ]
    rows = cleaning.clean(landed(spark, "json_payload", records, "k.json"), feeds.KYC_RECORDS).collect()
    out = {r.record: r for r in rows}
    r1, r2, r3, r4, r5 = (out[t] for t in records)
    assert (r1.kyc_level, r1.kyc_completed_on, r1.reject_reason) == ("2", dt.date(2024, 2, 3), None)
    assert (r2.kyc_level, r2.kyc_completed_on) == ("partial", None)
    assert (r3.kyc_level, r3.kyc_doc_type, r3.kyc_doc_masked) == (None, "PAN", None)
    assert r4.reject_reason == "blank_key" and r5.reject_reason == "blank_key"


def test_watchlist_flags_and_times(spark):
    # Made-up watchlist documents for the test.
    docs = {
        "a": ('{"customer_id": "a", "on_watchlist": true, "loaded_at": "2025-01-16T04:06:51Z"}', True, None),
        "b": ('{"customer_id": "b", "on_watchlist": "TRUE", "watch_reason": ""}', True, None),
        "c": ('{"customer_id": "c", "on_watchlist": 0}', False, None),
        "d": ('{"customer_id": "d", "on_watchlist": 2.5}', True, None),
        "e": ('{"customer_id": "e", "on_watchlist": " n "}', False, None),
        "f": ('{"customer_id": "f"}', None, None),
        "g": ('{"customer_id": "g", "on_watchlist": "maybe"}', None, "bad_flag"),
        "h": ('{"customer_id": "h", "on_watchlist": [true]}', None, "bad_flag"),
        "i": ('{"customer_id": "i", "on_watchlist": {"v": 1}}', None, "bad_flag"),
        "j": ('{"customer_id": "j", "on_watchlist": null}', None, None),
    }
    rows = cleaning.clean(landed(spark, "json_payload", [d[0] for d in docs.values()], "w.json"),
                          feeds.WATCHLIST).collect()
    out = {r.customer_id: r for r in rows}
    for key, (_, flag, reason) in docs.items():
        assert (out[key].on_watchlist, out[key].reject_reason) == (flag, reason), key
    assert out["a"].loaded_at == dt.datetime(2025, 1, 16, 4, 6, 51)
    assert out["b"].watch_reason == "" and out["c"].watch_reason is None


@pytest.mark.parametrize("text,expected", [
    ("2025-01-16T04:06:51Z", dt.datetime(2025, 1, 16, 4, 6, 51)),
    ("2025-01-16 04:06", dt.datetime(2025, 1, 16, 4, 6)),
    ("2025-01-16T04:06:51.250+05:30", dt.datetime(2025, 1, 15, 22, 36, 51, 250000)),
    ("2026-25-99T99:99:99Z", None),
    ("15/02/2026 09:00", None),
    ("", None),
])
def test_loaded_at(spark, text, expected):
    doc = '{"customer_id": "x", "loaded_at": "%s"}' % text
    row = cleaning.clean(landed(spark, "json_payload", [doc], "w.json"), feeds.WATCHLIST).first()
    assert row.loaded_at == expected
