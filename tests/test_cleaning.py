import math

from ledgerstar.operators.aggregates import dedup_audit
from ledgerstar.operators.cleaning import dedup_by_key, fill_categorical, fill_numeric, silver_clean
from ledgerstar.operators.dimensions import dim_customer, dim_junk, fact_transactions
from ledgerstar.schemas import SILVER_COLUMNS
from tests.rows import bronze, broken


def test_latest_batch_wins(spark):
    raw = bronze(spark, {"TransactionAmount": 10.0, "batch_no": 1},
                 {"TransactionAmount": 11.0, "batch_no": 2})
    rows = silver_clean(raw).collect()
    assert len(rows) == 1 and rows[0]["TransactionAmount"] == 11.0 and rows[0]["batch_no"] == 2


def test_null_ids_collapse_to_one_row(spark):
    raw = bronze(spark, broken(3), broken(5), {"TransactionID": None, "batch_no": 4})
    out = dedup_by_key(raw).collect()
    assert len(out) == 1 and out[0]["batch_no"] == 5
    audit = dedup_audit(raw, ["TransactionID"]).first()
    assert (audit["rows_before"], audit["rows_after"], audit["duplicates_removed"]) == (3, 1, 2)


def test_dedup_is_deterministic_for_ties(spark):
    raw = bronze(spark, {"TransactionAmount": 1.0}, {"TransactionAmount": 2.0})
    first = dedup_by_key(raw).first()["TransactionAmount"]
    again = dedup_by_key(raw.repartition(5)).first()["TransactionAmount"]
    assert first == again


def test_fills(spark):
    raw = bronze(spark, {"TransactionAmount": float("nan"), "AccountBalance": None,
                         "CustomerAge": None, "Location": "", "Channel": None,
                         "TransactionType": "debit ", "TransactionID": "TX9"})
    num = fill_numeric(raw).first()
    assert num["TransactionAmount"] == 0.0 and num["AccountBalance"] == 0.0
    assert num["CustomerAge"] == 0
    cat = fill_categorical(raw).first()
    assert cat["Location"] == "" and cat["Channel"] == "Unknown"
    assert cat["TransactionType"] == "debit "


def test_silver_columns_and_types(spark):
    out = silver_clean(bronze(spark, {}, {"TransactionID": "TX2", "TransactionDate": "n/a"}))
    assert out.columns == SILVER_COLUMNS
    by_id = {r["TransactionID"]: r for r in out.collect()}
    assert by_id["TX2"]["TransactionDate"] is None
    assert by_id["TX1"]["TransactionDate"].hour == 16


def test_customer_member_from_first_batch_and_no_null_member(spark):
    raw = bronze(spark, {"CustomerAge": 30, "batch_no": 1},
                 {"TransactionID": "TX2", "CustomerAge": 31, "batch_no": 2},
                 {"TransactionID": "TX3", "AccountID": None, "batch_no": 2})
    members = dim_customer(silver_clean(raw)).collect()
    assert len(members) == 1 and members[0]["CustomerAge"] == 30
    fact = {r["TransactionID"]: r for r in fact_transactions(silver_clean(raw)).collect()}
    assert fact["TX3"]["customer_key"] is None


def test_colliding_junk_pairs_keep_one_member(spark):
    raw = bronze(spark, {"Channel": "a|b", "MerchantID": "c"},
                 {"TransactionID": "TX2", "Channel": "a", "MerchantID": "b|c"})
    assert dim_junk(silver_clean(raw)).count() == 1


def test_fact_keeps_out_of_calendar_day(spark):
    raw = bronze(spark, {"TransactionDate": "12/31/2018 23:59"})
    row = fact_transactions(silver_clean(raw)).first()
    assert row["date_key"] == 20181231
    assert not math.isnan(row["TransactionAmount"])


def test_silver_clean_has_one_shuffle_and_no_python(spark):
    raw = bronze(spark, {})
    plan = silver_clean(raw)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") <= 1
