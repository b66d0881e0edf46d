import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerstar.functions import (
    batch_file_name,
    batch_id,
    batch_no_from_path,
    composite_key,
    date_key,
    in_calendar,
    parse_txn_timestamp,
    surrogate_key,
    text_to_double,
    text_to_int,
    utc_date,
)
from ledgerstar.operators.batching import batch_for_date
from ledgerstar.operators.dimensions import dim_date


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_surrogate_keys(spark):
    assert one(spark, surrogate_key, "Unknown") == "88183b946cc5f0e8c96b2e66e1c74a7e"
    assert one(spark, surrogate_key, None) is None
    pair = spark.createDataFrame([("ATM", "M015"), ("a|b", "c"), ("a", "b|c"), (None, None)],
                                 "c string, m string")
    keys = [r["k"] for r in pair.select(composite_key("c", "m").alias("k")).collect()]
    assert keys[0] == "b50d9e164440c30b3bb7b7d22bc3b555"
    assert keys[1] == keys[2]
    assert keys[3] == "d41d8cd98f00b204e9800998ecf8427e"


@pytest.mark.parametrize("text, expected", [
    ("4/11/2023 16:29", dt.datetime(2023, 4, 11, 16, 29)),
    ("4/11/2023 6:29", dt.datetime(2023, 4, 11, 6, 29)),
    ("04/11/2023 06:29", dt.datetime(2023, 4, 11, 6, 29)),
    ("4/11/2023", None),
    ("2/30/2023 10:00", None),
    ("13/5/2023 10:00", None),
    ("2023-04-11 16:29:14", None),
    ("n/a", None),
    ("", None),
    (" 4/11/2023 6:29", None),
    ("4/11/2023 6:29 ", None),
    ("4/11/2023 24:00", None),
    ("4/11/20231 6:29", None),
    (None, None),
])
def test_parse_txn_timestamp(spark, text, expected):
    assert one(spark, parse_txn_timestamp, text) == expected


def test_date_key_and_calendar(spark):
    df = spark.createDataFrame([(dt.date(2018, 12, 31),), (dt.date(2024, 1, 31),), (None,)],
                               "d date")
    out = df.select(date_key("d").alias("k")).withColumn("c", in_calendar("k")).collect()
    assert [(r["k"], r["c"]) for r in out] == [(20181231, False), (20240131, True), (None, False)]


@pytest.mark.parametrize("text, expected", [
    ("25", 25), ("25.0", 25), ("-3", -3), ("25.5", None), ("", None), ("abc", None),
    (" 25", None), ("99999999999", None), (None, None),
])
def test_text_to_int(spark, text, expected):
    assert one(spark, text_to_int, text) == expected


def test_text_to_double(spark):
    assert one(spark, text_to_double, "1234.50") == 1234.5
    assert one(spark, text_to_double, "-0.5") == -0.5
    assert one(spark, text_to_double, "1,234.50") is None
    assert one(spark, text_to_double, "") is None
    nan = one(spark, text_to_double, "NaN")
    assert nan != nan


def test_batch_names(spark):
    assert one(spark, batch_no_from_path, "bank_batch_0329.json") == 329
    assert one(spark, batch_no_from_path, "s3://x/landing/bank_batch_12345.json") == 12345
    assert one(spark, batch_no_from_path, "notes.txt") is None
    assert one(spark, batch_file_name, 7, "v long") == "bank_batch_0007.json"
    assert one(spark, batch_id, 7, "v long") == "BANK-BATCH-0007"
    assert one(spark, batch_id, 12345, "v long") == "BANK-BATCH-12345"


def test_batch_for_run_dates(spark):
    days = spark.createDataFrame(
        [(dt.date(2026, 5, 6),), (dt.date(2026, 5, 7),), (dt.date(2029, 1, 30),),
         (dt.date(2029, 1, 31),)], "d date")
    got = [r["b"] for r in days.select(batch_for_date(F.col("d")).alias("b")).collect()]
    assert got == [0, 1, 1000, 1001]


def test_utc_date_ignores_session_zone(spark):
    ts = spark.createDataFrame([(dt.datetime(2026, 5, 7, 23, 30),)], "t timestamp")
    assert ts.select(utc_date("t").alias("d")).first()["d"] == dt.date(2026, 5, 7)


def test_default_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 4383
    assert cal.where("is_weekend").count() == 1252
    rows = {r["date"]: r for r in cal.where(
        "date in (date'2019-12-30', date'2021-01-03')").collect()}
    monday = rows[dt.date(2019, 12, 30)]
    assert (monday["day_name"], monday["day_of_week"], monday["week_of_year"], monday["year"]) == (
        "Monday", 2, 1, 2019)
    sunday = rows[dt.date(2021, 1, 3)]
    assert (sunday["day_name"], sunday["day_of_week"], sunday["week_of_year"]) == (
        "Sunday", 1, 53)
    assert [f.name for f in cal.schema.fields] == [
        "date_key", "date", "year", "month", "day", "day_name", "day_of_week", "week_of_year",
        "quarter", "is_weekend"]
