import csv
import io
import json
import math

from pyspark.sql import functions as F

from ledgerstar.plans import intake
from ledgerstar.sources.csv_extract import csv_scan, extract_text_fields, trim_headers
from ledgerstar.sources.json_lines import json_scan_typed, line_errors, parse_landing_lines, rejected_lines
from ledgerstar.sources.tables import read_table

GOOD = ('{"TransactionID": "TX1", "AccountID": "AC1", "TransactionAmount": 10.5, '
        '"TransactionDate": "4/11/2023 6:29", "TransactionType": "Debit", '
        '"TransactionDuration": 60, "AccountBalance": 100, "Channel": "ATM", '
        '"Location": "\\u00cele", "DeviceID": "D1", "IP Address": "192.0.2.1", '
        '"MerchantID": "M015", "CustomerAge": 30, "CustomerOccupation": "Doctor", '
        '"LoginAttempts": 1, "source": "bank_transactions", '
        '"ingested_at": "2026-05-07 00:00:00", "batch_id": "BANK-BATCH-0007"}')


def lines(spark, *texts, file_name="bank_batch_0007.json"):
    """Landing lines made up for the test."""
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no int, line string")


def test_landing_typed_fields(spark):
    mistyped = GOOD.replace('"CustomerAge": 30', '"CustomerAge": 31.0').replace(
        '"LoginAttempts": 1', '"LoginAttempts": "1"').replace(
        '"TransactionAmount": 10.5', '"TransactionAmount": "1,234.50"')
    extra = GOOD[:-1] + ', "Note": "x", "PreviousTransactionDate": "1/1/2023 1:00"}'
    missing = GOOD.replace('"MerchantID": "M015", ', "")
    rows = parse_landing_lines(lines(spark, GOOD, mistyped, "{broken", "", "   ", GOOD + "\r",
                                     extra, missing)).collect()
    assert len(rows) == 6
    good, bad_types, broken, crlf, with_extra, no_merchant = rows
    assert good["Location"] == "Île" and good["IPAddress"] == "192.0.2.1"
    assert good["AccountBalance"] == 100.0 and good["batch_no"] == 7
    assert bad_types["CustomerAge"] is None and bad_types["LoginAttempts"] is None
    assert bad_types["TransactionAmount"] is None and bad_types["TransactionID"] == "TX1"
    assert all(broken[c] is None for c in broken.asDict() if c != "batch_no")
    assert broken["batch_no"] == 7
    assert crlf.asDict() == good.asDict() == with_extra.asDict()
    assert no_merchant["MerchantID"] is None


def test_landing_line_reasons(spark):
    number_in_text = GOOD.replace('"Channel": "ATM"', '"Channel": 5')
    extra = GOOD[:-1] + ', "Note": "x"}'
    df = lines(spark, GOOD, "", "{broken", number_in_text, extra, "[1, 2]",
               GOOD.replace('"source": "bank_transactions", ', ""))
    got = sorted((r["line_no"], r["reason"]) for r in line_errors(rejected_lines(df)).collect())
    assert got == [(2, "blank"), (3, "not_json"), (4, "type_mismatch"), (5, "extra_field"),
                   (6, "not_json"), (7, "missing_field")]


def test_json_file_scan(spark, tmp_path):
    path = tmp_path / "bank_batch_0001.json"
    path.write_text(GOOD + "\n{broken\n")
    df = json_scan_typed(spark, str(path), corrupt_col="_corrupt").collect()
    assert df[0]["IPAddress"] == "192.0.2.1" and df[0]["_corrupt"] is None
    assert df[1]["TransactionID"] is None and df[1]["_corrupt"] == "{broken"


def test_csv_fields_follow_header_names(spark):
    header = "TransactionID, TransactionAmount ,LoginAttempts, IP Address ,Location"
    df = spark.createDataFrame([
        ("x.csv", 1, header),
        ("x.csv", 2, 'TX1,12.5,25.0,192.0.2.1,"Town, ""Old"""'),
        ("x.csv", 3, "TX2,NaN,,192.0.2.2,"),
        ("y.csv", 1, "LoginAttempts,TransactionID"),
        ("y.csv", 2, "3,TX3"),
    ], "file_name string, line_no int, line string")
    out = {r["TransactionID"]: r for r in extract_text_fields(
        df, ["TransactionID", "TransactionAmount", "LoginAttempts", "IPAddress", "Location"]
    ).collect()}
    assert out["TX1"]["Location"] == 'Town, "Old"' and out["TX1"]["IPAddress"] == "192.0.2.1"
    assert out["TX2"]["LoginAttempts"] is None and out["TX2"]["Location"] is None
    assert out["TX3"]["LoginAttempts"] == "3" and out["TX3"]["TransactionAmount"] is None


def test_csv_file_scan(spark, tmp_path):
    path = tmp_path / "txn_extract_000.csv"
    path.write_text(" TransactionID,CustomerAge , IP Address \nTX1,25.0,192.0.2.9\nTX2,x,\n")
    rows = csv_scan(spark, str(path)).collect()
    assert [r["CustomerAge"] for r in rows] == [25, None]
    assert rows[0]["IPAddress"] == "192.0.2.9"
    renamed = trim_headers(spark.createDataFrame([(1,)], "` IP Address ` int"), aliases={})
    assert renamed.columns == ["IP Address"]


def _python_double(text):
    import re
    if text is None or text == "":
        return None
    if text == "NaN":
        return float("nan")
    return float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) else None


def _python_int(text):
    import re
    m = re.fullmatch(r"([+-]?[0-9]+)(\.0+)?", text or "")
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def test_cast_measures_matches_a_plain_csv_reader(spark, data_dir):
    """Brute force: split every extract line with Python's csv module and cast by the rules."""
    root = f"{data_dir}/odd"
    got = {(r["file_name"], r["line_no"]): r for r in intake.cast_measures(spark, root).collect()}
    table = read_table(spark, root, "extract_lines").orderBy("file_name", "line_no").collect()
    headers = {r["file_name"]: [h.strip() for h in r["line"].split(",")]
               for r in table if r["line_no"] == 1}
    checked = 0
    for r in table:
        if r["line_no"] == 1:
            continue
        fields = next(csv.reader(io.StringIO(r["line"])))
        named = dict(zip(headers[r["file_name"]], fields))
        row = got[(r["file_name"], r["line_no"])]
        for col, cast in [("TransactionAmount", _python_double), ("AccountBalance", _python_double),
                          ("TransactionDuration", _python_int), ("CustomerAge", _python_int),
                          ("LoginAttempts", _python_int)]:
            want, have = cast(named.get(col) or None), row[col]
            if isinstance(want, float) and math.isnan(want):
                assert have != have
            else:
                assert want == have, (r["line"], col, want, have)
        checked += 1
    assert checked == len(got)


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("TransactionID,CustomerAge, IP Address ,Extra\nTX1,25.0,192.0.2.9,x\n")
    (tmp_path / "b.csv").write_text('CustomerAge , TransactionID\r\n31,TX2\r\n"40","TX3, ""b"""\r\n')
    (tmp_path / "c.csv").write_text("TransactionID,CustomerAge, IP Address ,Extra\nTX4,,,\n")
    got = csv_scan(spark, str(tmp_path))
    assert got.columns == ["TransactionID", "IPAddress", "CustomerAge"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("TX1", "192.0.2.9", 25), ("TX2", None, 31), ('TX3, "b"', None, 40), ("TX4", None, None)], key=str)


def test_a_line_is_one_object_only(spark):
    arrays = GOOD[:-1] + ', "Note": ["x", {"y": [1]}]}'
    df = lines(spark, arrays, '{"TransactionID":"a"}],[{"x":1}', '{"TransactionID":"a"}},{"x":{}', GOOD + GOOD)
    got = [r["TransactionID"] for r in parse_landing_lines(df).collect()]
    assert got == ["TX1", None, None, None]


def test_extract_becomes_landing_files(spark, data_dir, tmp_path):
    """Every record of the extract, read with Python's csv module, in its batch and order."""
    for folder in ("sf0.001", "odd"):
        workspace = tmp_path / folder
        got = intake.extract_to_landing(spark, f"{data_dir}/{folder}", str(workspace))
        texts = {}
        rows = sorted(map(tuple, read_table(spark, f"{data_dir}/{folder}", "extract_lines").collect()))
        names, want = {}, []
        for file, number, line in rows:
            fields = next(csv.reader(io.StringIO(line.rstrip("\r"))), [])
            if number == 1:
                names[file] = [f.strip() for f in fields]
                continue
            record = dict(zip(names[file], (f or None for f in fields)))
            batch = 1 + len(want) // 50
            want.append((f"bank_batch_{batch:04d}.json", record["TransactionID"], record["Location"], record["IP Address"],
                         f"BANK-BATCH-{batch:04d}"))
        columns = ["file_name", "TransactionID", "Location", "IPAddress", "batch_id"]
        assert sorted(map(tuple, got.select(columns).collect()), key=str) == sorted(want, key=str)
        version, = (workspace / "landing").glob("v*")
        for path in version.glob("file_name=*"):
            part, = path.glob("*.json")
            texts[path.name.split("=")[1]] = [json.loads(line) for line in part.read_text().splitlines()]
        assert [(name, r["TransactionID"]) for name in sorted(texts) for r in texts[name]] == [w[:2] for w in want]
        assert all(len(r) == 18 and (r["LoginAttempts"] is None or type(r["LoginAttempts"]) is int)
                   and (r["AccountBalance"] is None or math.isfinite(r["AccountBalance"])) for t in texts.values() for r in t)
        intake.extract_to_landing(spark, f"{data_dir}/{folder}", str(workspace))
        assert got.count() == len(want) == intake.landed_records(
            intake.VersionedTable(spark, str(workspace / "landing"))).count()


def test_a_long_extract_is_read_by_several_tasks(spark):
    """All lines stand in one file, so dealing them out by file would leave the work to one task."""
    lines = spark.range(1, 1001, 1, 4).selectExpr(
        "'a.csv' as file_name", "int(id) as line_no",
        "if(id = 1, 'TransactionID, Channel', concat('T', id, ',ATM')) as line")
    fields = extract_text_fields(lines, ["TransactionID", "Channel"])
    tasks = fields.select(F.spark_partition_id().alias("task"), "TransactionID", "Channel").collect()
    assert len({r["task"] for r in tasks}) == 4
    assert {(r["TransactionID"], r["Channel"]) for r in tasks} == {(f"T{i}", "ATM") for i in range(2, 1001)}
