"""File readers: CSV and JSON-lines scans, suffix dispatch, manifests, column names."""

from __future__ import annotations

import os

import pytest

from dockyard.operators.columns import standardize_columns
from dockyard.session import session_conf
from dockyard.sources import files

# Made-up customer rows for the test, with the awkward cases a CSV must carry.
TRICKY_CSV = (
    "customer_id,email,full_name,signup_date,country_code,is_active\n"
    '1,a@example.com,"O\'Neill, Aiko",2024-01-10,NA,true\n'
    '2,,"He said ""hi""",2024-02-15,,\n'
    '3, b@example.com ,"Line one\nline two",n/a,za,null\n'
)


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_keeps_quotes_commas_newlines_and_tokens(spark, tmp_path):
    path = _write(os.path.join(tmp_path, "customers.csv"), TRICKY_CSV)
    rows = {r.customer_id: r for r in files.csv_scan(spark, path, multi_line=True).collect()}
    assert rows["1"].full_name == "O'Neill, Aiko" and rows["1"].country_code == "NA"
    assert rows["2"].full_name == 'He said "hi"' and rows["2"].email is None and rows["2"].is_active is None
    assert rows["3"].full_name == "Line one\nline two" and rows["3"].email == " b@example.com "
    assert rows["3"].signup_date == "n/a" and rows["3"].is_active == "null"


def test_csv_binds_by_header_name(spark, tmp_path):
    path = _write(os.path.join(tmp_path, "swapped.csv"), "email,customer_id\nx@example.com,7\n")
    row = files.csv_scan(spark, path, ["customer_id", "email"]).first()
    assert (row.customer_id, row.email) == ("7", "x@example.com")


def test_spark_written_parts_round_trip(spark, tmp_path):
    src = spark.createDataFrame([("1", 'a "q", b', "x\ny"), ("2", "", None), ("3", "NA", " padded\t")],
                                "a string, b string, c string")
    out = os.path.join(tmp_path, "parts.csv")
    (src.repartition(3).write.option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    got = sorted(tuple(r) for r in files.csv_scan(spark, out, ["a", "b", "c"], multi_line=True).collect())
    assert got == [("1", 'a "q", b', "x\ny"), ("2", None, None), ("3", "NA", " padded\t")]


def test_jsonl_scan_drops_or_fails_on_bad_lines(spark, tmp_path):
    # made-up order messages for the test; the third is truncated
    text = '{"order_id": 1, "total_amount": 1.50}\n\n{"order_id": "2", "status": null}\n{"order_id": 3, \n'
    path = _write(os.path.join(tmp_path, "orders.jsonl"), text)
    rows = sorted(tuple(r) for r in files.jsonl_scan(spark, path, ["order_id", "status", "total_amount"], on_malformed="drop").collect())
    assert rows == [("1", None, "1.50"), ("2", None, None)]
    with pytest.raises(files.MalformedLine, match=r"orders\.jsonl, line 4: .*order_id"):
        files.ingest_manifest(spark, {"orders": path}, {"orders": ["order_id"]})


def test_line_numbers_across_pieces(spark, tmp_path):
    for name, size in (("a", 700), ("b", 5)):
        _write(os.path.join(tmp_path, f"{name}.jsonl"), "".join(f"{name} {i + 1}\n" for i in range(size)))
    with session_conf(spark, "spark.sql.files.maxPartitionBytes", "500"):
        got = files.numbered_lines(spark, str(tmp_path)).collect()
    assert len(got) == 705 and all(r.line == f"{r.file_name[-7]} {r.line_number}" for r in got)


def test_reader_is_chosen_by_suffix(spark, tmp_path):
    csv_path = _write(os.path.join(tmp_path, "ITEMS.CSV"), "order_id,line_no\n1,1\n")
    jsonl_path = _write(os.path.join(tmp_path, "o.JSONL"), '{"order_id": 1}\n')
    assert files.read_by_extension(spark, csv_path)[0] == "csv"
    fmt, df = files.read_by_extension(spark, jsonl_path, ["order_id"])
    assert fmt == "jsonl" and df.count() == 1
    with pytest.raises(files.UnsupportedFileType, match="txt"):
        files.read_by_extension(spark, _write(os.path.join(tmp_path, "x.txt"), "a\n"))
    with pytest.raises(files.UnsupportedFileType):
        files.read_by_extension(spark, os.path.join(tmp_path, "no_suffix"))


def test_manifest_checks_every_path_first(spark, tmp_path):
    good = _write(os.path.join(tmp_path, "c.csv"), "customer_id\n1\n2\n")
    counts = {r.table_name: r.rows_read for r in files.rows_read(files.ingest_manifest(spark, {"customers": good})).collect()}
    assert counts == {"customers": 2}
    with pytest.raises(FileNotFoundError):
        files.ingest_manifest(spark, {"customers": good, "orders": os.path.join(tmp_path, "missing.jsonl")})
    with pytest.raises(files.UnsupportedFileType):
        files.ingest_manifest(spark, {"customers": good, "notes": _write(os.path.join(tmp_path, "n.txt"), "x")})


def test_standardize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["  Order ID ", "Customer  ID", "STATUS"])
    assert standardize_columns(df).columns == ["order_id", "customer__id", "status"]
    with pytest.raises(ValueError, match="both become"):
        standardize_columns(spark.createDataFrame([(1, 2)], ["Order ID", "order_id"]))
