"""Scalar expressions, checked on hand-written edge cases and against DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from dockyard.functions import (is_valid_email, map_values, normalize_email, normalize_status, parse_boolean,
                                parse_decimal, parse_utc_date, parse_utc_timestamp, parse_whole_int, fit_char)
from dockyard.functions.jsonlines import parse_json_lines
from dockyard.plans import duckdb_sql

UTC = dt.timezone.utc


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


TIMESTAMP_CASES = {
    "2024-03-01T08:12:00+02:00": dt.datetime(2024, 3, 1, 6, 12),
    "2024-03-01T09:00:00Z": dt.datetime(2024, 3, 1, 9, 0),
    "2024-03-03 11:30:00": dt.datetime(2024, 3, 3, 11, 30),
    "2024/03/04 12:00:00": dt.datetime(2024, 3, 4, 12, 0),
    "2024/03/04": dt.datetime(2024, 3, 4),
    " 2024-03-04\t": dt.datetime(2024, 3, 4),
    "2024-03-01T08:12:00-23:30": dt.datetime(2024, 3, 2, 7, 42),
    "2024-03-01T08:12:00+24:00": None,
    "2024-03-01T08:12:00.123+05:30": dt.datetime(2024, 3, 1, 2, 42, 0, 123000),
    "2024-11-04T18:29:58-05:00": dt.datetime(2024, 11, 4, 23, 29, 58),
    "2024-02-30": None, "2023-02-29": None, "12:00:00": None, "2024-13-01": None, "1709280000": None,
    "n/a": None, "yesterday": None, "": None, None: None, "2024-03-01T24:00:00": None,
    "2024-03/01": None, "2024-03-01T10:00:00.1234567Z": None, "03/15/2024": None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = _one_column(spark, list(TIMESTAMP_CASES))
        got = df.select("s", F.unix_micros(parse_utc_timestamp("s")).alias("us"),
                        parse_utc_date("s").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for row in got:
        want = TIMESTAMP_CASES[row.s]
        if want is None:
            assert row.us is None and row.d is None, row
        else:
            assert row.us == int(want.replace(tzinfo=UTC).timestamp() * 1_000_000), row
            assert row.d == want.date(), row


NUMBER_CASES = [("2", 2, "2.00"), ("2.0", 2, "2.00"), ("2.5", None, "2.50"), ("two", None, None),
                ("-3", -3, "-3.00"), (" 4 ", 4, "4.00"), ("", None, None), (None, None, None),
                ("1,234.56", None, None), ("1.005", None, "1.01"), ("-1.005", None, "-1.01"),
                ("+7", 7, "7.00"), ("99999999999", None, None), ("12,34", None, None), ("1e3", None, None),
                ("0.125", None, "0.13"), ("10000000000.00", None, None), ("9999999999.99", None, "9999999999.99")]


def test_numbers(spark):
    df = _one_column(spark, [c[0] for c in NUMBER_CASES])
    got = {r.s: (r.q, r.p) for r in df.select("s", parse_whole_int("s").alias("q"),
                                              parse_decimal("s").alias("p")).collect()}
    for text, q, p in NUMBER_CASES:
        assert got[text] == (q, None if p is None else decimal.Decimal(p)), text


def test_email_and_status(spark):
    # made-up addresses for the test
    df = _one_column(spark, ["  Jane@EX.com\t", " a@b.co ", "a@b.c", None, "", "x at y.com", "A@@B.COM"])
    got = {r.s: (r.e, r.v) for r in df.select("s", normalize_email("s").alias("e"),
                                              is_valid_email(normalize_email("s")).alias("v")).collect()}
    assert got["  Jane@EX.com\t"] == ("jane@ex.com", True)
    assert got[" a@b.co "] == ("a@b.co", True)
    assert got["a@b.c"] == ("a@b.c", False)
    assert got[None] == (None, False) and got[""] == ("", False) and got["A@@B.COM"][1] is False
    s = _one_column(spark, [" Complete ", "PROCESSING", "on_hold", "", None, "Placed ", "\tShipped"])
    mapped = {r.s: r.m for r in s.select("s", normalize_status("s").alias("m")).collect()}
    assert mapped == {" Complete ": "placed", "PROCESSING": "shipped", "on_hold": "on_hold", "": "",
                      None: None, "Placed ": "placed", "\tShipped": "shipped"}


def test_map_is_one_lookup_and_booleans(spark):
    df = _one_column(spark, ["a", "b", "c", None])
    got = {r.s: r.m for r in df.select("s", map_values("s", {"a": "b", "b": "c"}).alias("m")).collect()}
    assert got == {"a": "b", "b": "c", "c": "c", None: None}
    words = ["true", "T", "Yes", "y", "ON", "1", "false", "F", "no", "n", "off", "0", "maybe", None]
    b = {r.s: r.b for r in _one_column(spark, words).select("s", parse_boolean("s").alias("b")).collect()}
    assert [b[w] for w in words] == [True] * 6 + [False] * 6 + [None, None]
    pads = {r.s: r.c for r in _one_column(spark, ["Z", "ZA", "ZAF", None]).select(
        "s", fit_char("s", 2).alias("c")).collect()}
    assert pads == {"Z": "Z ", "ZA": "ZA", "ZAF": None, None: None}


JSON_CASES = {
    '{"a": 1.50, "b": "x"}': ("1.50", "x"), '{"a":1},': None, '{"a":1} x': None, "{'a':1}": None,
    '{"a":1': None, '{"a":1,}': None, "[1]": None, '{"a":1}{"b":2}': None, '{"a": null}': (None, None),
    '{"a": {"c":1}}': ('{"c":1}', None), '{"a": "1.50"}': ("1.50", None), '{"a": NaN}': None, '"x"': None,
    '{"a": 01}': None, '  {"a": 12345678.90}\t': ("12345678.90", None), '{"a":1}]': None,
    '{"a":1},{"b":2}': None, '{"b": {"a": 5}, "a": 7}': ("7", '{"a":5}'), '{"a": -0.10}': ("-0.10", None),
    '{"a":1.50,"x":{"a":1.5}}': ("1.50", None), '{"a":1e40,"b":-0.10E+2}': ("1e40", "-0.10E+2"),
    '{"a":' + "9" * 44 + '}': ("9" * 44, None), '{"\\u0061":1.50,"b":"a\\"1"}': ("1.50", 'a"1'), '{"a":[1.50],"b":0}': ("[1.5]", "0"),
    '{"a":1,"a":2}': ("2", None), '{"a": "dockyard:end-of-line"}': ("dockyard:end-of-line", None),
    '{"x":{"a":9007199254740992},"a":9007199254740993}': ("9007199254740993", None), '{"x":{"a":12},"a":"12.0"}': ("12.0", None),
}


def test_strict_json_lines(spark):
    df = _one_column(spark, list(JSON_CASES) + ["", "   "]).withColumnRenamed("s", "line")
    got = {r.line: r for r in parse_json_lines(df, "line", ["a", "b"]).collect()}
    for line, want in JSON_CASES.items():
        row = got[line]
        if want is None:
            assert not row._valid and not row._blank, line
        else:
            assert row._valid and (row.a, row.b) == want, line
    assert got[""]._blank and got["   "]._blank


def test_duckdb_statements_agree_with_spark_on_edge_cases(spark, tmp_path):
    """The DuckDB fragments used by the comparison statements parse like the Spark expressions."""
    values = list(TIMESTAMP_CASES) + [c[0] for c in NUMBER_CASES] + [" Complete ", " x "]
    pdf = _one_column(spark, values)
    spark_rows = pdf.select("s", F.unix_micros(parse_utc_timestamp("s")).alias("t"), parse_whole_int("s").alias("q"),
                            parse_decimal("s").alias("p"), normalize_status("s").alias("m")).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("CREATE TABLE v(s VARCHAR)")
    con.executemany("INSERT INTO v VALUES (?)", [(x,) for x in values])
    rows = con.execute(f"SELECT s, epoch_us({duckdb_sql._ts('s')}), {duckdb_sql._int('s')}, "
                       f"{duckdb_sql._dec('s')}, {duckdb_sql._status('s')} FROM v").fetchall()
    assert sorted(map(tuple, spark_rows), key=repr) == sorted(rows, key=repr)
