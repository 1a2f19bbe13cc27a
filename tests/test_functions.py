"""Cleaning functions: number and date parsing, keys, labels and formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkboard.functions.dates import date_bucket, iso_text, parse_timestamp
from sparkboard.functions.display import format_currency, format_integer, format_number
from sparkboard.functions.numbers import parse_number_declared, parse_number_guessed
from sparkboard.functions.text import category_label, match_key

NUMBER_VECTORS = [
    # text, guessed, declared ',', declared '.'
    ("1.234,56", 1234.56, 1234.56, 1.23456),
    ("1,234.56", 1234.56, 1.23456, 1234.56),
    ("1,234", 1.234, 1.234, 1234.0),
    ("1.234", 1.234, 1234.0, 1.234),
    ("1.234.567", 1234567.0, 1234567.0, None),
    ("1,234,567", 1234567.0, None, 1234567.0),
    ("(12,5)", -12.5, -12.5, -125.0),
    ("1 234,5", 1234.5, 1234.5, 12345.0),
    ("(-5)", -5.0, None, None),
    ("$5", None, None, None),
    ("5%", None, None, None),
    ("1d", None, None, None),
    ("n/d", None, None, None),
    ("NaN", None, None, None),
    ("-", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    (" 12,50 ", 12.5, 12.5, 1250.0),
    ("+7", 7.0, 7.0, 7.0),
    ("1.234,56.7", None, 1234.567, None),
]


def _one_column(spark, values, schema="s string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_number_parsers_match_vectors(spark):
    df = _one_column(spark, [v[0] for v in NUMBER_VECTORS])
    rows = df.select(
        "s",
        parse_number_guessed("s").alias("g"),
        parse_number_declared("s", ",").alias("c"),
        parse_number_declared("s", ".").alias("p"),
    ).collect()
    got = {r["s"]: (r["g"], r["c"], r["p"]) for r in rows}
    for text, guessed, comma, point in NUMBER_VECTORS:
        assert got[text] == pytest.approx((guessed, comma, point), nan_ok=False), text


def test_declared_parser_takes_a_mark_per_row(spark):
    df = spark.createDataFrame([("1.234,5", ","), ("1.234,5", "."), ("1,5", ",")], "s string, m string")
    got = [r[0] for r in df.select(parse_number_declared("s", "m")).collect()]
    assert got == [1234.5, 1.2345, 1.5]


DATE_VECTORS = [
    # text, day first, month first
    ("01/05/2025", dt.datetime(2025, 5, 1), dt.datetime(2025, 1, 5)),
    ("1-5-2025 9:30", dt.datetime(2025, 5, 1, 9, 30), dt.datetime(2025, 1, 5, 9, 30)),
    ("05/13/2025", dt.datetime(2025, 5, 13), dt.datetime(2025, 5, 13)),
    ("13/05/2025", dt.datetime(2025, 5, 13), dt.datetime(2025, 5, 13)),
    ("2025/05/01", dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 1)),
    ("2025-05-01T10:30:00", dt.datetime(2025, 5, 1, 10, 30), dt.datetime(2025, 5, 1, 10, 30)),
    ("2025-05-01 10:30:00.250", dt.datetime(2025, 5, 1, 10, 30), dt.datetime(2025, 5, 1, 10, 30)),
    (" 2025-05-01T10:30:00.814 ", dt.datetime(2025, 5, 1, 10, 30), dt.datetime(2025, 5, 1, 10, 30)),
    ("31/02/2025", None, None),
    ("01/05/25", None, None),
    ("10:30:00", None, None),
    ("sin fecha", None, None),
    ("00/00/0000", None, None),
    ("0000-01-01", None, None),
    ("2025-05-01 24:00", None, None),
    ("29/02/2024 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("", None, None),
    (None, None, None),
]


def test_timestamp_parser_matches_vectors(spark):
    df = _one_column(spark, [v[0] for v in DATE_VECTORS])
    rows = df.select("s", parse_timestamp("s", True).alias("d"),
                     parse_timestamp("s", False).alias("m")).collect()
    got = {r["s"]: (r["d"], r["m"]) for r in rows}
    for text, day_first, month_first in DATE_VECTORS:
        assert got[text] == (day_first, month_first), text


def test_timestamp_parser_takes_order_per_row(spark):
    df = spark.createDataFrame([("02/03/2025", True), ("02/03/2025", False), ("02/03/2025", None)],
                               "s string, f boolean")
    got = [r[0] for r in df.select(parse_timestamp("s", "f")).collect()]
    assert got == [dt.datetime(2025, 3, 2), dt.datetime(2025, 2, 3), dt.datetime(2025, 3, 2)]


def test_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        got = _one_column(spark, ["03/04/2022 02:30"]).select(parse_timestamp("s")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2022, 4, 3, 2, 30)


def test_keys_and_labels(spark):
    df = _one_column(spark, [" Cafe ", "cafe", None, " CAFE　", "\tcafe", "  "])
    rows = df.select(match_key(F.col("s")).alias("k"), category_label(F.col("s")).alias("l")).collect()
    assert [r["k"] for r in rows] == ["cafe", "cafe", "", "cafe", "\tcafe", ""]
    assert [r["l"] for r in rows] == ["Cafe", "cafe", "(Sin valor)", "CAFE", "\tcafe", ""]


def test_buckets_and_iso_text(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 5, 1, 9, 3, 7, 250),), (dt.datetime(2025, 12, 31),), (None,)],
                               "t timestamp_ntz")
    rows = df.select(date_bucket(F.col("t"), "year"), date_bucket(F.col("t"), "month"),
                     date_bucket(F.col("t"), "day"), date_bucket(F.col("t"), "week"),
                     iso_text(F.col("t"))).collect()
    assert tuple(rows[0]) == ("2025", "2025-05", "2025-05-01", "2025-05-01", "2025-05-01 09:03:07.000250")
    assert rows[1][4] == "2025-12-31 00:00:00"
    assert rows[2][4] is None


def test_display_formats(spark):
    df = spark.createDataFrame([(-1234.5,), (1234567.891,), (0.005,), (2.0,), (None,), (-0.001,)], "v double")
    rows = df.select(format_currency(F.col("v")), format_integer(F.col("v")),
                     format_number(F.col("v"))).collect()
    assert tuple(rows[0]) == ("-$1,234.50", "-1,235", "-1,234.50")
    assert tuple(rows[1]) == ("$1,234,567.89", "1,234,568", "1,234,567.89")
    assert rows[2][0] == "$0.01"
    assert rows[3][2] == "2"
    assert tuple(rows[4]) == ("-", "-", "-")
    assert rows[5][0] == "$0.00"


def test_padding_of_any_length_is_trimmed(spark):
    pad = " " * 70
    row = spark.createDataFrame([("01/05/2025" + pad, "5" + pad)], "d string, n string").select(
        parse_timestamp("`d`").cast("string").alias("d"), parse_number_guessed("`n`").alias("n")).first()
    assert tuple(row) == ("2025-05-01 00:00:00", 5.0)
