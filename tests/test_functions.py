"""Column functions on hand-built values, odd ones included."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from thermoflow.functions import (date_parts, epoch_text_to_timestamp, field_count, format_date, parse_date,
                                  parse_date_strict, parse_measure, split_fields, truncate_runtime)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_split_fields(spark):
    got = one_column(spark, ["a,,b,,", ",,,", "", 'a,"p,q"', "x,y\r", "a,,\r", "a\tb,c"], split_fields)
    assert got == [["a", "", "b"], [], [""], ["a", '"p', 'q"'], ["x", "y\r"], ["a", "", "\r"], ["a\tb", "c"]]


def test_field_count_threshold(spark):
    lines = [",".join(["x"] * n) for n in (15, 16, 17, 18)] + [",".join(["x"] * 16) + ",,,"]
    got = one_column(spark, lines, lambda c: field_count(split_fields(c)) >= 17)
    assert got == [False, False, True, True, False]


def test_parse_date_lenient(spark):
    texts = ["5/1/2014", "05/01/2014 0:00", "2/30/2014", "4/31/2014", "13/1/2014", "", "unknown",
             "5/1/14", " 5/1/2014", "5/1/20145", None, "1/15/2014"]
    d = datetime.date
    assert one_column(spark, texts, parse_date) == [
        d(2014, 5, 1), d(2014, 5, 1), d(2014, 3, 2), d(2014, 5, 1), d(2015, 1, 1),
        None, None, None, None, None, None, d(2014, 1, 15)]


def test_parse_date_reads_the_whole_range(spark):
    texts = ["1/1/0001", "10/1/9999", "12/31/9999", "12/32/9999", "1/1/0000", "13/1/0000"]
    d = datetime.date
    assert one_column(spark, texts, parse_date) == [d(1, 1, 1), d(9999, 10, 1), d(9999, 12, 31), None, None, d(1, 1, 1)]
    assert one_column(spark, texts, parse_date_strict) == [d(1, 1, 1), d(9999, 10, 1), d(9999, 12, 31), None, None, None]


def test_parse_date_strict(spark):
    texts = ["5/1/2014", "05/01/2014", "2/30/2014", "13/1/2014", "5/1/2014 0:00", "5/1/14", "",
             "2/29/2016", "2/29/2015"]
    d = datetime.date
    assert one_column(spark, texts, parse_date_strict) == [
        d(2014, 5, 1), d(2014, 5, 1), None, None, None, None, None, d(2016, 2, 29), None]


def test_format_and_parts_round_trip(spark):
    df = spark.createDataFrame([("1/15/2014",), ("5/4/2014",), ("12/31/1999",)], "t string")
    parsed = df.select(parse_date(F.col("t")).alias("d"))
    parts = date_parts(F.col("d"))
    rows = parsed.select("d", format_date(F.col("d")).alias("f"), *[c.alias(n) for n, c in parts.items()]).collect()
    assert [r.f for r in rows] == ["01/15/2014", "05/04/2014", "12/31/1999"]
    assert all(r.rebuilt == r.d for r in rows)
    assert [(r.year, r.month, r.day) for r in rows] == [(2014, 1, 15), (2014, 5, 4), (1999, 12, 31)]
    back = parsed.select(parse_date_strict(format_date(F.col("d"))).alias("b"), "d").collect()
    assert all(r.b == r.d for r in back)


def test_parse_measure(spark):
    texts = [" 1.5 ", "1e3", "-0.5", "", "n/a", "--", "1,5", "0x1p3", "1_000", "NaN", "-nan", "inf",
             "-Infinity", "+INF", ".5", "5.", None]
    got = one_column(spark, texts, parse_measure)
    assert got[:3] == [1.5, 1000.0, -0.5]
    assert got[3:9] == [None] * 6
    assert math.isnan(got[9]) and math.isnan(got[10])
    assert got[11:16] == [math.inf, -math.inf, math.inf, 0.5, 5.0]
    assert got[16] is None


def test_truncate_runtime(spark):
    texts = ["12.9", "-12.9", "-3.7", "NaN", "1e30", "inf", "abc", "9223372036854775807", "-9223372036854775808"]
    assert one_column(spark, texts, truncate_runtime) == [12, -12, -3, None, None, None, None, None,
                                                          -9223372036854775808]


def test_epoch_text_units(spark):
    ms = one_column(spark, ["1398937990"], lambda c: epoch_text_to_timestamp(c, "ms"))[0]
    s = one_column(spark, ["1398937990"], lambda c: epoch_text_to_timestamp(c, "s"))[0]
    assert ms == datetime.datetime(1970, 1, 17, 4, 35, 37, 990000)
    assert s == datetime.datetime(2014, 5, 1, 9, 53, 10)
    with pytest.raises(ValueError):
        epoch_text_to_timestamp(F.lit("1"), "minutes")
