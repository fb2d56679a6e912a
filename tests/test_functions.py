import datetime as dt

from pyspark.sql import functions as F

from countertrends.functions import (area_key, int_or_zero, is_header_copy, normalize_name,
                                     report_day, week_label, week_start)


def test_normalize_name(spark):
    rows = [("  Upper,  Eltor ",), ("CÖREL ",), ("Dorne*",), ("a\tb",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(normalize_name("s")).collect()]
    assert got == ["upper eltor", "cörel", "dorne*", "a b", None]


def test_area_key_falls_back_to_country(spark):
    rows = [(None, "Borduria"), ("", "Borduria"), (" ", "Borduria"), ("NaN", "Borduria"),
            ("North ", "Atlantis")]
    df = spark.createDataFrame(rows, "state string, country string")
    got = [r[0] for r in df.select(area_key("state", "country")).collect()]
    assert got == ["borduria", "borduria", "borduria", "borduria", "north"]


def test_int_or_zero(spark):
    rows = [("12",), ("+5",), ("-7",), (" 12",), ("1.0",), ("n/a",), ("-",), ("",), (None,),
            ("99999999999999999999",), ("9223372036854775807",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(int_or_zero("s")).collect()]
    assert got == [12, 5, -7, 0, 0, 0, 0, 0, 0, 0, 9223372036854775807]


def test_report_day(spark):
    rows = [("2020-02-24T18:00:00",), ("2020-02-30T18:00:00",), ("2020-02-24T24:00:00",),
            ("2020-02-24 18:00:00",), ("24/02/2020",), ("",), (None,), ("2021-01-01T00:00:59",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(report_day("s")).collect()]
    assert got == [dt.date(2020, 2, 24), None, None, None, None, None, None, dt.date(2021, 1, 1)]


def test_header_copy_is_exact(spark):
    rows = [("a", "b"), ("x", "y"), ("A", "b"), (None, "b"), ("a ", "b")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(is_header_copy(["a", "b"])).collect()]
    assert got == [True, False, False, False, False]


def test_iso_weeks(spark):
    days = [dt.date(2020, 12, 31), dt.date(2021, 1, 3), dt.date(2021, 1, 4), dt.date(2020, 2, 24)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [(r[0], r[1]) for r in df.select(week_start("d"), week_label("d")).collect()]
    assert got == [(dt.date(2020, 12, 28), "W53"), (dt.date(2020, 12, 28), "W53"),
                   (dt.date(2021, 1, 4), "W1"), (dt.date(2020, 2, 24), "W9")]


def test_week_start_is_monday(spark):
    df = spark.range(0, 30).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("d"))
    assert {r[0] for r in df.select(F.dayofweek(week_start("d"))).collect()} == {2}
