"""Column functions and generic operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.functions.names import name_key, name_key_text
from wattline.functions.parsing import (
    calendar_date,
    parse_datetime,
    round_to_int,
    strip_text,
    thousands_label,
    to_number,
    version_rank,
)
from wattline.operators.core import (
    exact_percentiles,
    filter_date_range,
    iqr_fences,
    month_windows,
    top_k,
)


def test_to_number_reads_only_plain_decimal_text(spark):
    values = ["1.5", "1e3", "n/d", "1,5", "NaN", "1d", "", None, "-2.", ".5", "12d", "Infinity"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(to_number("v").alias("n")).collect()
    assert [r.n for r in rows] == [1.5, 1000.0, None, None, None, None, None, None, -2.0, 0.5, None, None]


def test_parse_datetime_checks_shape_and_calendar(spark):
    values = [
        "2024-02-29T05:00:00",
        "2024-02-30T05:00:00",
        "05/03/2024 14:00",
        "2024",
        "2024-01-01",
        "2024-01-01 07:00:00",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_datetime("v").alias("t"), calendar_date("v").alias("d")).collect()
    assert [r.t for r in rows] == [
        dt.datetime(2024, 2, 29, 5),
        None,
        None,
        None,
        None,
        dt.datetime(2024, 1, 1, 7),
        None,
    ]
    assert [r.d for r in rows][4] == dt.date(2024, 1, 1)


def test_version_rank_puts_unknown_and_null_above_txr(spark):
    values = ["TX1", "TX2", "TX3", "TXF", "TXR", "TX9", "txr", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(version_rank("v").alias("r")).collect()
    assert [r.r for r in rows] == [1, 2, 3, 4, 5, 6, 6, 6]


@pytest.mark.parametrize(
    "name, key",
    [
        ("Peñón 2", "PENON"),
        ("Alba G3", "ALBA"),
        ("Alba CC 1", "ALBA CC"),
        ("Alba CC2", "ALBA CC"),
        ("Alba 3 1", "ALBA 3"),
        ("Alba 1 Vapor", "ALBA 1 VAPOR"),
        ("Alba 1 ", "ALBA 1"),
        ("PENON 5", "PENON"),
        (None, None),
    ],
)
def test_name_key_text(name, key):
    assert name_key_text(name) == key


def test_name_key_column_matches_python(spark):
    names = ["Peñón 2", "Córquen 1 Vapor", "ALTO PORA 1", None, "ﬁlo 2"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(name_key("n").alias("k")).collect()
    assert [r.k for r in rows] == [name_key_text(n) for n in names]


def test_strip_text_removes_unicode_space_only_at_the_ends(spark):
    rows = spark.createDataFrame([("\t Peñón  1  ",), (None,)], "v string")
    assert [r.s for r in rows.select(strip_text("v").alias("s")).collect()] == ["Peñón  1", None]


def test_round_to_int_is_half_to_even(spark):
    rows = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (None,)], "v double")
    assert [r.r for r in rows.select(round_to_int("v").alias("r")).collect()] == [2, 4, -2, None]


def test_thousands_label(spark):
    rows = spark.createDataFrame([(1234.5,), (0.456,), (2.675,), (-1234567.125,)], "v double")
    labels = [r.s for r in rows.select(thousands_label("v").alias("s")).collect()]
    assert labels == ["1,234.50", "0.46", "2.67", "-1,234,567.12"]


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "v double")
    (q,) = df.agg(exact_percentiles("v", (0.25, 0.5, 0.75)).alias("q")).first()
    assert q == [1.75, 2.5, 3.25]


@pytest.mark.parametrize(
    "values, kept",
    [
        ([1, 2, 3, 4, 7], [1, 2, 3, 4, 7]),
        ([1, 2, 3, 4, 8], [1, 2, 3, 4]),
        ([5, 5, 5, 5, 6], [5, 5, 5, 5]),
    ],
)
def test_iqr_fences_are_inclusive(spark, values, kept):
    df = spark.createDataFrame([("p", float(v)) for v in values], "g string, v double")
    fenced = df.join(iqr_fences(df, ["g"], "v"), "g")
    inside = fenced.where((F.col("v") >= F.col("lower")) & (F.col("v") <= F.col("upper")))
    assert sorted(r.v for r in inside.collect()) == [float(v) for v in kept]


def test_filter_date_range_rejects_reversed_range(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "date date")
    with pytest.raises(ValueError):
        filter_date_range(df, "2024-02-01", "2024-01-01")


def test_trailing_window_spans_days_plus_one_dates(spark):
    dates = [dt.date(2024, 2, 28) + dt.timedelta(days=i) for i in range(40)]
    df = spark.createDataFrame([(d,) for d in dates], "date date")
    kept = filter_date_range(df, end="2024-03-31", lookback_days=30).collect()
    got = sorted(r.date for r in kept)
    assert got[0] == dt.date(2024, 3, 1) and got[-1] == dt.date(2024, 3, 31) and len(got) == 31


def test_month_windows(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15), dt.date(2024, 3, 10))], "s date, e date")
    rows = month_windows(df, "s", "e").select("month_start", "month_end").orderBy("month_start").collect()
    assert [(r.month_start, r.month_end) for r in rows] == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
        (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
        (dt.date(2024, 3, 1), dt.date(2024, 3, 10)),
    ]


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 3.0), ("d", None)], "k string, v double")
    rows = top_k(df, [F.col("v").desc_nulls_last(), F.col("k")], 3).orderBy("position").collect()
    assert [(r.k, r.position) for r in rows] == [("c", 1), ("a", 2), ("b", 3)]
