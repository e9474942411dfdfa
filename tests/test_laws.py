"""Laws the reports promise, and approximate quantiles checked by brute force."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from wattline.catalog import QUERIES


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def run(spark, name, data_dir):
    return QUERIES[name](spark, data_dir)


def within_rank_window(value: float, values: list[float], p: float, slack: float = 0.01) -> bool:
    """True when ``value`` lies between the order statistics at the allowed positions."""
    xs = sorted(values)
    n = len(xs)
    lo = min(max(math.floor((p - slack) * (n - 1)), 0), n - 1)
    hi = min(max(math.ceil((p + slack) * (n - 1)), 0), n - 1)
    return xs[lo] - 1e-9 <= value <= xs[hi] + 1e-9


def test_approx_monthly_quartiles_stay_in_the_rank_window(spark, data_dir):
    approx = {r.month: r for r in run(spark, "approx_spot_monthly_distribution", data_dir).collect()}
    exact = {r.month: r for r in run(spark, "spot_monthly_distribution", data_dir).collect()}
    daily = run(spark, "spot_daily_stats", data_dir)
    by_month = defaultdict(list)
    for r in daily.select(F.trunc("date", "MM").alias("m"), "mean_price").collect():
        by_month[r.m].append(r.mean_price)
    assert approx.keys() == exact.keys() == by_month.keys()
    for month, row in approx.items():
        values = by_month[month]
        assert row.min_price == pytest.approx(exact[month].min_price)
        assert row.max_price == pytest.approx(exact[month].max_price)
        assert row.mean_price == pytest.approx(exact[month].mean_price)
        for p, got in ((0.25, row.p25_price), (0.5, row.median_price), (0.75, row.p75_price)):
            assert within_rank_window(got, values, p)


def test_approx_offer_fences_stay_in_the_rank_window(spark, data_dir):
    fences = run(spark, "approx_offer_fences", data_dir).collect()
    daily = run(spark, "offer_daily_by_plant", data_dir).where(F.col("offer_price").isNotNull())
    by_plant = defaultdict(list)
    for r in daily.select("plant_code", "offer_price").collect():
        by_plant[r.plant_code].append(r.offer_price)
    assert {r.plant_code for r in fences} == by_plant.keys()
    for r in fences:
        values = by_plant[r.plant_code]
        assert r.days == len(values)
        assert within_rank_window(r.q1, values, 0.25) and within_rank_window(r.q3, values, 0.75)
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1), rel=1e-9)
        assert r.upper == pytest.approx(r.q3 + 1.5 * (r.q3 - r.q1), rel=1e-9)


def test_clean_and_outlier_rows_partition_the_priced_rows(spark, data_dir):
    keys = ["operator", "gen_type", "plant_code", "unit_name", "date"]
    priced = run(spark, "offer_daily_by_plant", data_dir).where(F.col("offer_price").isNotNull()).select(*keys)
    clean = run(spark, "offer_daily_by_plant_clean", data_dir).select(*keys)
    outliers = run(spark, "offer_outliers", data_dir).select(*keys)
    assert clean.intersect(outliers).count() == 0
    both = clean.unionByName(outliers)
    assert both.exceptAll(priced).count() == 0 and priced.exceptAll(both).count() == 0


def test_hours_and_missing_hours_add_up_to_24(spark, data_dir):
    rows = run(spark, "spot_hour_coverage", data_dir).collect()
    assert rows and all(r.hours + len(r.missing) == 24 for r in rows)
    dates = sorted(r.date for r in rows)
    assert (dates[-1] - dates[0]).days + 1 == len(dates)


@pytest.mark.parametrize("name, group", [("monthly_generation_mix", "month"), ("operator_generation_share", "month")])
def test_shares_of_a_month_add_up_to_one(spark, data_dir, name, group):
    sums = run(spark, name, data_dir).groupBy(group).agg(F.sum("share").alias("s")).collect()
    assert sums and all(r.s == pytest.approx(1.0) for r in sums)


def test_daily_deviation_is_actual_minus_scheduled_totals(spark, data_dir):
    dev = {r.date: r.deviation for r in run(spark, "deviation_daily_total", data_dir).collect()}
    actual = {r.date: r.actual for r in run(spark, "generation_daily_total", data_dir).collect()}
    scheduled = {
        r.date: r.s
        for r in run(spark, "build_generation", data_dir).groupBy("date").agg(F.sum("scheduled").alias("s")).collect()
    }
    assert dev.keys() == actual.keys()
    for d, v in dev.items():
        assert v == pytest.approx(actual[d] - scheduled[d], rel=1e-9, abs=1e-3)


def test_kept_audit_rows_are_the_spot_table(spark, data_dir):
    audit = run(spark, "spot_version_audit", data_dir).where("kept").select("date", "hour", "price")
    spot = run(spark, "build_spot_prices", data_dir)
    assert audit.exceptAll(spot).count() == 0 and spot.exceptAll(audit).count() == 0


def test_unpivot_restores_24_cells_per_workbook_row(spark, data_dir):
    counts = run(spark, "unpivot_spot_books", data_dir).groupBy("book", "sheet_row").count()
    assert counts.where("count != 24").count() == 0
