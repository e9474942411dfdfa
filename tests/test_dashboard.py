"""Dashboard reports and load plans on the sample tables and on hand-made files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from data_folders import data_root
from oracle import assert_same_rows
from wattline.catalog import QUERIES
from wattline.plans import feeds
from wattline.plans.dashboard import Selection, run_publish_dashboard_reports
from wattline.sources.tables import LANDED_SCHEMAS, read_landed

D = dt.date


def published(spark, folder, name):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/reports/{name}").collect()]


def test_default_reports_equal_their_queries(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    found = run_publish_dashboard_reports(spark, data_dir, scratch).collect()
    assert len(found) == 17
    ranges = {r["table"]: r for r in QUERIES["default_date_ranges"](spark, data_dir).collect()}
    tables = {"spot": "spot_prices", "offers": "offers", "generation": "generation"}
    for row in found:
        want = [tuple(r) for r in QUERIES[row["report"]](spark, data_dir).collect()]
        assert row["rows"] == len(want)
        assert_same_rows(published(spark, scratch, row["report"]), want)
        dates = ranges[tables[row["page"]]]
        assert (row["start_date"], row["end_date"]) == (dates["default_start"], dates["default_end"])


def test_selected_reports_equal_their_queries(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    dates = {"start": "2024-03-01", "end": "2024-05-31"}
    types = {"gen_types": ["Solar", "Hidraulica"]}
    run_publish_dashboard_reports(
        spark,
        data_dir,
        scratch,
        spot_chosen=Selection(**dates),
        offers_chosen=Selection(**dates, **types, remove_outliers=True),
        generation_chosen=Selection(**dates, **types),
    )
    chosen = {
        "spot_hourly_matrix": dates,
        "offer_plant_matrix": dates | types | {"remove_outliers": True},
        "offer_facet_options": dates | types,
        "generation_top_operators": dates | types,
        "deviation_top_plants": dates | types,
        "generation_facet_options": dates | types,
    }
    for name, filters in chosen.items():
        want = [tuple(r) for r in QUERIES[name](spark, data_dir, **filters).collect()]
        assert want, name
        assert_same_rows(published(spark, scratch, name), want)


def files(spark, feed, *names):
    """One record per file; a file named with ``!`` has a malformed time. Made up for the test."""
    fields = LANDED_SCHEMAS[feed].fieldNames()
    rows = []
    for name in names:
        time = "2024-02-30T00:00:00" if "!" in name else "2024-02-01T00:00:00"
        values = {"batch": name, "seq": 0, "ts": time, "date": time}
        rows.append(tuple(values.get(f) for f in fields))
    return spark.createDataFrame(rows, LANDED_SCHEMAS[feed])


def test_generation_of_a_period_is_filtered_before_the_shuffle(spark):
    feed = read_landed(spark, os.path.join(data_root(), "sf0.001"), "generation_feed")
    records = feeds.records_in_window(feed, "date", True, "2024-03-01", "2024-03-31")
    plan = feeds.generation_batch_partials(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("2024-03-01") > plan.rindex("Exchange")  # further down, next to the scan


def test_a_period_without_records_needs_a_usable_file(spark):
    plants = spark.createDataFrame(
        [], "plant_code string, operator string, unit_name string, gen_type string, commissioned date"
    )
    period = {"start": "2020-01-01", "end": "2020-01-31"}
    for build, feed, folder in (
        (feeds.offers_in_window, "offer_feed", "offers"),
        (feeds.generation_in_window, "generation_feed", "generation"),
    ):
        usable = files(spark, feed, f"{folder}/2024-02/a.json", f"{folder}/2024-02/b!.json")
        assert build(usable, plants, **period).collect() == []
        with pytest.raises(feeds.NoUsableBatch):
            build(files(spark, feed, f"{folder}/2024-02/b!.json"), plants, **period)
