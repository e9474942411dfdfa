"""Filters, stored clean tables and the smaller reports, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from wattline.plans import generation_reports, offer_reports
from wattline.plans.feeds import offer_coverage_by_plant, offer_hour_coverage
from wattline.plans.market import daily_merit_order, operator_spot_value_monthly
from wattline.sources.tables import CLEAN_SCHEMAS, LANDED_SCHEMAS

MAY = lambda day: dt.date(2024, 5, day)
OFFERS = "offers/2024-05/run-0000{}.json"
GENERATION = "generation/2024-05/run-0000{}.json"


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """A data folder with two operators, three plants and a few records each."""
    folder = str(tmp_path_factory.mktemp("market"))
    rows = {
        "plant_master": [(1, "P1", "ALFA", "Solar", "2020-01-01"), (2, "P2", "BETA", "Termica", "2020-01-01"),
                         (3, "P3", "GAMA", "Solar", "2020-01-01")],
        "plant_registry": [(1, "ALFA", "ONE", None, None, None), (2, "BETA", "ONE", None, None, None),
                           (3, "GAMA", "TWO", None, None, None)],
        "name_aliases": [],
        "operator_overrides": [],
        "offer_feed": [
            (OFFERS.format(1), 0, "2023-01-01T05:00:00", "P1", "999"),
            (OFFERS.format(1), 1, "2024-05-01T05:00:00", "P1", "100"),
            (OFFERS.format(1), 2, "2024-05-01T05:00:00", "P2", "250"),
            (OFFERS.format(1), 3, "2024-05-02T05:00:00", "P1", "120"),
            (OFFERS.format(1), 4, "2024-05-02T05:00:00", "P3", "12\n"),
            (OFFERS.format(2), 0, "2024-05-03T05:00:00", "P3", "300"),
            (OFFERS.format(3), 0, "2024-05-09T05:00:00", "P3", "7"),
            (OFFERS.format(3), 1, "2023-02-30T05:00:00", "P3", "7"),
        ],
        "generation_feed": [
            (GENERATION.format(1), 0, "2024-05-01", "P1", "10", "100", "n/d"),
            (GENERATION.format(1), 1, "2024-05-01", "P2", "20", "50", "80"),
            (GENERATION.format(1), 2, "2024-05-02", "P3", "5", "5", "4"),
        ],
        "spot_feed": [("spot/2024-05/run-00001.json", 0, "PB_Nal", "2024-05-01T00:00:00", "10", "TX1")],
        "spot_books": [],
    }
    for name, table in rows.items():
        spark.createDataFrame(table, LANDED_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def seen(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_offer_filters(spark, market):
    report = lambda **f: seen(offer_reports.run_offer_daily_by_plant(spark, market, **f), "date", "plant_code", "offer_price")
    everything = [(MAY(1), "P1", 100.0), (MAY(1), "P2", 250.0), (MAY(2), "P1", 120.0), (MAY(2), "P3", None), (MAY(3), "P3", 300.0)]
    assert report() == everything  # the old record and the file with a malformed time are out
    assert report(start="2024-05-02", end="2024-05-02") == everything[2:4]
    assert report(start="2023-01-01", end="2023-12-31") == [(dt.date(2023, 1, 1), "P1", 999.0)]
    assert report(operators=["ONE"], gen_types=["Solar"]) == [everything[0], everything[2]]
    assert report(unit_names=["BETA"], operators=[]) == [everything[1]]
    with pytest.raises(ValueError):
        report(start="2024-05-02", end="2024-05-01")


def test_generation_filters(spark, market):
    report = lambda **f: seen(generation_reports.run_generation_daily_total(spark, market, **f), "date", "actual")
    assert report() == [(MAY(1), 30.0), (MAY(2), 5.0)]
    assert report(end="2024-05-01", gen_types=["Termica"]) == [(MAY(1), 20.0)]
    assert report(unit_names=["GAMA"]) == [(MAY(2), 5.0)]


def test_redispatch_needs_both_values(spark, market):
    got = generation_reports.run_redispatch_impact(spark, market)
    assert seen(got, "date", "gen_type", "redispatch_shift", "redispatch_moved", "plants") == [
        (MAY(1), "Termica", 30.0, 30.0, 1),
        (MAY(2), "Solar", -1.0, 1.0, 1),
    ]


def test_offer_hours_and_spread(spark, market):
    feed = spark.createDataFrame(
        [("o/1", i, f"2024-05-01T{h:02}:00:00", p, v) for i, (h, p, v) in enumerate(
            [(5, "P1", "1"), (5, "P1", "2"), (6, "P1", "3"), (7, "P1", "n/d"), (8, "P2", ""), (9, None, "4")])],
        LANDED_SCHEMAS["offer_feed"],
    )
    assert seen(offer_hour_coverage(feed), "plant_code", "hours", "offer_price") == [("P1", 2, 2.0), ("P2", 0, None)]
    assert seen(offer_coverage_by_plant(feed), "plant_code", "share", "plant_share") == [("P1", 2 / 24, 2 / 24), ("P2", 0.0, 0.0)]
    spread = offer_reports.run_operator_offer_spread(spark, market, start="2024-05-01", end="2024-05-01")
    assert seen(spread, "operator", "min_price", "max_price", "spread", "plants") == [("ONE", 100.0, 250.0, 150.0, 2)]


def generation(spark, rows):
    return spark.createDataFrame(
        [(MAY(d), operator, plant, None, "Solar", float(actual), 0.0, 0.0) for d, operator, plant, actual in rows],
        CLEAN_SCHEMAS["generation"],
    )


def test_reporting_gaps(spark):
    gen = generation(spark, [(d, "X", "A", 0) for d in (1, 2, 5, 6)] + [(d, "X", "B", 1) for d in (7, 8)])
    assert seen(generation_reports.generation_reporting_gaps(gen), "*") == [
        ("A", MAY(3), MAY(4), 2, False),
        ("A", MAY(7), MAY(8), 2, True),
    ]


def test_merit_order_and_captured_price(spark):
    gen = generation(spark, [(1, "X", "A", 5), (1, "X", "B", 10), (1, "Y", "C", 20), (2, "X", "A", 5)])
    offers = spark.createDataFrame(
        [(MAY(1), None, p, None, None, None, price) for p, price in (("A", 300.0), ("B", 100.0), ("C", 200.0))],
        CLEAN_SCHEMAS["offers"],
    )
    assert seen(daily_merit_order(offers, gen), "position", "plant_code", "cumulative_actual") == [
        (1, "B", 10.0), (2, "C", 30.0), (3, "A", 35.0)
    ]
    spot = spark.createDataFrame([(MAY(1), 0, 100.0), (MAY(1), 1, 300.0)], CLEAN_SCHEMAS["spot_prices"])
    assert seen(operator_spot_value_monthly(spot, gen), "*") == [
        (MAY(1), "X", 15.0, 3000.0, 200.0, 5.0), (MAY(1), "Y", 20.0, 4000.0, 200.0, 0.0)
    ]
