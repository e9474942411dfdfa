"""Reports on a few hand-made rows, with every expected row written out."""

from __future__ import annotations

import datetime as dt

from wattline.plans import feeds
from wattline.plans.market import generation_weighted_offer
from wattline.plans.offer_reports import facet_options, offer_plant_matrix
from wattline.plans.spot import late_correction_report, merge_spot_sources, spot_hourly_matrix
from wattline.sources.tables import CLEAN_SCHEMAS, LANDED_SCHEMAS

D = dt.date


def landed(spark, name, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMAS[name]).coalesce(1)


def clean(spark, name, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMAS[name]).coalesce(1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_hourly_matrix_has_every_hour_and_a_31_day_window(spark):
    spot = clean(spark, "spot_prices", [(D(2024, 2, 29), 0, 9.0), (D(2024, 3, 1), 5, 10.0), (D(2024, 3, 31), 0, 7.0)])
    matrix = spot_hourly_matrix(spot)
    assert matrix.columns == ["date"] + [f"h{h}" for h in range(24)]
    got = {r.date: {c: v for c, v in r.asDict().items() if c != "date" and v is not None} for r in matrix.collect()}
    assert got == {D(2024, 3, 1): {"h5": 10.0}, D(2024, 3, 31): {"h0": 7.0}}


def test_merged_spot_sources_prefer_the_feed(spark):
    feed = clean(spark, "spot_prices", [(D(2024, 1, 1), 0, 10.0), (D(2024, 1, 1), 1, 5.0)])
    book = clean(spark, "spot_prices", [(D(2024, 1, 1), 0, 12.0), (D(2023, 1, 1), 1, 12.0)])
    assert rows_of(merge_spot_sources(feed, book)) == [
        (D(2023, 1, 1), 1, 12.0, None, 12.0, None),
        (D(2024, 1, 1), 0, 10.0, 10.0, 12.0, -2.0),
        (D(2024, 1, 1), 1, 5.0, 5.0, None, None),
    ]


def test_late_corrections_compare_first_and_winning_figures(spark):
    hour = "2024-03-01T05:00:00"
    feed = landed(
        spark,
        "spot_feed",
        [
            ("s/2024-03/1", 0, "PB_Nal", hour, "n/d", "TX1"),
            ("s/2024-03/1", 1, "PB_Nal", hour, "10", "TX1"),
            ("s/2024-03/2", 0, "PB_Nal", hour, "12.5", "TXR"),
            ("s/2024-03/1", 2, "PB_Nal", "2024-03-01T06:00:00", "8", "TX1"),
            ("s/2024-03/1", 3, "PB_Nal", "2024-03-01T07:00:00", "8", "TX1"),
            ("s/2024-03/2", 1, "PB_Nal", "2024-03-01T07:00:00", "n/d", "TX2"),
        ],
    )
    assert rows_of(late_correction_report(feed)) == [
        (D(2024, 3, 1), 5, "TX1", 10.0, "TXR", 12.5, 2.5),
        (D(2024, 3, 1), 6, "TX1", 8.0, "TX1", 8.0, 0.0),
    ]


def test_plant_matrix_rounds_half_to_even_and_ranks_nulls_last(spark):
    day = D(2024, 1, 1)
    daily = clean(
        spark,
        "offers",
        [
            (day, "A", "P1", "U1", "Solar", None, 2.5),
            (D(2024, 1, 2), "A", "P1", "U1", "Solar", None, 4.5),
            (day, "B", "P2", "U2", "Hydro", None, 3.5),
            (day, "C", "P3", "U3", "Hydro", None, None),
        ],
    )
    got = [tuple(r)[2:] for r in offer_plant_matrix(daily).orderBy("position", "date").collect()]
    assert got == [
        ("P1", "U1", day, 2, 4, 1),
        ("P1", "U1", D(2024, 1, 2), 4, 4, 1),
        ("P2", "U2", day, 4, 4, 2),
        ("P3", "U3", day, None, None, 3),
    ]


def test_facets_narrow_from_operator_to_type_to_unit(spark):
    day = D(2024, 1, 1)
    rows = [("A", "U1", "Solar"), ("A", "U2", "Hydro"), ("B", "u3", "Wind"), (None, None, "Solar")]
    offers = clean(spark, "offers", [(day, o, "P", u, t, None, 1.0) for o, u, t in rows])
    assert rows_of(facet_options(offers, ["A"], ["Hydro"])) == [
        ("gen_type", "Hydro", 1),
        ("gen_type", "Solar", 2),
        ("operator", "A", 1),
        ("operator", "B", 2),
        ("unit_name", "U2", 1),
    ]


def test_weighted_offer_uses_priced_generating_plants(spark):
    day = D(2024, 1, 1)
    offers = [("P1", "Solar", 10.0), ("P2", "Solar", 20.0), ("P3", "Solar", None), ("P4", None, 5.0)]
    energy = [("P1", 1.0), ("P2", 3.0), ("P3", 9.0), ("P4", 9.0)]
    found = generation_weighted_offer(
        clean(spark, "offers", [(day, "A", p, p, t, None, v) for p, t, v in offers]),
        clean(spark, "generation", [(day, "A", p, p, "Solar", v, 0.0, 0.0) for p, v in energy]),
    )
    assert rows_of(found) == [(day, "Solar", 17.5, 4.0, 2)]


OFFERS = [
    ("o/2024-01/1", 0, "2024-01-01T00:00:00", "P1", "1.5"),
    ("o/2024-01/1", 0, "2024-01-01T00:00:00", "P1", "1.5"),
    ("o/2024-01/1", 1, "2024-01-01T01:00:00", "P1", "1,5"),
    ("o/2024-01/1", 2, None, "P1", "1"),
    ("o/2024-03/1", 0, "2024-03-01T00:00:00", "P1", "2"),
    ("o/2024-03/1", 1, "2024-02-30T00:00:00", "P1", "2"),
]


def test_tasks_that_drop_copies_get_a_bounded_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(feeds, "PARTITION_RECORDS", 10)
    records = spark.range(1_000).selectExpr("concat('o/2024-01/', id % 2) AS batch", "id % 500 AS seq")
    once = feeds.distinct_records(records)
    assert once.count() == 500 and once.rdd.getNumPartitions() >= 100
