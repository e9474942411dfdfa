"""Builds and reports on small hand-built landed rows, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from wattline.plans.dimensions import build_operator_map, build_plants, resolve_plant_operators
from wattline.plans.feeds import (
    NoUsableBatch,
    audit_unmatched_plants,
    build_generation,
    build_offers,
)
from wattline.plans.generation_reports import deviation_top_operators
from wattline.plans.offer_reports import (
    offer_daily_by_plant,
    offer_operator_matrix,
    offer_top_operators,
)
from wattline.plans.spot import build_spot_history, build_spot_prices
from wattline.sources.tables import HOUR_COLUMNS, LANDED_SCHEMAS

D = dt.date


def landed(spark, name, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMAS[name])


def spot_rows(*records):
    """(batch, seq, version, value) records of one market hour."""
    return [(b, s, "PB_Nal", "2024-03-01T05:00:00", v, ver) for b, s, ver, v in records]


@pytest.mark.parametrize(
    "records, price",
    [
        ([("m/1", 0, "TX1", "10"), ("m/1", 1, "TXR", "12"), ("m/1", 2, "TXF", "11")], 12.0),
        ([("m/1", 0, "TXR", "12"), ("m/1", 1, "TX9", "99")], 99.0),
        ([("m/1", 0, "TX1", "10"), ("m/1", 1, "TX2", "n/d")], None),
        ([("m/1", 0, "TX2", "10"), ("m/1", 1, "TX2", "11")], 11.0),
        ([("m/2", 0, "TX2", "11"), ("m/1", 5, "TX2", "10")], 11.0),
        ([("m/1", 0, "TXR", "12"), ("m/1", 1, None, "13")], 13.0),
        ([("m/1", 0, "TX1", "10"), ("m/1", 0, "TX1", "10")], 10.0),
    ],
)
def test_spot_version_resolution(spark, records, price):
    rows = build_spot_prices(landed(spark, "spot_feed", spot_rows(*records))).collect()
    assert [r.price for r in rows] == ([price] if price is not None else [])
    if rows:
        assert (rows[0].date, rows[0].hour) == (D(2024, 3, 1), 5)


def test_spot_other_variables_and_null_times_are_ignored(spark):
    rows = spot_rows(("m/1", 0, "TX1", "10")) + [
        ("m/1", 1, "PB_Exp", "2024-03-01T05:00:00", "99", "TXR"),
        ("m/1", 2, "PB_Nal", None, "98", "TXR"),
    ]
    assert [r.price for r in build_spot_prices(landed(spark, "spot_feed", rows)).collect()] == [10.0]


def test_spot_malformed_time_fails_the_job(spark):
    rows = spot_rows(("m/1", 0, "TX1", "10")) + [("m/1", 1, "PB_Nal", "2024-02-30T05:00:00", "9", "TX1")]
    with pytest.raises(PySparkException):
        build_spot_prices(landed(spark, "spot_feed", rows)).collect()


def test_spot_empty_feed_fails(spark):
    with pytest.raises(ValueError):
        build_spot_prices(landed(spark, "spot_feed", []))


def book_row(book, sheet_row, date, h05):
    cells = [None] * 24
    cells[5] = h05
    return (book, sheet_row, date, *cells, None)


def test_history_keeps_first_valid_cell_in_book_order(spark):
    rows = [
        book_row("b_2024_rev000003.xlsx", 4, "2024-01-01", "8"),
        book_row("b_2024_rev000001.xlsx", 4, "2024-01-01", ""),
        book_row("b_2024_rev000002.xlsx", 9, "2024-01-01 00:00:00", "7"),
        book_row("b_2024_rev000002.xlsx", 10, None, None),
    ]
    out = build_spot_history(landed(spark, "spot_books", rows)).collect()
    assert [(r.date, r.hour, r.price) for r in out] == [(D(2024, 1, 1), 5, 7.0)]


def test_history_bad_date_fails(spark):
    rows = [book_row("b.xlsx", 4, "31/01/2024", "8")]
    with pytest.raises(PySparkException):
        build_spot_history(landed(spark, "spot_books", rows)).collect()


@pytest.fixture
def dims(spark):
    # Made-up plants and registry rows for the test.
    master = landed(
        spark,
        "plant_master",
        [
            (0, "P1", " Peñón 2\t", "Hidraulica", "2001-05-01 00:00:00"),
            (1, "P2", "ALBA G3", "Solar", None),
            (2, "P1", "OTHER", "Termica", "1999-01-01"),
            (3, "p1", "Lower 1", "Solar", "2020-01-01"),
            (4, "P4", None, "Termica", None),
        ],
    )
    registry = landed(
        spark,
        "plant_registry",
        [
            (0, "PENON 1", "ACME ", "Operación", "D", "M"),
            (1, "Penón 7", "OTHER CO", "Pruebas", "D", "M"),
            (2, None, "NULL NAME CO", "Pruebas", "D", "M"),
            (3, "ZETA CC 2", "ZETA CO", "Operación", "D", "M"),
        ],
    )
    aliases = landed(spark, "name_aliases", [("ALBA", "ZETA CC")])
    overrides = landed(spark, "operator_overrides", [("P9", "FORCED"), ("P2", "OVERRIDDEN")])
    plants = build_plants(master)
    op_map = build_operator_map(registry)
    return resolve_plant_operators(plants, op_map, aliases, overrides), plants, op_map


def test_plants_keep_earliest_row_per_exact_code(dims):
    _, plants, _ = dims
    got = {r.plant_code: (r.unit_name, r.gen_type, r.commissioned) for r in plants.collect()}
    assert got == {
        "P1": ("Peñón 2", "Hidraulica", D(2001, 5, 1)),
        "P2": ("ALBA G3", "Solar", None),
        "p1": ("Lower 1", "Solar", D(2020, 1, 1)),
        "P4": (None, "Termica", None),
    }


def test_operator_map_keeps_first_row_per_key(dims):
    _, _, op_map = dims
    got = {r.name_key: r.operator for r in op_map.collect()}
    assert got == {"PENON": "ACME ", None: "NULL NAME CO", "ZETA CC": "ZETA CO"}


def test_plant_operators_alias_override_and_null_keys(dims):
    ops, _, _ = dims
    got = {r.plant_code: (r.lookup_key, r.operator) for r in ops.collect()}
    assert got == {
        "P1": ("PENON", "ACME "),
        "P2": ("ZETA CC", "OVERRIDDEN"),
        "p1": ("LOWER", None),
        "P4": (None, None),
        "P9": (None, "FORCED"),
    }


def test_offers_mean_batch_rule_and_enrichment(spark, dims):
    ops, _, _ = dims
    feed = landed(
        spark,
        "offer_feed",
        [
            ("o/1", 0, "2024-03-01T01:00:00", "P1", "10"),
            ("o/1", 1, "2024-03-01T02:00:00", "P1", "20"),
            ("o/1", 2, "2024-03-01T03:00:00", "P1", "n/d"),
            ("o/1", 2, "2024-03-01T03:00:00", "P1", "n/d"),
            ("o/2", 0, "2024-03-01T04:00:00", "P1", "20"),
            ("o/2", 0, "2024-03-01T04:00:00", "P1", "20"),
            ("o/3", 0, "2024-03-01T05:00:00", "P1", "1000"),
            ("o/3", 1, "2024-02-30T05:00:00", "P1", "1000"),
            ("o/1", 3, None, "P1", "500"),
            ("o/1", 4, "2024-03-01T01:00:00", "P9", "5,5"),
            ("o/1", 5, "2024-03-02T01:00:00", "ZZ", "7"),
        ],
    )
    got = {(r.date, r.plant_code): r for r in build_offers(feed, ops).collect()}
    p1 = got[(D(2024, 3, 1), "P1")]
    assert p1.offer_price == pytest.approx(50 / 3)
    assert (p1.operator, p1.unit_name, p1.gen_type) == ("ACME ", "Peñón 2", "Hidraulica")
    p9 = got[(D(2024, 3, 1), "P9")]
    assert (p9.offer_price, p9.operator, p9.unit_name) == (None, "FORCED", None)
    zz = got[(D(2024, 3, 2), "ZZ")]
    assert (zz.offer_price, zz.operator) == (7.0, None)
    assert len(got) == 3
    audit = {tuple(r) for r in audit_unmatched_plants(build_offers(feed, ops)).collect()}
    assert audit == {("ZZ", None, None)}


def test_offers_without_usable_file_fail(spark, dims):
    ops, _, _ = dims
    feed = landed(spark, "offer_feed", [("o/3", 1, "2024-02-30T05:00:00", "P1", "1")])
    with pytest.raises(NoUsableBatch):
        build_offers(feed, ops)


def test_generation_sums_zero_schedule_and_label(spark, dims):
    ops, _, _ = dims
    feed = landed(
        spark,
        "generation_feed",
        [
            ("g/1", 0, "2024-03-01", "P1", "5", None, None),
            ("g/2", 0, "2024-03-01T00:00:00", "P1", "7", None, "n/d"),
            ("g/2", 0, "2024-03-01T00:00:00", "P1", "7", None, "n/d"),
            ("g/1", 1, "2024-03-01", "ZZ", "3", "1", "2"),
            ("g/3", 0, "31/01/2025", "P1", "100", "1", "1"),
        ],
    )
    got = {r.plant_code: r for r in build_generation(feed, ops).collect()}
    assert (got["P1"].actual, got["P1"].scheduled, got["P1"].redispatched) == (12.0, 0.0, 0.0)
    assert got["ZZ"].operator == "SIN OPERADOR"
    gen = build_generation(feed, ops)
    audit = {tuple(r) for r in audit_unmatched_plants(gen).collect()}
    assert audit == {("ZZ", None, None)}


def test_operator_ranking_uses_mean_of_daily_means(spark):
    rows = [
        ("A", "Solar", "P1", "U1", D(2024, 1, 1), 10.0),
        ("A", "Solar", "P2", "U2", D(2024, 1, 1), 30.0),
        ("A", "Solar", "P1", "U1", D(2024, 1, 2), 80.0),
        ("B", "Solar", "P3", "U3", D(2024, 1, 1), 45.0),
    ]
    daily = spark.createDataFrame(
        rows, "operator string, gen_type string, plant_code string, unit_name string, date date, offer_price double"
    )
    matrix = {(r.operator, r.date): (r.price, r.position) for r in offer_operator_matrix(daily).collect()}
    assert matrix[("A", D(2024, 1, 1))] == (20, 1)
    assert matrix[("B", D(2024, 1, 1))] == (45, 2)
    top = {r.operator: (r.mean_price, r.position) for r in offer_top_operators(daily).collect()}
    assert top == {"B": (45, 1), "A": (40, 2)}


def test_daily_by_plant_drops_rows_missing_keys(spark):
    offers = spark.createDataFrame(
        [
            (D(2024, 1, 1), None, "P1", "U1", "Solar", None, 5.0),
            (D(2024, 1, 1), "A", "P2", "U2", "Solar", None, 7.0),
            (D(2024, 1, 1), "A", "P3", None, "Solar", None, 9.0),
        ],
        "date date, operator string, plant_code string, unit_name string, gen_type string, commissioned date, offer_price double",
    )
    assert [r.plant_code for r in offer_daily_by_plant(offers).collect()] == ["P2"]


def test_deviation_top_operators_rank_by_magnitude_of_mean(spark):
    gen = spark.createDataFrame(
        [("A", 10.0, 0.0), ("A", -10.0, 0.0), ("B", -3.0, 0.0), ("C", 3.0, 0.0)],
        "operator string, actual double, scheduled double",
    )
    rows = deviation_top_operators(gen).orderBy("position").collect()
    assert [(r.operator, r.deviation) for r in rows] == [("B", -3.0), ("C", 3.0), ("A", 0.0)]


def test_hour_columns_are_the_24_hours():
    assert HOUR_COLUMNS[0] == "h00" and HOUR_COLUMNS[-1] == "h23" and len(HOUR_COLUMNS) == 24


def test_results_do_not_depend_on_partitioning(spark, dims):
    ops, _, _ = dims
    feed = landed(
        spark,
        "offer_feed",
        [(f"o/{i % 3}", i, f"2024-03-0{1 + i % 5}T01:00:00", "P1", str(i)) for i in range(60)],
    )
    one = sorted(tuple(r) for r in build_offers(feed.coalesce(1), ops).collect())
    many = sorted(tuple(r) for r in build_offers(feed.repartition(7), ops).collect())
    assert one == many
