"""Moves of a plant's offer price, on hand-made days."""

from __future__ import annotations

import datetime as dt

import pytest

from wattline.plans.offer_reports import offer_price_changes


def test_price_changes(spark):
    prices = {
        "P1": [100.0, 115.0, None, 150.0],
        "P2": [0.0, 5.0, 5.0],
        "P3": [-10.0, -13.0],
        "p3": [40.0],
        None: [1.0, 9.0],
    }
    rows = [(code, dt.date(2024, 5, 1 + day), price) for code, mine in prices.items() for day, price in enumerate(mine)]
    offers = spark.createDataFrame(rows, "plant_code string, date date, offer_price double")
    got = {(r["plant_code"], r["date"].day): (r["previous_date"].day, r["previous_price"], r["change"])
           for r in offer_price_changes(offers).collect()}
    assert got == {
        ("P1", 4): (2, 115.0, pytest.approx(35 / 115)),
        ("P2", 2): (1, 0.0, None),
        ("P3", 2): (1, -10.0, pytest.approx(-0.3)),
    }
