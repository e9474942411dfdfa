"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

LANDED = (
    "spot_feed",
    "spot_books",
    "offer_feed",
    "generation_feed",
    "plant_master",
    "plant_registry",
    "name_aliases",
    "operator_overrides",
)


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in LANDED:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else v)
        for v in row
    )


_LABEL = re.compile(r"-?[0-9]{1,3}(,[0-9]{3})*[.][0-9]{2}")


def _close(a, b) -> bool:
    if isinstance(a, str) and isinstance(b, str) and _LABEL.fullmatch(a) and _LABEL.fullmatch(b):
        # Two-decimal labels of means: summation order may move a half-cent tie.
        return abs(float(a.replace(",", "")) - float(b.replace(",", ""))) <= 0.01 + 1e-9
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple]) -> None:
    """Multiset equality with a tolerance on floating-point values."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"row differs:\n spark {g}\n   ref {w}"
