"""Every query with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from data_folders import data_root
from oracle import assert_same_rows, duck_rows
from wattline.catalog import QUERIES
from wattline.plans.reference_sql import REFERENCE_SQL


FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(n for n in REFERENCE_SQL if n in QUERIES))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} is not available")
    df = QUERIES[name](spark, data_dir)
    columns = df.columns
    got = [tuple(r) for r in df.collect()]
    want = duck_rows(data_dir, REFERENCE_SQL[name], columns)
    assert_same_rows(got, want)
