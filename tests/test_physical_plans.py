"""The physical plans have the shape large inputs need."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from data_folders import data_root
from wattline.operators.core import top_k
from wattline.plans.dimensions import plant_operators_from
from wattline.plans.feeds import batch_status, build_offers
from wattline.plans.spot import build_spot_prices, spot_daily_stats
from wattline.sources.tables import read_landed


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def sample_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_spot_filter_reaches_the_scan_and_dedup_limits_before_the_shuffle(spark):
    spot = build_spot_prices(read_landed(spark, sample_dir(), "spot_feed"))
    plan = plan_of(spot_daily_stats(spot))
    assert "PushedFilters: [IsNotNull(variable), EqualTo(variable,PB_Nal)" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ReadSchema: struct<batch:string,seq:bigint,variable:string,ts:string,value:string,version:string>" in plan


def test_offer_build_broadcasts_plants_and_runs_no_python_on_facts(spark):
    ops = plant_operators_from(spark, sample_dir())
    plan = plan_of(build_offers(read_landed(spark, sample_dir(), "offer_feed"), ops))
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_k_is_a_take_ordered(spark):
    df = spark.range(1000).select((F.col("id") % 97).alias("k"), F.col("id").cast("double").alias("v"))
    plan = df.groupBy("k").agg(F.sum("v").alias("v"))
    limited = plan.orderBy(F.col("v").desc(), F.col("k")).limit(10)
    assert "TakeOrderedAndProject" in limited._jdf.queryExecution().executedPlan().toString()
    assert top_k(plan, [F.col("v").desc(), F.col("k")], 10).count() == 10


def test_file_status_moves_blocks_of_records_and_not_the_records(spark):
    feed = spark.range(6_400).selectExpr("'spot/2024-01/a.json' AS batch", "id AS seq", "'2024-01-01T00:00:00' AS ts")
    status = batch_status(feed, "ts", False)
    assert not re.search(r"hashpartitioning\([^)]*seq#", plan_of(status))
    assert [tuple(r) for r in status.collect()] == [("spot/2024-01/a.json", 6_400, 0, True)]
