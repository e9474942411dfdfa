"""Reports that combine spot prices, offers, generation and plant operators."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.parsing import month_start
from wattline.operators.core import DateLike, filter_date_range
from wattline.plans.dimensions import plant_operators_from
from wattline.plans.feeds import generation_from, offers_from
from wattline.plans.offer_reports import OFFER_LOOKBACK_DAYS
from wattline.plans.spot import spot_daily_stats, spot_prices_from


def offer_vs_spot_daily(spot: DataFrame, offers: DataFrame) -> DataFrame:
    """Per date with both: the spot mean, the mean offer over plant-days and the spread."""
    spot_daily = spot_daily_stats(spot).select("date", F.col("mean_price").alias("spot_mean"))
    offer_daily = (
        offers.where(F.col("offer_price").isNotNull())
        .groupBy("date")
        .agg(F.avg("offer_price").alias("offer_mean"), F.count("*").alias("plants"))
    )
    both = spot_daily.join(offer_daily, "date")
    return both.select(
        "date", "spot_mean", "offer_mean", "plants", (F.col("offer_mean") - F.col("spot_mean")).alias("spread")
    )


def generation_weighted_offer(offers: DataFrame, gen: DataFrame) -> DataFrame:
    """Generation-weighted mean offer price per (date, type).

    Both sides hold one row per (date, plant_code), so the equi-join on that
    pair is one-to-one and shuffles only the already aggregated daily tables.
    """
    o = offers.where(F.col("offer_price").isNotNull()).select("date", "plant_code", "offer_price", "gen_type")
    g = gen.where(F.col("actual") > 0).select("date", "plant_code", "actual")
    pairs = o.join(g, ["date", "plant_code"]).where(F.col("gen_type").isNotNull())
    out = pairs.groupBy("date", "gen_type").agg(
        F.sum(F.col("offer_price") * F.col("actual")).alias("_weighted"),
        F.sum("actual").alias("energy"),
        F.count("*").alias("plants"),
    )
    return out.select(
        "date", "gen_type", (F.col("_weighted") / F.col("energy")).alias("weighted_price"), "energy", "plants"
    )


def daily_merit_order(offers: DataFrame, gen: DataFrame) -> DataFrame:
    """Each day's supply curve: generating plants from cheapest to dearest offer.

    The window covers one day's plants, so it stays as small as the plant list.
    """
    priced = offers.where("plant_code IS NOT NULL AND offer_price IS NOT NULL")
    running = gen.where(F.col("actual") > 0).select("date", "plant_code", "operator", "gen_type", "actual")
    pairs = running.join(priced.select("date", "plant_code", "offer_price"), ["date", "plant_code"])
    curve = Window.partitionBy("date").orderBy("offer_price", "plant_code")
    return pairs.select(
        "date",
        "plant_code",
        "operator",
        "gen_type",
        "offer_price",
        "actual",
        F.row_number().over(curve).alias("position"),
        F.sum("actual").over(curve.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_actual"),
    )


def operator_spot_value_monthly(spot: DataFrame, gen: DataFrame) -> DataFrame:
    """Per (month, operator): energy with a spot price, its value, and the price it captured."""
    prices = spot_daily_stats(spot).select("date", "mean_price")
    priced = gen.where(F.col("plant_code").isNotNull()).join(prices, "date", "left")
    known = F.col("mean_price").isNotNull()
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0.0))
    monthly = priced.groupBy(month_start("date").alias("month"), "operator").agg(
        total(F.when(known, F.col("actual"))).alias("energy"),
        total(F.col("actual") * F.col("mean_price")).alias("value"),
        total(F.when(~known, F.col("actual"))).alias("unpriced_energy"),
    )
    captured = F.when(F.col("energy") != 0, F.col("value") / F.col("energy")).alias("captured_price")
    return monthly.select("month", "operator", "energy", "value", captured, "unpriced_energy")


def plant_activity_summary(offers: DataFrame, gen: DataFrame) -> DataFrame:
    """Per plant code: offer and generation activity, from the daily tables."""
    o = (
        offers.where(F.col("offer_price").isNotNull())
        .groupBy("plant_code")
        .agg(
            F.count_distinct("date").alias("offer_days"),
            F.min("date").alias("first_offer"),
            F.max("date").alias("last_offer"),
        )
    )
    g = gen.groupBy("plant_code").agg(
        F.count_distinct("date").alias("generation_days"),
        F.min("date").alias("first_generation"),
        F.max("date").alias("last_generation"),
        F.sum("actual").alias("total_actual"),
    )
    codes = (
        offers.select("plant_code").unionByName(gen.select("plant_code")).where(F.col("plant_code").isNotNull()).distinct()
    )
    out = codes.join(o, "plant_code", "left").join(g, "plant_code", "left")
    return out.select(
        "plant_code",
        F.coalesce("offer_days", F.lit(0)).cast("long").alias("offer_days"),
        "first_offer",
        "last_offer",
        F.coalesce("generation_days", F.lit(0)).cast("long").alias("generation_days"),
        "first_generation",
        "last_generation",
        "total_actual",
    )


def operator_portfolio(plant_operators: DataFrame, gen: DataFrame, offers: DataFrame) -> DataFrame:
    """Per operator: plants run, their types, total generation and mean offer."""
    plants = (
        plant_operators.where(F.col("operator").isNotNull())
        .groupBy("operator")
        .agg(F.count("*").alias("plants"), F.array_sort(F.collect_set("gen_type")).alias("gen_types"))
    )
    energy = gen.groupBy("operator").agg(F.sum("actual").alias("total_actual"))
    price = offers.groupBy("operator").agg(F.avg("offer_price").alias("mean_offer"))
    out = plants.join(energy, "operator", "left").join(price, "operator", "left")
    return out.select(
        "operator",
        "plants",
        "gen_types",
        F.coalesce("total_actual", F.lit(0.0)).alias("total_actual"),
        "mean_offer",
    )


def default_date_ranges(spot: DataFrame, offers: DataFrame, gen: DataFrame) -> DataFrame:
    """First and last date of each fact table and its default report period."""

    def bounds(name: str, df: DataFrame, lookback: int | None) -> DataFrame:
        b = df.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        start = F.date_sub("last_date", lookback) if lookback is not None else F.col("first_date")
        return b.select(
            F.lit(name).alias("table"),
            "first_date",
            "last_date",
            start.alias("default_start"),
            F.col("last_date").alias("default_end"),
        )

    return (
        bounds("spot_prices", spot, None)
        .unionByName(bounds("offers", offers, OFFER_LOOKBACK_DAYS))
        .unionByName(bounds("generation", gen, None))
    )


# ------------------------------------------------ readers over a data folder


def _both_facts(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Offers and generation of the period and the plant dimension; the two fact
    builds run as concurrent Spark jobs.

    Each build stores its per-batch partials eagerly; submitting both from two
    driver threads lets their stages share the executors instead of running
    one after the other.
    """
    ops = plant_operators_from(spark, data_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:
        offers = pool.submit(offers_from, spark, data_dir, ops, start, end)
        gen = pool.submit(generation_from, spark, data_dir, ops, start, end)
        return offers.result(), gen.result(), ops


def run_offer_vs_spot_daily(spark, data_dir, start: DateLike = None, end: DateLike = None) -> DataFrame:
    spot = filter_date_range(spot_prices_from(spark, data_dir), start, end)
    offers = offers_from(spark, data_dir, start=start, end=end)
    return offer_vs_spot_daily(spot, offers)


def run_generation_weighted_offer(spark, data_dir, start: DateLike = None, end: DateLike = None) -> DataFrame:
    offers, gen, _ = _both_facts(spark, data_dir, start, end)
    return generation_weighted_offer(offers, gen)


def run_daily_merit_order(spark, data_dir, start: DateLike = None, end: DateLike = None) -> DataFrame:
    offers, gen, _ = _both_facts(spark, data_dir, start, end)
    return daily_merit_order(offers, gen)


def run_operator_spot_value_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_spot_value_monthly(spot_prices_from(spark, data_dir), generation_from(spark, data_dir))


def run_plant_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    offers, gen, _ = _both_facts(spark, data_dir)
    return plant_activity_summary(offers, gen)


def run_operator_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    offers, gen, ops = _both_facts(spark, data_dir)
    return operator_portfolio(ops, gen, offers)


def run_default_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    offers, gen, _ = _both_facts(spark, data_dir)
    return default_date_ranges(spot_prices_from(spark, data_dir), offers, gen)
