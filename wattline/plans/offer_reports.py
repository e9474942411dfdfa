"""Reports over the daily offer table.

Every report starts from ``offer_daily_by_plant``: the offer rows of a date
range (by default the last 181 dates) and optional operator, type and unit
lists, averaged per (operator, gen_type, plant_code, unit_name, date).  Rows
missing any of those keys are dropped there, so unmatched plants vanish from
these reports.  Matrices are returned long, one row per cell, with an explicit
``position`` for the row order.

Rankings and per-plant fences are small (one row per operator, type or plant)
but derived from the facts, so they are joined back without a hint: adaptive
execution measures them at run time and broadcasts them when they are small,
keeping a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.parsing import round_to_int
from wattline.operators.core import (
    DateLike,
    approx_percentiles,
    filter_date_range,
    filter_members,
    iqr_fences,
    materialize,
    member_lists,
    position_by,
    rank_values,
    top_k,
)
from wattline.plans.dimensions import plant_operators_from
from wattline.plans.feeds import offer_hour_coverage, offers_from, offers_in_window
from wattline.sources.tables import read_clean, read_landed

OFFER_LOOKBACK_DAYS = 180  # default offer period: the last date and the 180 before it
DAILY_KEYS = ("operator", "gen_type", "plant_code", "unit_name", "date")
PLANT_GROUP = ("operator", "gen_type", "plant_code", "unit_name")


def offers_in_period(
    offers: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    selections: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Offer rows of the period (default: the last 181 dates) and selections."""
    return filter_members(
        filter_date_range(offers, start, end, lookback_days=OFFER_LOOKBACK_DAYS), selections
    )


def offer_daily_by_plant(offers: DataFrame) -> DataFrame:
    """Mean offer price per (operator, gen_type, plant_code, unit_name, date)."""
    keyed = offers.dropna(subset=list(DAILY_KEYS))
    return keyed.groupBy(*DAILY_KEYS).agg(F.avg("offer_price").alias("offer_price"))


def offer_outlier_split(daily: DataFrame, k: float = 1.5) -> DataFrame:
    """Non-null daily rows with their plant's q1, q3 and fences, and ``inside``.

    Quartiles are exact per plant (a plant's values are its days, so the group
    is calendar-bounded); the per-plant table has one row per plant and is
    joined back, broadcast by adaptive execution when small.
    """
    priced = daily.where(F.col("offer_price").isNotNull())
    fences = iqr_fences(priced, ["plant_code"], "offer_price", k)
    joined = priced.join(fences, "plant_code")
    inside = (F.col("offer_price") >= F.col("lower")) & (F.col("offer_price") <= F.col("upper"))
    return joined.withColumn("inside", inside)


def without_outliers(daily: DataFrame, k: float = 1.5) -> DataFrame:
    """Daily rows kept by the inclusive interquartile-range rule per plant."""
    return offer_outlier_split(daily, k).where("inside").select(*DAILY_KEYS, "offer_price")


def offer_outliers(daily: DataFrame, k: float = 1.5) -> DataFrame:
    """Daily rows the interquartile-range rule removes, with the fences."""
    return offer_outlier_split(daily, k).where(~F.col("inside")).select(
        *DAILY_KEYS, "offer_price", "q1", "q3", "lower", "upper"
    )


def offer_operator_matrix(daily: DataFrame) -> DataFrame:
    """Operator-by-date mean prices, rounded; operators ranked by their mean of cell means."""
    cells = daily.groupBy("operator", "date").agg(F.avg("offer_price").alias("cell"))
    ranking = cells.groupBy("operator").agg(F.avg("cell").alias("_mean"))
    ranking = position_by(ranking, [F.col("_mean").desc_nulls_last(), F.col("operator").asc()])
    out = cells.join(ranking.select("operator", "position"), "operator")
    return out.select("operator", "date", round_to_int("cell").alias("price"), "position")


def offer_type_matrix(daily: DataFrame) -> DataFrame:
    """Type-by-date mean prices over plant-days, rounded; types in code-point order."""
    cells = (
        daily.groupBy("gen_type", "date")
        .agg(F.avg("offer_price").alias("cell"))
        .where(F.col("cell").isNotNull())
    )
    positions = rank_values(cells, "gen_type")
    out = cells.join(positions, "gen_type")
    return out.select("gen_type", "date", round_to_int("cell").alias("price"), "position")


def offer_plant_matrix(daily: DataFrame) -> DataFrame:
    """Plant-by-date prices with each plant's period mean, ranked by that mean."""
    cells = daily.groupBy(*PLANT_GROUP, "date").agg(F.avg("offer_price").alias("cell"))
    means = daily.groupBy(*PLANT_GROUP).agg(F.avg("offer_price").alias("_mean"))
    means = position_by(
        means, [F.col("_mean").desc_nulls_last(), *[F.col(c).asc() for c in PLANT_GROUP]]
    )
    out = cells.join(means, list(PLANT_GROUP))
    return out.select(
        *PLANT_GROUP,
        "date",
        round_to_int("cell").alias("price"),
        round_to_int("_mean").alias("period_mean"),
        "position",
    )


def offer_top_operators(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k operators with the highest mean over plant-days; rounded after ranking."""
    means = daily.groupBy("operator").agg(F.avg("offer_price").alias("_mean"))
    top = top_k(means, [F.col("_mean").desc_nulls_last(), F.col("operator").asc()], k)
    return top.select("operator", round_to_int("_mean").alias("mean_price"), "position")


def offer_plant_series(daily: DataFrame) -> DataFrame:
    """Every daily row as a (type, unit) series point, types numbered in order."""
    types = rank_values(daily, "gen_type", "type_position")
    out = daily.join(types, "gen_type")
    return out.select("gen_type", "type_position", "unit_name", "date", "offer_price")


def facet_options(
    facts: DataFrame,
    operators: Sequence[str] | None = None,
    gen_types: Sequence[str] | None = None,
) -> DataFrame:
    """Cascading filter choices: operators, then types, then unit names.

    Each level is a distinct over an already filtered table, so it never holds
    more than the distinct values; the three are unioned as (facet, value).
    """
    ops = facts.where(F.col("operator").isNotNull()).select(F.lit("operator").alias("facet"), F.col("operator").alias("value"))
    by_op = filter_members(facts, {"operator": operators or []})
    types = by_op.where(F.col("gen_type").isNotNull()).select(F.lit("gen_type").alias("facet"), F.col("gen_type").alias("value"))
    by_type = filter_members(by_op, {"gen_type": gen_types or []})
    units = by_type.where(F.col("unit_name").isNotNull()).select(F.lit("unit_name").alias("facet"), F.col("unit_name").alias("value"))
    values = ops.unionByName(types).unionByName(units).distinct()
    order = Window.partitionBy("facet").orderBy(F.col("value").asc())
    return values.withColumn("position", F.row_number().over(order))


def offer_table_profile(offers: DataFrame) -> DataFrame:
    """One row: size, date bounds, days, plants and null counts."""
    return offers.agg(
        F.count("*").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
        F.count_distinct("plant_code").alias("plants"),
        F.count_if(F.col("operator").isNull()).alias("null_operator"),
        F.count_if(F.col("unit_name").isNull()).alias("null_unit_name"),
        F.count_if(F.col("gen_type").isNull()).alias("null_gen_type"),
        F.count_if(F.col("offer_price").isNull()).alias("null_offer_price"),
    )


def approx_offer_fences(daily: DataFrame, k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Per plant: day count and sketch-based quartiles and fences (bounded memory)."""
    priced = daily.where(F.col("offer_price").isNotNull())
    q = priced.groupBy("plant_code").agg(
        F.count("*").alias("days"),
        approx_percentiles("offer_price", (0.25, 0.75), accuracy).alias("_q"),
    )
    iqr = F.col("q3") - F.col("q1")
    return (
        q.select("plant_code", "days", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
        .withColumn("lower", F.col("q1") - F.lit(k) * iqr)
        .withColumn("upper", F.col("q3") + F.lit(k) * iqr)
    )


def operator_offer_spread(offers: DataFrame) -> DataFrame:
    """Per (date, operator): the lowest and highest plant offer, their spread and the plants."""
    priced = offers.dropna(subset=["operator", "plant_code", "offer_price"])
    daily = priced.groupBy("date", "operator").agg(
        F.min("offer_price").alias("min_price"),
        F.max("offer_price").alias("max_price"),
        F.count("*").alias("plants"),
    )
    spread = (F.col("max_price") - F.col("min_price")).alias("spread")
    return daily.select("date", "operator", "min_price", "max_price", spread, "plants")


def offer_price_changes(offers: DataFrame, share: float = 0.2) -> DataFrame:
    """Plant-days whose price moved by more than ``share`` against the plant's last priced day.

    ``change`` is relative to that price, and null where it was 0.  Days without a price are
    passed over.  A plant's days are calendar-bounded, so the window stays small.
    """
    by_day = Window.partitionBy("plant_code").orderBy("date")
    priced = offers.dropna(subset=["plant_code", "offer_price"]).select(
        "plant_code",
        "date",
        "offer_price",
        F.lag("date").over(by_day).alias("previous_date"),
        F.lag("offer_price").over(by_day).alias("previous_price"),
    )
    moved, before = F.col("offer_price") - F.col("previous_price"), F.abs("previous_price")
    return priced.where(F.abs(moved) > share * before).withColumn("change", F.when(before != 0, moved / before))


# ------------------------------------------------ readers over a data folder


def period_offers(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    clean_dir: str | None = None,
) -> DataFrame:
    """Offer rows of the period, from stored clean tables if ``clean_dir`` names their folder."""
    if clean_dir:
        return offers_in_period(read_clean(spark, clean_dir, "offers"), start, end)
    feed = read_landed(spark, data_dir, "offer_feed")
    return offers_in_window(feed, plant_operators_from(spark, data_dir), start, end, OFFER_LOOKBACK_DAYS)


def daily_from(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    operators: Sequence[str] | None = None,
    gen_types: Sequence[str] | None = None,
    unit_names: Sequence[str] | None = None,
    remove_outliers: bool = False,
    clean_dir: str | None = None,
) -> DataFrame:
    """Daily offers behind every report; its arguments are the filters of all of them.

    Dates are inclusive (default: the last 181 dates), and an empty or missing list
    selects everything.
    """
    offers = filter_members(
        period_offers(spark, data_dir, start, end, clean_dir), member_lists(operators, gen_types, unit_names)
    )
    daily = offer_daily_by_plant(offers)
    return without_outliers(daily) if remove_outliers else daily


def run_offer_daily_by_plant(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return daily_from(spark, data_dir, **filters)


def run_offer_daily_by_plant_clean(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return daily_from(spark, data_dir, remove_outliers=True, **filters)


def run_offer_outliers(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return offer_outliers(daily_from(spark, data_dir, **filters))


def run_offer_operator_matrix(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return offer_operator_matrix(daily_from(spark, data_dir, **filters))


def run_offer_type_matrix(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return offer_type_matrix(daily_from(spark, data_dir, **filters))


def run_offer_plant_matrix(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return offer_plant_matrix(daily_from(spark, data_dir, **filters))


def run_offer_top_operators(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return offer_top_operators(daily_from(spark, data_dir, **filters))


def run_offer_plant_series(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return offer_plant_series(daily_from(spark, data_dir, **filters))


def run_offer_facet_options(
    spark, data_dir, start=None, end=None, operators=None, gen_types=None, clean_dir=None
) -> DataFrame:
    # The choices are read three times, once per level.
    period = materialize(period_offers(spark, data_dir, start, end, clean_dir), "period_offers")
    return facet_options(period, operators, gen_types)


def run_offer_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_table_profile(offers_from(spark, data_dir))


def run_approx_offer_fences(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return approx_offer_fences(daily_from(spark, data_dir, **filters))


def run_operator_offer_spread(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    return operator_offer_spread(offers_from(spark, data_dir, start=start, end=end))


def run_offer_price_changes(spark: SparkSession, data_dir: str, share: float = 0.2) -> DataFrame:
    return offer_price_changes(offer_hour_coverage(read_landed(spark, data_dir, "offer_feed")), share)
