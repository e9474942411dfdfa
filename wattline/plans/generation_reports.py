"""Reports over the daily generation table.

Each report takes the generation rows of a date range (by default the whole
span) and optional operator, type and unit lists.  ``SIN OPERADOR`` is an
ordinary operator here, and plants without a master row count wherever their
null attributes are not a grouping key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.parsing import month_start
from wattline.operators.core import (
    DateLike,
    filter_date_range,
    filter_members,
    materialize,
    member_lists,
    top_k,
)
from wattline.plans.dimensions import plant_operators_from
from wattline.plans.feeds import (
    UNMATCHED_OPERATOR,
    build_generation,
    generation_from,
    redispatch_records,
)
from wattline.plans.offer_reports import facet_options
from wattline.sources.tables import read_clean, read_landed

TYPE_DISPLAY_ORDER = ("Solar", "Eolica", "Hidraulica", "Termica")  # chart order of the types


def generation_in_period(
    gen: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    selections: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Generation rows of [start, end] (default: everything) and selections."""
    return filter_members(filter_date_range(gen, start, end), selections)


def deviation() -> F.Column:
    """Actual minus scheduled energy; a missing schedule was summed as 0."""
    return F.col("actual") - F.col("scheduled")


def generation_daily_total(gen: DataFrame) -> DataFrame:
    return gen.groupBy("date").agg(F.sum("actual").alias("actual"))


def generation_by_type(gen: DataFrame, types: Sequence[str] = TYPE_DISPLAY_ORDER) -> DataFrame:
    """Daily actual per listed type, with the type's place in the list."""
    position = F.array_position(F.array(*[F.lit(t) for t in types]), F.col("gen_type"))
    listed = gen.where(F.col("gen_type").isin(list(types)))
    daily = listed.groupBy("date", "gen_type").agg(F.sum("actual").alias("actual"))
    return daily.select("date", "gen_type", "actual", position.cast("int").alias("position"))


def generation_top_operators(gen: DataFrame, k: int = 10) -> DataFrame:
    """Daily actual of the k operators with the largest period total.

    The ranking is a top-k over one row per operator; the daily rows of the
    winners are kept by joining that k-row table, broadcast (its size is k).
    """
    totals = gen.groupBy("operator").agg(F.sum("actual").alias("_total"))
    top = top_k(totals, [F.col("_total").desc_nulls_last(), F.col("operator").asc()], k)
    daily = gen.groupBy("date", "operator").agg(F.sum("actual").alias("actual"))
    out = daily.join(F.broadcast(top.select("operator", "position")), "operator")
    return out.select("date", "operator", "actual", "position")


def deviation_daily_total(gen: DataFrame) -> DataFrame:
    return gen.groupBy("date").agg(F.sum(deviation()).alias("deviation"))


def deviation_top_operators(gen: DataFrame, k: int = 10) -> DataFrame:
    """Operators with the largest absolute mean plant-day deviation, sign kept."""
    means = gen.groupBy("operator").agg(F.avg(deviation()).alias("deviation"))
    order = [F.abs("deviation").desc_nulls_last(), F.col("operator").asc()]
    return top_k(means, order, k).select("operator", "deviation", "position")


def deviation_top_plants(gen: DataFrame, k: int = 10) -> DataFrame:
    """Plants with the largest mean deviation magnitude."""
    keyed = gen.dropna(subset=["plant_code", "unit_name"])
    means = keyed.groupBy("plant_code", "unit_name").agg(F.avg(deviation()).alias("deviation"))
    means = means.withColumn("magnitude", F.abs("deviation"))
    order = [F.col("magnitude").desc_nulls_last(), F.col("plant_code").asc(), F.col("unit_name").asc()]
    return top_k(means, order, k).select("plant_code", "unit_name", "deviation", "magnitude", "position")


def generation_deviation_rows(gen: DataFrame) -> DataFrame:
    return gen.select(
        "date",
        "plant_code",
        "operator",
        "actual",
        "scheduled",
        deviation().alias("deviation"),
        F.abs(deviation()).alias("magnitude"),
    )


def generation_table_profile(gen: DataFrame) -> DataFrame:
    return gen.agg(
        F.count("*").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
        F.count_distinct("plant_code").alias("plants"),
        F.count_if(F.col("unit_name").isNull()).alias("null_unit_name"),
        F.count_if(F.col("gen_type").isNull()).alias("null_gen_type"),
        F.count_if(F.col("operator") == UNMATCHED_OPERATOR).alias("unmatched"),
        F.count_if(F.col("scheduled") == 0).alias("zero_scheduled"),
    )


def monthly_generation_mix(gen: DataFrame) -> DataFrame:
    """Actual per (month, type) and its share of the month's typed total.

    The month total is a window over the (month, type) aggregate, which holds
    one row per type per month.
    """
    typed = gen.where(F.col("gen_type").isNotNull())
    monthly = typed.groupBy(month_start("date").alias("month"), "gen_type").agg(
        F.sum("actual").alias("actual")
    )
    total = F.sum("actual").over(Window.partitionBy("month"))
    return monthly.select(
        "month", "gen_type", "actual", F.when(total != 0, F.col("actual") / total).alias("share")
    )


def operator_generation_share(gen: DataFrame) -> DataFrame:
    """Per (month, operator): actual, share of the month and rank in the month."""
    monthly = gen.groupBy(month_start("date").alias("month"), "operator").agg(
        F.sum("actual").alias("actual")
    )
    month = Window.partitionBy("month")
    total = F.sum("actual").over(month)
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.col("actual").desc_nulls_last(), F.col("operator").asc_nulls_last())
    )
    return monthly.select(
        "month",
        "operator",
        "actual",
        F.when(total != 0, F.col("actual") / total).alias("share"),
        rank.alias("position"),
    )


def schedule_accuracy_monthly(gen: DataFrame) -> DataFrame:
    """Per (month, operator): scheduled energy, absolute deviation from it and
    their ratio (null when nothing was scheduled), and the plants involved."""
    monthly = gen.groupBy(month_start("date").alias("month"), "operator").agg(
        F.sum("scheduled").alias("scheduled"),
        F.sum(F.abs(deviation())).alias("abs_deviation"),
        F.count_distinct("plant_code").alias("plants"),
    )
    return monthly.withColumn(
        "relative_error",
        F.when(F.col("scheduled") != 0, F.col("abs_deviation") / F.col("scheduled")),
    )


def redispatch_impact(gen: DataFrame) -> DataFrame:
    """Per (date, gen_type): energy moved from schedule by redispatch, and plant-days.

    ``gen`` must be built from records that carry both values (see
    ``feeds.redispatch_records``); a missing one would count as a move to zero.
    """
    typed = gen.where(F.col("gen_type").isNotNull())
    return typed.groupBy("date", "gen_type").agg(
        F.sum(F.col("redispatched") - F.col("scheduled")).alias("redispatch_shift"),
        F.sum(F.abs(F.col("redispatched") - F.col("scheduled"))).alias("redispatch_moved"),
        F.count("*").alias("plants"),
    )


def generation_reporting_gaps(gen: DataFrame) -> DataFrame:
    """Per plant: each unbroken run of dates without a row, up to the latest date of any plant."""
    reported = gen.where(F.col("plant_code").isNotNull()).select("plant_code", "date").distinct()
    latest = gen.where(F.col("plant_code").isNotNull()).agg(F.max("date")).scalar()
    following = F.lead("date").over(Window.partitionBy("plant_code").orderBy("date"))
    runs = reported.select(
        "plant_code",
        F.date_add("date", 1).alias("first_missing"),
        F.date_sub(F.coalesce(following, F.date_add(latest, 1)), 1).alias("last_missing"),
        following.isNull().alias("ongoing"),
    )
    days = (F.date_diff("last_missing", "first_missing") + 1).cast("long").alias("days")
    return runs.select("plant_code", "first_missing", "last_missing", days, "ongoing").where("days > 0")


# ------------------------------------------------ readers over a data folder


def gen_from(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    operators: Sequence[str] | None = None,
    gen_types: Sequence[str] | None = None,
    unit_names: Sequence[str] | None = None,
    clean_dir: str | None = None,
) -> DataFrame:
    """Generation rows behind every report; its arguments are the filters of all of them.

    Dates are inclusive (default: every date), and an empty or missing list selects
    everything.  ``clean_dir`` names a folder of stored clean tables to read instead.
    """
    members = member_lists(operators, gen_types, unit_names)
    if clean_dir:
        return generation_in_period(read_clean(spark, clean_dir, "generation"), start, end, members)
    return filter_members(generation_from(spark, data_dir, start=start, end=end), members)


def run_generation_daily_total(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return generation_daily_total(gen_from(spark, data_dir, **filters))


def run_generation_by_type(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return generation_by_type(gen_from(spark, data_dir, **filters))


def run_generation_top_operators(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return generation_top_operators(gen_from(spark, data_dir, **filters))


def run_deviation_daily_total(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return deviation_daily_total(gen_from(spark, data_dir, **filters))


def run_deviation_top_operators(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return deviation_top_operators(gen_from(spark, data_dir, **filters))


def run_deviation_top_plants(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return deviation_top_plants(gen_from(spark, data_dir, **filters))


def run_generation_deviation_rows(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return generation_deviation_rows(gen_from(spark, data_dir, **filters))


def run_generation_facet_options(
    spark, data_dir, start=None, end=None, operators=None, gen_types=None, clean_dir=None
) -> DataFrame:
    # The choices are read three times, once per level.
    period = materialize(gen_from(spark, data_dir, start, end, clean_dir=clean_dir), "period_generation")
    return facet_options(period, operators, gen_types)


def run_generation_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation_table_profile(generation_from(spark, data_dir))


def run_monthly_generation_mix(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return monthly_generation_mix(gen_from(spark, data_dir, **filters))


def run_operator_generation_share(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    return operator_generation_share(gen_from(spark, data_dir, start, end))


def run_schedule_accuracy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_accuracy_monthly(gen_from(spark, data_dir))


def run_redispatch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    compared = redispatch_records(read_landed(spark, data_dir, "generation_feed"))
    return redispatch_impact(build_generation(compared, plant_operators_from(spark, data_dir)))


def run_generation_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation_reporting_gaps(generation_from(spark, data_dir))
