"""Daily fact tables from the landed offer and generation feeds.

Both feeds arrive as monthly files ("batches") of text records.  The plan per
feed is the same and is built for very large, skewed inputs:

1. Records without a time are ignored; the rest are parsed as they are read, so
   typed values are shuffled and not text.
2. They are hash-partitioned on (batch, seq) and re-landed copies are dropped
   with ``distinct`` on the reduce side.  The key includes ``seq``, so even a
   batch or plant holding a third of all rows spreads over every reducer.  Each
   (batch, date, plant) partial carries a malformed-time flag.
3. Partials are pre-aggregated in the same stage, so what moves next is at
   most one row per plant-day per batch.
4. The partials are materialized (this also tells whether any file was
   usable); batches with a malformed time are dropped whole, and the
   aggregate is finished per (date, plant).
5. Plant attributes and operators come from the stored plant dimension, whose
   size decides whether Spark broadcasts it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.parsing import is_malformed_datetime, parse_datetime, to_number
from wattline.operators.core import DateLike, attach_dimension, check_range, materialize
from wattline.plans.dimensions import plant_operators_from
from wattline.sources.tables import read_landed

log = logging.getLogger(__name__)

UNMATCHED_OPERATOR = "SIN OPERADOR"  # label given to generation rows without an operator

OFFER_COLUMNS = ("date", "operator", "plant_code", "unit_name", "gen_type", "commissioned", "offer_price")
GENERATION_COLUMNS = (
    "date", "operator", "plant_code", "unit_name", "gen_type", "actual", "scheduled", "redispatched",
)
MEASURES = ("actual", "scheduled", "redispatched")
PARTITION_RECORDS = 1_000_000  # feed records that one task tells apart, at most


class NoUsableBatch(RuntimeError):
    """Raised when no landed file of a feed can be used."""


def batch_status(feed: DataFrame, time_col: str, allow_date: bool) -> DataFrame:
    """Per batch: distinct records, records with a malformed time, and usability.

    Records are told apart by ``seq``.  Each 64 neighbouring numbers are the bits of one row,
    where copies set the same bit, so tasks hold and send a small part of the rows they read.
    """
    bit = F.coalesce(F.expr("shiftleft(1L, cast(seq & 63 AS int))"), F.lit(1).cast("long"))
    bad = is_malformed_datetime(time_col, allow_date)
    blocks = feed.groupBy("batch", F.shiftright("seq", 6).alias("_block")).agg(
        F.bit_or(bit).alias("_records"), F.bit_or(F.when(bad, bit).otherwise(F.lit(0).cast("long"))).alias("_bad")
    )
    return blocks.groupBy("batch").agg(
        F.sum(F.bit_count("_records")).alias("records"),
        F.sum(F.bit_count("_bad")).alias("bad_times"),
    ).withColumn("usable", F.col("bad_times") == 0)


def bad_batches(feed: DataFrame, time_col: str, allow_date: bool) -> DataFrame:
    """Names of the batches holding a non-null time that does not parse."""
    return (
        feed.where(is_malformed_datetime(time_col, allow_date)).select("batch").distinct()
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: re-landed copies (same batch and seq) are identical rows.

    Rows are hash-partitioned on (batch, seq) first, so deduplication runs on the
    reduce side, evenly spread: a batch holding a third of all rows still spreads
    over every reducer by ``seq``.  Copies usually sit in different files, so a
    map-side pass would shrink little.

    The rows are counted first, and the number of partitions follows from that.  Left to
    itself, Spark merges partitions by their compressed size, and feed records compress so
    well that a task would get tens of millions of them.
    """
    partitions = records.sparkSession.sparkContext.defaultParallelism + records.count() // PARTITION_RECORDS
    return records.repartition(partitions, "batch", "seq").distinct()


def drop_bad_batches(partials: DataFrame) -> DataFrame:
    """Partials of the batches without any malformed time.

    The bad-batch names come from the partials themselves (a small table),
    so the feed is scanned once.
    """
    bad = partials.where(F.col("bad") > 0).select("batch").distinct()
    return partials.join(bad, "batch", "left_anti").drop("bad", "records")


def load_report(partials: DataFrame) -> DataFrame:
    """Per batch: records with a time, and whether the batch is usable."""
    return partials.groupBy("batch").agg(
        F.sum("records").alias("records"), (F.max("bad") == 0).alias("usable")
    )


def _log_load(partials: DataFrame, what: str) -> None:
    """Log usable and skipped file counts; the per-file list is ``load_report``."""
    summary = load_report(partials).groupBy("usable").agg(
        F.count("*").alias("files"), F.sum("records").alias("records")
    )
    for row in summary.collect():
        state = "usable" if row["usable"] else "skipped (malformed times)"
        log.info("%s feed: %d %s files, %d records", what, row["files"], state, row["records"])


def offer_batch_partials(offer_feed: DataFrame) -> DataFrame:
    """Sum and count of prices per (batch, date, plant_code), with a malformed-time flag
    and ``hours``, a bit for each hour that has a price.

    Records with a malformed time form their own (batch, null date) groups
    with ``bad`` set; :func:`drop_bad_batches` removes their whole batch.
    """
    records = distinct_records(
        offer_feed.where(F.col("ts").isNotNull()).select(
            "batch", "seq", parse_datetime("ts").alias("market_ts"), "plant_code", to_number("value").alias("price")
        )
    )
    parsed = records.select(
        "batch",
        F.col("market_ts").cast("date").alias("date"),
        "plant_code",
        "price",
        F.expr("shiftleft(1, hour(market_ts))").alias("hour_bit"),
        F.col("market_ts").isNull().cast("int").alias("bad"),
    )
    return parsed.groupBy("batch", "date", "plant_code").agg(
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
        F.bit_or(F.when(F.col("price").isNotNull(), F.col("hour_bit"))).alias("hours"),
        F.count("*").alias("records"),
        F.max("bad").alias("bad"),
    )


def offer_prices_from_partials(partials: DataFrame) -> DataFrame:
    """Mean price per (date, plant_code) from partial sums and counts."""
    daily = partials.groupBy("date", "plant_code").agg(
        F.sum("price_sum").alias("price_sum"), F.sum("price_count").alias("price_count")
    )
    return daily.select(
        "date",
        "plant_code",
        F.when(F.col("price_count") > 0, F.col("price_sum") / F.col("price_count")).alias("offer_price"),
    )


def offer_daily_prices(offer_feed: DataFrame) -> DataFrame:
    """Mean offer price per (date, plant_code) over usable records."""
    return offer_prices_from_partials(drop_bad_batches(offer_batch_partials(offer_feed)))


def generation_batch_partials(generation_feed: DataFrame) -> DataFrame:
    """Sums of the measures per (batch, date, plant_code), with a malformed-date flag."""
    records = distinct_records(
        generation_feed.where(F.col("date").isNotNull()).select(
            "batch",
            "seq",
            parse_datetime("date", allow_date=True).cast("date").alias("day"),
            "plant_code",
            *[to_number(m).alias(m) for m in MEASURES],
        )
    )
    return records.groupBy("batch", F.col("day").alias("date"), "plant_code").agg(
        *[F.sum(m).alias(m) for m in MEASURES],
        F.count("*").alias("records"),
        F.max(F.col("day").isNull().cast("int")).alias("bad"),
    )


def generation_sums_from_partials(partials: DataFrame) -> DataFrame:
    """Daily sums per (date, plant_code); a measure with no value sums to 0."""
    daily = partials.groupBy("date", "plant_code").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return daily.select(
        "date", "plant_code", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES]
    )


def generation_daily_sums(generation_feed: DataFrame) -> DataFrame:
    """Sums of the three measures per (date, plant_code); all-missing sums are 0."""
    return generation_sums_from_partials(drop_bad_batches(generation_batch_partials(generation_feed)))


def enrich_offers(daily: DataFrame, plant_operators: DataFrame) -> DataFrame:
    """Attach plant attributes and operator to daily offer prices."""
    dims = plant_operators.select("plant_code", "operator", "unit_name", "gen_type", "commissioned")
    return attach_dimension(daily, dims, "plant_code").select(*OFFER_COLUMNS)


def enrich_generation(daily: DataFrame, plant_operators: DataFrame) -> DataFrame:
    """Attach plant attributes and operator to daily sums; no operator gives the label."""
    dims = plant_operators.select("plant_code", "operator", "unit_name", "gen_type")
    enriched = attach_dimension(daily, dims, "plant_code").withColumn(
        "operator", F.coalesce(F.col("operator"), F.lit(UNMATCHED_OPERATOR))
    )
    return enriched.select(*GENERATION_COLUMNS)


def _usable_partials(partials: DataFrame, what: str, report: bool) -> DataFrame:
    """Materialize per-batch partial aggregates, keep usable batches, fail when none.

    The partials hold one row per batch and plant-day, far fewer than the
    records; storing them makes the feed scan a single pass and lets the
    check, the file report and the rest of the plan read stored rows.
    """
    stored = materialize(partials, f"{what}_partials")
    if report:
        _log_load(stored, what)
    usable = drop_bad_batches(stored)
    if usable.isEmpty():
        raise NoUsableBatch(f"no usable {what} file")
    return usable


def build_offers(
    offer_feed: DataFrame, plant_operators: DataFrame, require_rows: bool = True, report: bool = False
) -> DataFrame:
    """The daily offer table: mean price per plant-day with plant and operator.

    With ``require_rows`` it fails when no landed file is usable; with
    ``report`` it logs the usable and skipped file counts.
    """
    partials = offer_batch_partials(offer_feed)
    usable = _usable_partials(partials, "offer", report) if require_rows else drop_bad_batches(partials)
    return enrich_offers(offer_prices_from_partials(usable), plant_operators)


def file_days(feed: DataFrame, time_col: str, allow_date: bool) -> DataFrame:
    """Last date of each usable file, read from file names and times alone."""
    times = feed.where(F.col(time_col).isNotNull()).groupBy("batch").agg(
        F.max(parse_datetime(time_col, allow_date).cast("date")).alias("last"),
        F.max(is_malformed_datetime(time_col, allow_date)).alias("bad"),
    )
    return times.where(~F.col("bad")).select("batch", "last")


def records_in_window(
    feed: DataFrame, time_col: str, allow_date: bool, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Records dated in ``[start, end]``, and those with a malformed time, which rule out their whole file."""
    start, end = check_range(start, end)
    day = parse_datetime(time_col, allow_date).cast("date")
    inside = F.lit(True)
    if start is not None:
        inside = inside & (day >= F.lit(start))
    if end is not None:
        inside = inside & (day <= F.lit(end))
    return feed.where(inside | is_malformed_datetime(time_col, allow_date))


def _window_partials(
    feed: DataFrame, partials: Callable[[DataFrame], DataFrame], time_col: str, allow_date: bool,
    start: DateLike, end: DateLike,
) -> DataFrame:
    """The stored ``partials`` of usable files over a period; a feed without any usable file is an error."""
    records = records_in_window(feed, time_col, allow_date, start, end)
    usable = drop_bad_batches(materialize(partials(records), "window_partials"))
    if usable.isEmpty() and file_days(feed, time_col, allow_date).isEmpty():
        raise NoUsableBatch("no usable file in the feed")
    return usable


def offers_in_window(
    offer_feed: DataFrame,
    plant_operators: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """The rows of :func:`build_offers` with a date in ``[start, end]``.

    A missing start is the end less ``lookback_days``; a missing end is the last date of
    the usable files.
    """
    start, end = check_range(start, end)
    if start is None and lookback_days is not None:
        end = end or file_days(offer_feed, "ts", False).agg(F.max("last")).first()[0]
        if end is None:
            raise NoUsableBatch("no usable offer file")
        start = end - dt.timedelta(days=lookback_days)
    usable = _window_partials(offer_feed, offer_batch_partials, "ts", False, start, end)
    return enrich_offers(offer_prices_from_partials(usable), plant_operators)


def generation_in_window(
    generation_feed: DataFrame, plant_operators: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """The rows of :func:`build_generation` with a date in ``[start, end]``."""
    usable = _window_partials(generation_feed, generation_batch_partials, "date", True, start, end)
    return enrich_generation(generation_sums_from_partials(usable), plant_operators)


def offer_hour_coverage(offer_feed: DataFrame) -> DataFrame:
    """Per plant-day: the distinct hours with a usable offer, and the mean price they carry."""
    partials = drop_bad_batches(materialize(offer_batch_partials(offer_feed), "offer_partials"))
    daily = partials.where(F.col("plant_code").isNotNull()).groupBy("date", "plant_code").agg(
        F.bit_count(F.coalesce(F.bit_or("hours"), F.lit(0))).cast("int").alias("hours"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
    )
    price = F.when(F.col("price_count") > 0, F.col("price_sum") / F.col("price_count"))
    return daily.select("date", "plant_code", "hours", price.alias("offer_price"))


def offer_coverage_by_plant(offer_feed: DataFrame) -> DataFrame:
    """Per plant-day: the share of its 24 hours with a usable offer, and the plant's mean share."""
    share = (F.col("hours") / 24).alias("share")
    daily = materialize(offer_hour_coverage(offer_feed).select("date", "plant_code", share), "coverage")
    means = daily.groupBy("plant_code").agg(F.avg("share").alias("plant_share"))
    return daily.join(means, "plant_code").select("date", "plant_code", "share", "plant_share")


def redispatch_records(generation_feed: DataFrame) -> DataFrame:
    """Feed records with a readable schedule and redispatch.

    Records with a malformed date stay, because they rule out their whole file.
    """
    both = to_number("scheduled").isNotNull() & to_number("redispatched").isNotNull()
    return generation_feed.where(both | is_malformed_datetime("date", allow_date=True))


def build_generation(
    generation_feed: DataFrame, plant_operators: DataFrame, require_rows: bool = True, report: bool = False
) -> DataFrame:
    """The daily generation table: summed measures per plant-day with plant and operator.

    With ``require_rows`` it fails when no landed file is usable; with
    ``report`` it logs the usable and skipped file counts.
    """
    partials = generation_batch_partials(generation_feed)
    usable = (
        _usable_partials(partials, "generation", report) if require_rows else drop_bad_batches(partials)
    )
    return enrich_generation(generation_sums_from_partials(usable), plant_operators)


def audit_unmatched_plants(facts: DataFrame) -> DataFrame:
    """Distinct plants whose operator is missing or the unmatched label."""
    unmatched = F.col("operator").isNull() | (F.col("operator") == UNMATCHED_OPERATOR)
    return facts.where(unmatched).select("plant_code", "unit_name", "gen_type").distinct()


# ------------------------------------------------ readers over a data folder


def offers_from(
    spark: SparkSession,
    data_dir: str,
    plant_operators: DataFrame | None = None,
    start: DateLike = None,
    end: DateLike = None,
    report: bool = False,
) -> DataFrame:
    ops = plant_operators if plant_operators is not None else plant_operators_from(spark, data_dir)
    feed = read_landed(spark, data_dir, "offer_feed")
    if start is None and end is None:
        return build_offers(feed, ops, report=report)
    return offers_in_window(feed, ops, start, end)


def generation_from(
    spark: SparkSession,
    data_dir: str,
    plant_operators: DataFrame | None = None,
    start: DateLike = None,
    end: DateLike = None,
    report: bool = False,
) -> DataFrame:
    ops = plant_operators if plant_operators is not None else plant_operators_from(spark, data_dir)
    feed = read_landed(spark, data_dir, "generation_feed")
    if start is None and end is None:
        return build_generation(feed, ops, report=report)
    return generation_in_window(feed, ops, start, end)


def run_offer_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_hour_coverage(read_landed(spark, data_dir, "offer_feed"))


def run_offer_coverage_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_coverage_by_plant(read_landed(spark, data_dir, "offer_feed"))


def run_build_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers_from(spark, data_dir, report=True).orderBy(
        F.col("date").asc(), F.col("offer_price").desc_nulls_last(), F.col("plant_code").asc()
    )


def run_build_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation_from(spark, data_dir, report=True).orderBy(
        F.col("date").asc(), F.col("actual").desc_nulls_last(), F.col("plant_code").asc()
    )


def run_audit_unmatched_offer_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_unmatched_plants(offers_from(spark, data_dir)).orderBy(
        F.col("unit_name").asc_nulls_last(), "plant_code", "gen_type"
    )


def run_audit_unmatched_generation_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_unmatched_plants(generation_from(spark, data_dir)).orderBy(
        F.col("unit_name").asc_nulls_last(), "plant_code", "gen_type"
    )
