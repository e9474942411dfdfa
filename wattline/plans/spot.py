"""Hourly spot prices: builds from the landed feed and workbooks, and reports.

The clean table ``spot_prices`` has one row per market hour: ``date``, ``hour``
(0-23) and ``price``.  It is built from the spot feed by keeping, per
timestamp, the record of the highest settlement version (latest arrival on
ties), or from yearly workbooks by keeping the first valid cell.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.parsing import (
    calendar_date,
    is_decimal_text,
    month_start,
    parse_datetime,
    strict,
    thousands_label,
    to_number,
    version_rank,
)
from wattline.operators.core import (
    DateLike,
    approx_percentiles,
    check_range,
    exact_percentiles,
    filter_date_range,
    keep_first,
    materialize,
    unpivot_columns,
)
from wattline.sources.tables import HOUR_COLUMNS, read_landed

log = logging.getLogger(__name__)

SPOT_VARIABLE = "PB_Nal"  # the national spot price series


# ------------------------------------------------------------------ builds


def spot_records(spot_feed: DataFrame, variable: str = SPOT_VARIABLE) -> DataFrame:
    """Records of one variable with a parsed timestamp and version rank.

    Records without a timestamp are ignored; any other timestamp that is not a
    valid ISO date-time fails the job.
    """
    ts = strict(parse_datetime("ts"), "ts", "spot timestamp")
    return spot_feed.where((F.col("variable") == variable) & F.col("ts").isNotNull()).select(
        "batch",
        "seq",
        ts.alias("market_ts"),
        "version",
        "value",
        version_rank("version").alias("rank"),
    )


def settled_records(records: DataFrame) -> DataFrame:
    """The winning record per timestamp: highest rank, then latest arrival.

    Arrival order is batch name, then position in the batch.  Re-landed copies
    are identical rows, so they cannot change the winner.
    """
    return keep_first(
        records,
        ["market_ts"],
        [F.col("rank").desc(), F.col("batch").desc(), F.col("seq").desc()],
    )


def hourly_rows(winners: DataFrame) -> DataFrame:
    """Winners as (date, hour, price); an hour whose winner is not a number is left out."""
    return winners.select(
        F.col("market_ts").cast("date").alias("date"),
        F.hour("market_ts").alias("hour"),
        to_number("value").alias("price"),
    ).where(F.col("price").isNotNull())


def build_spot_prices(spot_feed: DataFrame, require_rows: bool = True) -> DataFrame:
    """The hourly spot price table from landed spot records.

    Fails when the feed holds no record at all (checked with a one-row probe).
    """
    if require_rows and spot_feed.isEmpty():
        raise ValueError("the spot feed holds no records")
    return hourly_rows(settled_records(spot_records(spot_feed)))


def book_cells(spot_books: DataFrame) -> DataFrame:
    """Workbook rows reshaped to one row per (book, sheet_row, hour) with parsed values.

    Dates stay text (``date_text``); callers decide how strictly to read them.
    """
    long = unpivot_columns(
        spot_books, ["book", "sheet_row", "date"], HOUR_COLUMNS, "hour_column", "cell"
    )
    return long.select(
        "book",
        "sheet_row",
        F.col("date").alias("date_text"),
        F.substring("hour_column", 2, 2).cast("int").alias("hour"),
        to_number("cell").alias("price"),
    )


def unpivot_spot_books(spot_books: DataFrame) -> DataFrame:
    """One row per distinct workbook row and hour column, nothing dropped."""
    rows = spot_books.select("book", "sheet_row", "date", *HOUR_COLUMNS).distinct()
    return book_cells(rows).select(
        "book", "sheet_row", calendar_date("date_text").alias("date"), "hour", "price"
    )


def build_spot_history(spot_books: DataFrame) -> DataFrame:
    """The hourly spot price table rebuilt from yearly workbooks.

    Cells with a null date or price are dropped; per (date, hour) the first
    remaining cell in book-name, then sheet-row order wins.  A non-null date
    text that is not a date fails the job.
    """
    cells = book_cells(spot_books)
    cells = cells.withColumn(
        "date", strict(calendar_date("date_text"), "date_text", "workbook date")
    ).where(F.col("date").isNotNull() & F.col("price").isNotNull())
    first = keep_first(cells, ["date", "hour"], [F.col("book"), F.col("sheet_row")])
    return first.select(F.col("date").cast("date"), "hour", "price")


def merge_spot_sources(feed_prices: DataFrame, book_prices: DataFrame) -> DataFrame:
    """One price per hour from the settled feed, else from the workbooks, and their difference."""
    feed = feed_prices.select("date", "hour", F.col("price").alias("feed_price"))
    book = book_prices.select("date", "hour", F.col("price").alias("book_price"))
    return feed.join(book, ["date", "hour"], "full").select(
        "date",
        "hour",
        F.coalesce("feed_price", "book_price").alias("price"),
        "feed_price",
        "book_price",
        (F.col("feed_price") - F.col("book_price")).alias("difference"),
    )


# ----------------------------------------------------------------- reports


def spot_in_range(spot: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Spot rows with date in [start, end]; defaults to the whole table."""
    return filter_date_range(spot, start, end)


def spot_period_summary(spot: DataFrame) -> DataFrame:
    """One row: mean, highest and lowest hourly price and the number of days."""
    return spot.agg(
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.count_distinct("date").alias("days"),
    )


def spot_daily_stats(spot: DataFrame) -> DataFrame:
    """Per date: mean, lowest and highest hourly price."""
    return spot.groupBy("date").agg(
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def spot_price_volatility(spot: DataFrame, days: int = 30) -> DataFrame:
    """Per date: the spread between the highest and lowest hourly price, and the
    mean spread over the trailing ``days`` calendar days that have prices.

    The rolling mean is a range window over the daily table, which holds one
    row per date, so its single ordered partition stays calendar-sized.
    """
    daily = spot.groupBy("date").agg((F.max("price") - F.min("price")).alias("spread"))
    trailing = Window.orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "date",
        "spread",
        F.avg("spread").over(trailing).alias("rolling_spread"),
        F.count("spread").over(trailing).alias("rolling_days"),
    )


def spot_daily_labels(daily: DataFrame) -> DataFrame:
    """Display text for the daily statistics."""
    return daily.select(
        F.date_format("date", "yyyy-MM-dd").alias("date_label"),
        thousands_label("mean_price").alias("mean_label"),
        thousands_label("min_price").alias("min_label"),
        thousands_label("max_price").alias("max_label"),
    )


def spot_hourly_window(
    spot: DataFrame, start: DateLike = None, end: DateLike = None, days: int = 30
) -> DataFrame:
    """Spot rows of the trailing ``days`` of the range: [end - days, end].

    The window never reaches before ``start``; ``end`` defaults to the table's
    last date, taken by a scalar subquery.
    """
    s, e = check_range(start, end)
    end_col = F.lit(e) if e is not None else spot.select(F.max("date")).scalar()
    lo = F.date_sub(end_col, days)
    if s is not None:
        lo = F.greatest(lo, F.lit(s))
    return spot.where((F.col("date") >= lo) & (F.col("date") <= end_col))


def spot_hourly_matrix(
    spot: DataFrame, start: DateLike = None, end: DateLike = None, days: int = 30
) -> DataFrame:
    """Date-by-hour matrix of mean prices, columns ``h0`` to ``h23``.

    All 24 hours are fixed columns, so the schema never depends on the data and no
    job is spent on finding it; an hour without a price is null.
    """
    window = spot_hourly_window(spot, start, end, days)
    matrix = window.groupBy("date").pivot("hour", list(range(24))).agg(F.avg("price"))
    return matrix.toDF("date", *[f"h{h}" for h in range(24)])


def spot_monthly_distribution(spot: DataFrame, approximate: bool = False) -> DataFrame:
    """Per month, the distribution of daily mean prices (each day weighs the same)."""
    daily = spot.groupBy("date").agg(F.avg("price").alias("day_mean"))
    probs = (0.25, 0.5, 0.75)
    q = approx_percentiles("day_mean", probs) if approximate else exact_percentiles("day_mean", probs)
    monthly = daily.groupBy(month_start("date").alias("month")).agg(
        F.min("day_mean").alias("min_price"),
        q.alias("_q"),
        F.avg("day_mean").alias("mean_price"),
        F.max("day_mean").alias("max_price"),
    )
    return monthly.select(
        "month",
        "min_price",
        F.col("_q")[0].cast("double").alias("p25_price"),
        F.col("_q")[1].cast("double").alias("median_price"),
        "mean_price",
        F.col("_q")[2].cast("double").alias("p75_price"),
        "max_price",
    )


def spot_hour_of_day_profile(spot: DataFrame) -> DataFrame:
    """Per hour of day: mean and exact quartiles of the price, and the days seen."""
    prof = spot.groupBy("hour").agg(
        F.avg("price").alias("mean_price"),
        exact_percentiles("price", (0.25, 0.5, 0.75)).alias("_q"),
        F.count_distinct("date").alias("days"),
    )
    return prof.select(
        "hour",
        "mean_price",
        F.col("_q")[0].alias("p25_price"),
        F.col("_q")[1].alias("median_price"),
        F.col("_q")[2].alias("p75_price"),
        "days",
    )


def spot_hour_coverage(spot: DataFrame) -> DataFrame:
    """Per calendar date from the first to the last: hours priced and hours missing.

    The calendar is generated from the table's own bounds, one row per date,
    and joined to the per-date hour sets; no date is held by one task.
    """
    per_day = spot.groupBy("date").agg(F.collect_set("hour").alias("_hours"))
    bounds = spot.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date")
    )
    all_hours = F.sequence(F.lit(0), F.lit(23))
    joined = calendar.join(per_day, "date", "left").withColumn(
        "_hours", F.coalesce("_hours", F.array().cast("array<int>"))
    )
    return joined.select(
        "date",
        F.size("_hours").cast("int").alias("hours"),
        F.array_sort(F.array_except(all_hours, "_hours")).alias("missing"),
    )


def spot_version_audit(spot_feed: DataFrame) -> DataFrame:
    """Per market hour: records and versions seen, the winner, and whether it was kept."""
    records = spot_records(spot_feed)
    # Records are counted once per (batch, seq): hash them on that identity so
    # a hot hour or batch still spreads, then count per hour.
    once = records.select("batch", "seq", "market_ts", "version").repartition("batch", "seq").distinct()
    counts = once.groupBy("market_ts").agg(
        F.count("*").alias("records"),
        F.count_distinct(F.coalesce(F.col("version"), F.lit("\u0000null"))).alias("versions"),
    )
    winners = settled_records(records).select(
        "market_ts",
        F.col("version").alias("winner_version"),
        F.col("value").alias("winner_value"),
    )
    out = counts.join(winners, "market_ts")
    price = to_number("winner_value")
    return out.select(
        F.col("market_ts").cast("date").alias("date"),
        F.hour("market_ts").alias("hour"),
        "records",
        "versions",
        "winner_version",
        "winner_value",
        price.alias("price"),
        price.isNotNull().alias("kept"),
    )


def late_correction_report(spot_feed: DataFrame) -> DataFrame:
    """Per kept hour: first numeric figure published against the settled one."""
    records = spot_records(spot_feed)
    first = keep_first(
        records.where(is_decimal_text("value")),
        ["market_ts"],
        [F.col("batch").asc(), F.col("seq").asc()],
    ).select(
        "market_ts",
        F.col("version").alias("first_version"),
        to_number("value").alias("first_price"),
    )
    final = settled_records(records).select(
        "market_ts",
        F.col("version").alias("final_version"),
        to_number("value").alias("final_price"),
    ).where(F.col("final_price").isNotNull())
    both = final.join(first, "market_ts")
    return both.select(
        F.col("market_ts").cast("date").alias("date"),
        F.hour("market_ts").alias("hour"),
        "first_version",
        "first_price",
        "final_version",
        "final_price",
        (F.col("final_price") - F.col("first_price")).alias("change"),
    )


def table_profile(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per named spot table: rows, date bounds, distinct days and null prices."""
    parts = [
        df.agg(
            F.count("*").alias("rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("days"),
            F.count_if(F.col("price").isNull()).alias("null_prices"),
        ).select(F.lit(name).alias("table"), "*")
        for name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------ readers over a data folder


def spot_prices_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_spot_prices(read_landed(spark, data_dir, "spot_feed"))


def spot_history_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_spot_history(read_landed(spark, data_dir, "spot_books"))


def run_merge_spot_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged hourly prices; with ``out_dir`` they are stored there as ``merged_spot_prices``."""
    merged = merge_spot_sources(spot_prices_from(spark, data_dir), spot_history_from(spark, data_dir))
    merged = merged.orderBy("date", "hour")
    if out_dir is None:
        return merged
    path = f"{out_dir.rstrip('/')}/merged_spot_prices"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def report_spot_files(spot_feed: DataFrame) -> DataFrame:
    """The records of each landed file, stored as a work table, with their totals in the log."""
    files = materialize(spot_feed.groupBy("batch").agg(F.count_distinct("seq").alias("records")), "spot_files")
    totals = files.agg(F.count("*").alias("files"), F.sum("records").alias("records")).first()
    log.info("spot feed: %d files, %d records", totals["files"], totals["records"] or 0)
    return files


def run_build_spot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    report_spot_files(read_landed(spark, data_dir, "spot_feed"))
    return spot_prices_from(spark, data_dir).orderBy("date", "hour")


def run_build_spot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return spot_history_from(spark, data_dir).orderBy("date", "hour")


def run_unpivot_spot_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_spot_books(read_landed(spark, data_dir, "spot_books"))


def run_spot_period_summary(spark, data_dir, start=None, end=None) -> DataFrame:
    return spot_period_summary(spot_in_range(spot_prices_from(spark, data_dir), start, end))


def run_spot_daily_stats(spark, data_dir, start=None, end=None) -> DataFrame:
    return spot_daily_stats(spot_in_range(spot_prices_from(spark, data_dir), start, end))


def run_spot_daily_labels(spark, data_dir, start=None, end=None) -> DataFrame:
    return spot_daily_labels(run_spot_daily_stats(spark, data_dir, start, end))


def run_spot_price_volatility(spark, data_dir, start=None, end=None) -> DataFrame:
    return spot_price_volatility(spot_in_range(spot_prices_from(spark, data_dir), start, end))


def run_spot_hourly_matrix(spark, data_dir, start=None, end=None, days=30) -> DataFrame:
    return spot_hourly_matrix(spot_prices_from(spark, data_dir), start, end, days)


def run_spot_monthly_distribution(spark, data_dir, start=None, end=None) -> DataFrame:
    return spot_monthly_distribution(spot_in_range(spot_prices_from(spark, data_dir), start, end))


def run_approx_spot_monthly_distribution(spark, data_dir, start=None, end=None) -> DataFrame:
    spot = spot_in_range(spot_prices_from(spark, data_dir), start, end)
    return spot_monthly_distribution(spot, approximate=True)


def run_spot_hour_of_day_profile(spark, data_dir, start=None, end=None) -> DataFrame:
    return spot_hour_of_day_profile(spot_in_range(spot_prices_from(spark, data_dir), start, end))


def run_spot_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return spot_hour_coverage(spot_prices_from(spark, data_dir))


def run_spot_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return spot_version_audit(read_landed(spark, data_dir, "spot_feed"))


def run_late_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_correction_report(read_landed(spark, data_dir, "spot_feed"))


def run_spot_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_profile(
        [
            ("spot_prices", spot_prices_from(spark, data_dir)),
            ("spot_history", spot_history_from(spark, data_dir)),
        ]
    )
