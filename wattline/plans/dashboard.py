"""Every report of the spot, offer and generation pages, from one refresh of the clean tables.

The three clean tables are built and stored once; the reports read only what was stored,
so all figures on a page come from the same data and the same selection.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.core import DateLike, check_range, filter_members, materialize, member_lists
from wattline.plans import generation_reports, offer_reports, spot
from wattline.plans.dimensions import plant_operators_from
from wattline.plans.feeds import generation_from, offers_from
from wattline.plans.publish import write_table
from wattline.session import work_folder
from wattline.sources.tables import read_clean

log = logging.getLogger(__name__)

REPORTS_AT_ONCE = 4
SUMMARY = "page string, report string, start_date date, end_date date, rows long"
Report = Callable[[], DataFrame]


@dataclass(frozen=True)
class Selection:
    """What the reader of a page has chosen; an empty list selects everything.

    The spot page uses only the dates, and only offers know outliers.
    """

    start: DateLike = None
    end: DateLike = None
    operators: Sequence[str] | None = None
    gen_types: Sequence[str] | None = None
    unit_names: Sequence[str] | None = None
    remove_outliers: bool = False

    def over(self, table: DataFrame, lookback_days: int | None = None) -> Selection:
        """This selection with the dates that it leaves open taken from a table: the last
        date, and the first one or ``lookback_days`` before the end."""
        first, last = table.agg(F.min("date"), F.max("date")).first()
        start, end = check_range(self.start, self.end)
        end = end or last
        if start is None and end is not None:
            start = first if lookback_days is None else end - dt.timedelta(days=lookback_days)
        return replace(self, start=start, end=end)

    @property
    def members(self) -> dict[str, Sequence[str] | None]:
        return member_lists(self.operators, self.gen_types, self.unit_names)


def spot_page(prices: DataFrame, chosen: Selection) -> dict[str, Report]:
    period = spot.spot_in_range(prices, chosen.start, chosen.end)
    return {
        "spot_period_summary": lambda: spot.spot_period_summary(period),
        "spot_daily_stats": lambda: spot.spot_daily_stats(period),
        "spot_hourly_matrix": lambda: spot.spot_hourly_matrix(prices, chosen.start, chosen.end),
        "spot_monthly_distribution": lambda: spot.spot_monthly_distribution(period),
    }


def offer_page(offers: DataFrame, chosen: Selection) -> dict[str, Report]:
    """Five of the six reports share the daily offers of the selection, which are stored once."""
    period = offer_reports.offers_in_period(offers, chosen.start, chosen.end)
    daily = offer_reports.offer_daily_by_plant(filter_members(period, chosen.members))
    daily = materialize(offer_reports.without_outliers(daily) if chosen.remove_outliers else daily, "page_offers")
    return {
        "offer_operator_matrix": lambda: offer_reports.offer_operator_matrix(daily),
        "offer_type_matrix": lambda: offer_reports.offer_type_matrix(daily),
        "offer_plant_matrix": lambda: offer_reports.offer_plant_matrix(daily),
        "offer_top_operators": lambda: offer_reports.offer_top_operators(daily),
        "offer_plant_series": lambda: offer_reports.offer_plant_series(daily),
        "offer_facet_options": lambda: offer_reports.facet_options(period, chosen.operators, chosen.gen_types),
    }


def generation_page(generation: DataFrame, chosen: Selection) -> dict[str, Report]:
    period = generation_reports.generation_in_period(generation, chosen.start, chosen.end)
    gen = filter_members(period, chosen.members)
    return {
        "generation_daily_total": lambda: generation_reports.generation_daily_total(gen),
        "generation_by_type": lambda: generation_reports.generation_by_type(gen),
        "generation_top_operators": lambda: generation_reports.generation_top_operators(gen),
        "deviation_daily_total": lambda: generation_reports.deviation_daily_total(gen),
        "deviation_top_operators": lambda: generation_reports.deviation_top_operators(gen),
        "deviation_top_plants": lambda: generation_reports.deviation_top_plants(gen),
        "generation_facet_options": lambda: offer_reports.facet_options(period, chosen.operators, chosen.gen_types),
    }


def store_fact_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Build and store ``spot_prices``, ``offers`` and ``generation``, as three jobs side by side."""
    plants = plant_operators_from(spark, data_dir)
    builds = {
        "spot_prices": lambda: spot.spot_prices_from(spark, data_dir),
        "offers": lambda: offers_from(spark, data_dir, plants, report=True),
        "generation": lambda: generation_from(spark, data_dir, plants, report=True),
    }

    def store(name: str) -> int:
        return write_table(builds[name](), f"{out_dir}/{name}", ["date"])

    with ThreadPoolExecutor(len(builds)) as pool:
        for name, rows in zip(builds, pool.map(store, builds)):
            log.info("wrote %s: %d rows", name, rows)


def publish_reports(
    spark: SparkSession,
    clean_dir: str,
    out_dir: str,
    spot_chosen: Selection = Selection(),
    offers_chosen: Selection = Selection(),
    generation_chosen: Selection = Selection(),
) -> DataFrame:
    """Write all 17 reports as tables of ``out_dir`` from the clean tables stored in ``clean_dir``.

    One row per report, an empty one included: its page, its name, the period
    selected and the rows written.
    """
    prices, offers, generation = (read_clean(spark, clean_dir, t) for t in ("spot_prices", "offers", "generation"))
    spot_chosen = spot_chosen.over(prices)
    offers_chosen = offers_chosen.over(offers, offer_reports.OFFER_LOOKBACK_DAYS)
    generation_chosen = generation_chosen.over(generation)
    pages = {
        "spot": (spot_chosen, spot_page(prices, spot_chosen)),
        "offers": (offers_chosen, offer_page(offers, offers_chosen)),
        "generation": (generation_chosen, generation_page(generation, generation_chosen)),
    }

    def publish(page: str, chosen: Selection, name: str, report: Report) -> tuple:
        rows = write_table(report(), f"{out_dir.rstrip('/')}/{name}")
        log.info("published %s: %d rows", name, rows)
        return page, name, chosen.start, chosen.end, rows

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        jobs = [
            pool.submit(publish, page, chosen, name, report)
            for page, (chosen, reports) in pages.items()
            for name, report in reports.items()
        ]
    return spark.createDataFrame([job.result() for job in jobs], SUMMARY)


def run_publish_dashboard_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **selections: Selection
) -> DataFrame:
    """Refresh the clean tables, then publish every report from them.

    ``out_dir`` gets the tables and a folder ``reports``; without it they go to a fresh
    folder that the log names.  ``selections`` are those of :func:`publish_reports`.
    """
    out = (out_dir or work_folder(spark, "dashboard")).rstrip("/")
    log.info("dashboard: %s", out)
    store_fact_tables(spark, data_dir, out)
    return publish_reports(spark, out, f"{out}/reports", **selections)
