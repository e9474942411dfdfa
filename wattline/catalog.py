"""Named queries of the library, each a function of (spark, data_dir).

``data_dir`` is a folder (local path or URI) holding the landed tables as
``<name>.parquet``.  The command line runs any of them by name::

    python -m wattline spot_daily_stats /data/market --show 20
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattline.plans import (
    dashboard,
    dimensions,
    feeds,
    generation_reports,
    market,
    offer_reports,
    spot,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "build_spot_prices": spot.run_build_spot_prices,
    "build_spot_history": spot.run_build_spot_history,
    "merge_spot_sources": spot.run_merge_spot_sources,
    "build_plants": dimensions.run_build_plants,
    "build_operator_map": dimensions.run_build_operator_map,
    "resolve_plant_operators": dimensions.run_resolve_plant_operators,
    "build_offers": feeds.run_build_offers,
    "build_generation": feeds.run_build_generation,
    "audit_unmatched_offer_plants": feeds.run_audit_unmatched_offer_plants,
    "audit_unmatched_generation_plants": feeds.run_audit_unmatched_generation_plants,
    "normalize_plant_names": dimensions.run_normalize_plant_names,
    "registry_key_conflicts": dimensions.run_registry_key_conflicts,
    "plant_master_conflicts": dimensions.run_plant_master_conflicts,
    "plant_name_collisions": dimensions.run_plant_name_collisions,
    "suggest_plant_operators": dimensions.run_suggest_plant_operators,
    "spot_period_summary": spot.run_spot_period_summary,
    "spot_daily_stats": spot.run_spot_daily_stats,
    "spot_daily_labels": spot.run_spot_daily_labels,
    "spot_hourly_matrix": spot.run_spot_hourly_matrix,
    "spot_monthly_distribution": spot.run_spot_monthly_distribution,
    "approx_spot_monthly_distribution": spot.run_approx_spot_monthly_distribution,
    "spot_hour_of_day_profile": spot.run_spot_hour_of_day_profile,
    "spot_hour_coverage": spot.run_spot_hour_coverage,
    "spot_version_audit": spot.run_spot_version_audit,
    "late_correction_report": spot.run_late_correction_report,
    "spot_table_profile": spot.run_spot_table_profile,
    "unpivot_spot_books": spot.run_unpivot_spot_books,
    "offer_daily_by_plant": offer_reports.run_offer_daily_by_plant,
    "offer_daily_by_plant_clean": offer_reports.run_offer_daily_by_plant_clean,
    "offer_outliers": offer_reports.run_offer_outliers,
    "offer_operator_matrix": offer_reports.run_offer_operator_matrix,
    "offer_type_matrix": offer_reports.run_offer_type_matrix,
    "offer_plant_matrix": offer_reports.run_offer_plant_matrix,
    "offer_top_operators": offer_reports.run_offer_top_operators,
    "offer_plant_series": offer_reports.run_offer_plant_series,
    "offer_facet_options": offer_reports.run_offer_facet_options,
    "offer_table_profile": offer_reports.run_offer_table_profile,
    "approx_offer_fences": offer_reports.run_approx_offer_fences,
    "generation_daily_total": generation_reports.run_generation_daily_total,
    "generation_by_type": generation_reports.run_generation_by_type,
    "generation_top_operators": generation_reports.run_generation_top_operators,
    "deviation_daily_total": generation_reports.run_deviation_daily_total,
    "deviation_top_operators": generation_reports.run_deviation_top_operators,
    "deviation_top_plants": generation_reports.run_deviation_top_plants,
    "generation_deviation_rows": generation_reports.run_generation_deviation_rows,
    "generation_facet_options": generation_reports.run_generation_facet_options,
    "generation_table_profile": generation_reports.run_generation_table_profile,
    "monthly_generation_mix": generation_reports.run_monthly_generation_mix,
    "operator_generation_share": generation_reports.run_operator_generation_share,
    "offer_vs_spot_daily": market.run_offer_vs_spot_daily,
    "generation_weighted_offer": market.run_generation_weighted_offer,
    "plant_activity_summary": market.run_plant_activity_summary,
    "operator_portfolio": market.run_operator_portfolio,
    "default_date_ranges": market.run_default_date_ranges,
    "publish_dashboard_reports": dashboard.run_publish_dashboard_reports,
    "spot_price_volatility": spot.run_spot_price_volatility,
    "schedule_accuracy_monthly": generation_reports.run_schedule_accuracy_monthly,
    "redispatch_impact": generation_reports.run_redispatch_impact,
    "offer_hour_coverage": feeds.run_offer_hour_coverage,
    "offer_coverage_by_plant": feeds.run_offer_coverage_by_plant,
    "offer_price_changes": offer_reports.run_offer_price_changes,
    "operator_offer_spread": offer_reports.run_operator_offer_spread,
    "generation_reporting_gaps": generation_reports.run_generation_reporting_gaps,
    "daily_merit_order": market.run_daily_merit_order,
    "operator_spot_value_monthly": market.run_operator_spot_value_monthly,
}
