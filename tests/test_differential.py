"""Every plan with a SQL statement of its result agrees with DuckDB on the same tables."""

import os

import pytest

from oracle import assert_matches
from triplake.operators import alerts, cleaning, demand, fare_stats, marts, quality, reports, runlog
from triplake.plans import quality_plans, runlog_plans, trip_plans

CASES = {
    "enforce_schema": (trip_plans.enforce_schema, cleaning.CONVERTED_TRIPS_SQL),
    "filter_required_not_null": (trip_plans.filter_required_not_null, cleaning.FILTER_REQUIRED_NOT_NULL_SQL),
    "filter_passenger_range": (trip_plans.filter_passenger_range, cleaning.FILTER_PASSENGER_RANGE_SQL),
    "filter_amount_range": (trip_plans.filter_amount_range, cleaning.FILTER_AMOUNT_RANGE_SQL),
    "filter_time_order": (trip_plans.filter_time_order, cleaning.FILTER_TIME_ORDER_SQL),
    "filter_duration_range": (trip_plans.filter_duration_range, cleaning.FILTER_DURATION_RANGE_SQL),
    "trip_duration_minutes": (trip_plans.trip_duration_minutes, cleaning.TRIP_DURATION_MINUTES_SQL),
    "clean_trips": (trip_plans.clean_trips, cleaning.CLEAN_TRIPS_SQL),
    "rejected_trips_by_rule": (trip_plans.rejected_trips_by_rule, cleaning.REJECTED_TRIPS_SQL),
    "cleaning_stats": (trip_plans.cleaning_stats, quality.CLEANING_STATS_SQL),
    "null_profile": (trip_plans.null_profile, quality.NULL_PROFILE_SQL),
    "numeric_profile": (trip_plans.numeric_profile, quality.NUMERIC_PROFILE_SQL),
    "pickup_range": (trip_plans.pickup_range, quality.PICKUP_RANGE_SQL),
    "file_period_mismatch": (trip_plans.file_period_mismatch, quality.FILE_PERIOD_MISMATCH_SQL),
    "repeated_rows_by_file": (trip_plans.repeated_rows_by_file, quality.REPEATED_ROWS_BY_FILE_SQL),
    "approx_distinct_vendors_monthly": (trip_plans.approx_distinct_vendors_monthly, quality.APPROX_DISTINCT_VENDORS_MONTHLY_SQL),
    "mart_monthly": (trip_plans.mart_monthly, marts.MONTHLY_MART_SQL),
    "mart_hourly": (trip_plans.mart_hourly, marts.HOURLY_MART_SQL),
    "mart_vendor": (trip_plans.mart_vendor, marts.VENDOR_MART_SQL),
    "mart_day_type": (trip_plans.mart_day_type, marts.DAY_TYPE_MART_SQL),
    "trips_by_day_part": (trip_plans.trips_by_day_part, marts.DAY_PART_MART_SQL),
    "trips_by_pickup_zone": (trip_plans.trips_by_pickup_zone, marts.ZONE_MONTHLY_MART_SQL),
    "mart_reconciliation": (trip_plans.mart_reconciliation, marts.MART_RECONCILIATION_SQL),
    "answer_monthly_fare": (trip_plans.answer_monthly_fare, reports.ANSWER_MONTHLY_FARE_SQL),
    "answer_hourly_passengers": (trip_plans.answer_hourly_passengers, reports.ANSWER_HOURLY_PASSENGERS_SQL),
    "business_summary": (trip_plans.business_summary, reports.BUSINESS_SUMMARY_SQL),
    "report_monthly_fare": (trip_plans.report_monthly_fare, reports.REPORT_MONTHLY_FARE_SQL),
    "report_hourly_passengers": (trip_plans.report_hourly_passengers, reports.REPORT_HOURLY_PASSENGERS_SQL),
    "hourly_passengers_24h": (trip_plans.hourly_passengers_24h, reports.HOURLY_PASSENGERS_24H_SQL),
    "report_vendors": (trip_plans.report_vendors, reports.REPORT_VENDORS_SQL),
    "report_day_type": (trip_plans.report_day_type, reports.REPORT_DAY_TYPE_SQL),
    "busiest_hours": (trip_plans.busiest_hours, reports.BUSIEST_HOURS_SQL),
    "best_month_and_hour": (trip_plans.best_month_and_hour, reports.BEST_MONTH_AND_HOUR_SQL),
    "peak_hours_with_ties": (trip_plans.peak_hours_with_ties, reports.PEAK_HOURS_WITH_TIES_SQL),
    "monthly_fare_trend": (trip_plans.monthly_fare_trend, reports.MONTHLY_FARE_TREND_SQL),
    "monthly_fare_stats": (trip_plans.monthly_fare_stats, fare_stats.MONTHLY_FARE_STATS_SQL),
    "hourly_occupancy_stats": (trip_plans.hourly_occupancy_stats, fare_stats.HOURLY_OCCUPANCY_STATS_SQL),
    "monthly_fare_summary": (trip_plans.monthly_fare_summary, fare_stats.MONTHLY_FARE_SUMMARY_SQL),
    "hourly_occupancy_summary": (trip_plans.hourly_occupancy_summary, fare_stats.HOURLY_OCCUPANCY_SUMMARY_SQL),
    "time_band_occupancy": (trip_plans.time_band_occupancy, fare_stats.TIME_BAND_OCCUPANCY_SQL),
    "analysis_completeness": (trip_plans.analysis_completeness, fare_stats.ANALYSIS_COMPLETENESS_SQL),
    "quality_report_trend": (quality_plans.quality_report_trend, quality.QUALITY_REPORT_TREND_SQL),
    "fleet_staging_plan": (trip_plans.fleet_staging_plan, demand.FLEET_STAGING_PLAN_SQL),
    "ride_sharing_potential": (trip_plans.ride_sharing_potential, demand.RIDE_SHARING_POTENTIAL_SQL),
    "borough_demand_patterns": (trip_plans.borough_demand_patterns, demand.BOROUGH_DEMAND_PATTERNS_SQL),
    "daily_demand_trend": (trip_plans.daily_demand_trend, demand.DAILY_DEMAND_TREND_SQL),
    "dashboard_totals": (trip_plans.dashboard_totals, demand.DASHBOARD_TOTALS_SQL),
    "quality_alerts": (quality_plans.quality_alerts, alerts.QUALITY_ALERTS_SQL),
    "layer_outages": (runlog_plans.layer_outages, alerts.LAYER_OUTAGES_SQL),
    "run_audit_summary": (runlog_plans.run_audit_summary, runlog.RUN_AUDIT_SUMMARY_SQL),
    "failed_steps_by_layer": (runlog_plans.failed_steps_by_layer, runlog.FAILED_STEPS_BY_LAYER_SQL),
    "layer_duration_stats": (runlog_plans.layer_duration_stats, runlog.LAYER_DURATION_STATS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    plan, sql = CASES[name]
    assert_matches(plan(spark, data_dir), data_dir, sql)
