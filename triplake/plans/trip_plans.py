"""Ready-made plans over a folder of trip datasets.

Each function takes a session and a data folder holding
``trip_records.parquet`` and returns a lazy DataFrame: it reads the raw
trips, applies the contract and cleaning, and runs one report or mart.
Functions whose result is a stored table write it under the session's
shared work folder and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import cleaning, demand, fare_stats, forecast, marts, price_review, quality, quantiles, reports
from triplake.session import materialize, work_location
from triplake.sources.tables import GOLD_TABLES, ensure_database, qualified, read_dataset, write_table

TRIPS = "trip_records"


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, TRIPS)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(raw_trips(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str, run_time: _dt.datetime | None = None) -> DataFrame:
    return cleaning.enrich_trips(clean(spark, data_dir), run_time)


def cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.trip_cube(enriched(spark, data_dir))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result table to a fresh shared folder and read it back."""
    spark = df.sparkSession
    path = work_location(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _stored_mart(mart: DataFrame, name: str) -> DataFrame:
    """Store a mart as its named table in a new database and read it back through the catalog."""
    spark = mart.sparkSession
    path = work_location(spark, f"gold_{name}")
    database = f"triplake_{path.rpartition('-')[2]}"
    ensure_database(spark, database)
    write_table(mart, database, GOLD_TABLES[name], path)
    return spark.table(qualified(database, GOLD_TABLES[name]))


# Contract and cleaning.

def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.enforce_schema(raw_trips(spark, data_dir))


def filter_required_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_by_rule(raw_trips(spark, data_dir), "required_not_null")


def filter_passenger_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_by_rule(raw_trips(spark, data_dir), "passenger_range")


def filter_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_by_rule(raw_trips(spark, data_dir), "amount_range")


def filter_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_by_rule(raw_trips(spark, data_dir), "time_order")


def filter_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_by_rule(raw_trips(spark, data_dir), "duration_range")


def trip_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duration_of_timed_trips(raw_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir)


def trips_in_month(spark: SparkSession, data_dir: str, month: int = 5) -> DataFrame:
    return cleaning.trips_in_month(enriched(spark, data_dir), month)


def rejected_trips_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows written to a quarantine folder and read back."""
    return _stored(cleaning.rejected_trips(raw_trips(spark, data_dir)), "quarantine")


# Quality profiles.

def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cleaning_stats(raw_trips(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(raw_trips(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.numeric_profile(clean(spark, data_dir))


def pickup_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pickup_range(clean(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested quality report (row count, NULL and numeric profiles, pickup range) of the clean trips."""
    return quality.quality_report(clean(spark, data_dir))


def file_period_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_period_mismatch(raw_trips(spark, data_dir))


def repeated_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_rows_by_file(raw_trips(spark, data_dir))


def approx_distinct_vendors_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_vendors_monthly(enriched(spark, data_dir))


# Marts, each stored as a table and read back.

def mart_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(marts.monthly_mart(cube(spark, data_dir)), "monthly").orderBy("pickup_year", "pickup_month")


def mart_hourly(spark: SparkSession, data_dir: str, target_month: int = 5) -> DataFrame:
    return _stored_mart(marts.hourly_mart(cube(spark, data_dir), target_month), "hourly").orderBy("pickup_hour")


def mart_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(marts.vendor_mart(cube(spark, data_dir)), "vendor").orderBy(F.desc("total_trips"), "VendorID")


def mart_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(marts.day_type_mart(cube(spark, data_dir)), "day_type")


def mart_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(marts.kpi_mart(cube(spark, data_dir)), "kpis")


def trips_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.zone_monthly_mart(enriched(spark, data_dir))


def trips_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.day_part_mart(cube(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.reconcile_marts(marts.build_marts(cube(spark, data_dir)))


# Reports over the marts.

def answer_monthly_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.answer_monthly_fare(marts.monthly_mart(cube(spark, data_dir)))


def answer_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.answer_hourly_passengers(marts.hourly_mart(cube(spark, data_dir)))


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.business_summary(marts.kpi_mart(cube(spark, data_dir)))


def report_monthly_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_monthly_fare(marts.monthly_mart(cube(spark, data_dir)))


def report_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_hourly_passengers(marts.hourly_mart(cube(spark, data_dir)))


def hourly_passengers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_passengers_24h(marts.hourly_mart(cube(spark, data_dir)))


def report_overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_overall_metrics(marts.kpi_mart(cube(spark, data_dir)))


def report_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_vendors(marts.vendor_mart(cube(spark, data_dir)))


def report_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_day_type(marts.day_type_mart(cube(spark, data_dir)))


def busiest_hours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.busiest_hours(marts.hourly_mart(cube(spark, data_dir)), k)


def best_month_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both branches read the stored cube: one scan of the trips, not two.
    c = materialize(cube(spark, data_dir), "trip_cube")
    return reports.best_month_and_hour(
        reports.report_monthly_fare(marts.monthly_mart(c)),
        reports.report_hourly_passengers(marts.hourly_mart(c)),
    )


def peak_hours_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_hours_with_ties(marts.hourly_mart(cube(spark, data_dir)))


def monthly_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_fare_trend(marts.monthly_mart(cube(spark, data_dir)))


# Fare and occupancy statistics.

def monthly_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_stats.monthly_fare_stats(clean(spark, data_dir))


def hourly_occupancy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_stats.hourly_occupancy_stats(clean(spark, data_dir))


def monthly_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_stats.monthly_fare_summary(fare_stats.monthly_fare_stats(clean(spark, data_dir)))


def hourly_occupancy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_stats.hourly_occupancy_summary(fare_stats.hourly_occupancy_stats(clean(spark, data_dir)))


def time_band_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_stats.time_band_occupancy(fare_stats.hourly_occupancy_stats(clean(spark, data_dir)))


def analysis_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_stats.analysis_completeness(clean(spark, data_dir))


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes between zones ranked by their cleaned trips."""
    return reports.popular_routes(clean(spark, data_dir), spark.read.parquet(f"{data_dir}/taxi_zones.parquet"))


# Demand.

def fleet_staging_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.fleet_staging_plan(clean(spark, data_dir))


def ride_sharing_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.ride_sharing_potential(clean(spark, data_dir))


def borough_demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.borough_demand_patterns(clean(spark, data_dir), read_dataset(spark, data_dir, "taxi_zones"))


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.daily_demand_trend(clean(spark, data_dir), read_dataset(spark, data_dir, "taxi_zones"))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.dashboard_totals(clean(spark, data_dir), read_dataset(spark, data_dir, "taxi_zones"))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_review.fare_outliers(clean(spark, data_dir))


def trip_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles per month and over all months, from stored monthly sketches."""
    return quantiles.quantile_profile(_stored(quantiles.quantile_sketches(enriched(spark, data_dir)), "quantile_sketches"))


def hourly_demand_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 7) -> DataFrame:
    """Trips per pickup zone and hour for the week after the latest source file's month."""
    start = forecast.next_period_start(raw_trips(spark, data_dir))
    return forecast.forecast_hourly_demand(enriched(spark, data_dir), start, horizon_days)
