"""Reporting jobs: the analysis report over stored marts and the consolidated statistics report."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import cleaning, fare_stats, marts, reports
from triplake.plans.layers import Lake, read_mart
from triplake.session import materialize
from triplake.sources.export import assemble_document, write_document


@dataclass
class AnalysisReport:
    monthly: DataFrame
    hourly: DataFrame
    overall: DataFrame
    vendors: DataFrame
    day_types: DataFrame
    busiest: DataFrame
    best: DataFrame
    document: DataFrame


def analysis_report(
    spark: SparkSession, lake: Lake, export_path: str, run_time: _dt.datetime | None = None, top_hours: int = 5
) -> AnalysisReport:
    """Reports over the stored marts, and one exported JSON document holding them all.

    The document's summary takes the data period from the KPI table and
    counts the months and hours analysed; nothing in it is fixed text.
    """
    monthly_mart, hourly_mart = read_mart(spark, lake, "monthly"), read_mart(spark, lake, "hourly")
    kpis = read_mart(spark, lake, "kpis")
    monthly = reports.report_monthly_fare(monthly_mart)
    hourly = reports.report_hourly_passengers(hourly_mart)
    overall = reports.report_overall_metrics(kpis)
    vendors = reports.report_vendors(read_mart(spark, lake, "vendor"))
    day_types = reports.report_day_type(read_mart(spark, lake, "day_type"))
    busiest = reports.busiest_hours(hourly_mart, top_hours)
    best = reports.best_month_and_hour(monthly, hourly)
    summary = (
        monthly_mart.select(F.lit("m").alias("kind"), F.lit(None).cast("string").alias("period"))
        .unionByName(hourly_mart.select(F.lit("h").alias("kind"), F.lit(None).cast("string").alias("period")))
        .unionByName(reports.business_summary(kpis).select(F.lit("k").alias("kind"), F.col("data_period").alias("period")))
        .agg(
            F.max("period").alias("data_period"),
            F.count_if(F.col("kind") == "m").cast("int").alias("months_analyzed"),
            F.count_if(F.col("kind") == "h").cast("int").alias("hours_analyzed"),
        )
    )
    stamp = F.lit(run_time or _dt.datetime.now()).cast("timestamp")
    document = assemble_document(
        {
            "monthly_fare": monthly,
            "hourly_passengers": hourly,
            "overall_metrics": overall,
            "vendors": vendors,
            "day_types": day_types,
            "busiest_hours": busiest,
            "best_month_and_hour": best,
            "summary": summary,
        },
        single={"overall_metrics", "best_month_and_hour", "summary"},
        extra={"analysis_timestamp": stamp},
    )
    saved = write_document(document, export_path)
    return AnalysisReport(monthly, hourly, overall, vendors, day_types, busiest, best, saved)


def consolidated_report(
    clean: DataFrame,
    export_path: str,
    run_time: _dt.datetime | None = None,
    fare_period: tuple[_dt.datetime, _dt.datetime] = fare_stats.FARE_PERIOD,
    occupancy_period: tuple[_dt.datetime, _dt.datetime] = fare_stats.OCCUPANCY_PERIOD,
) -> DataFrame:
    """Monthly and hourly statistics, summaries, bands, completeness and trend as one saved document.

    Two passes over the clean trips: the period cube (stored once) feeds the
    statistics, summaries, bands and completeness, and the trip cube feeds
    the monthly trend over all years.
    """
    cube = materialize(fare_stats.period_cube(clean, fare_period, occupancy_period), "period_cube")
    monthly = fare_stats.monthly_fare_stats_from_cube(cube)
    hourly = fare_stats.hourly_occupancy_stats_from_cube(cube)
    trend = reports.monthly_fare_trend(marts.monthly_mart(marts.trip_cube(cleaning.enrich_trips(clean))))
    document = assemble_document(
        {
            "monthly_analysis": monthly,
            "monthly_summary": fare_stats.monthly_fare_summary(monthly),
            "hourly_analysis": hourly,
            "hourly_summary": fare_stats.hourly_occupancy_summary(hourly),
            "time_bands": fare_stats.time_band_occupancy(hourly),
            "data_quality": fare_stats.analysis_completeness_from_cube(cube),
            "monthly_trend": trend,
        },
        single={"monthly_summary", "hourly_summary"},
        extra={"report_timestamp": F.lit(run_time or _dt.datetime.now()).cast("timestamp")},
    )
    return write_document(document, export_path)

