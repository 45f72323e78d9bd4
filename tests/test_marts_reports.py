"""Marts and reports on empty input, zero divisors, ties and display formats."""

import datetime as dt
import os

from pyspark.sql import functions as F

from triplake.functions import expressions as X
from triplake.operators import cleaning, fare_stats, marts, reports
from triplake.plans import trip_plans

TRIP_DDL = ("VendorID long, passenger_count double, total_amount double, "
            "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")


# All trip rows in this module are made up for the tests.
def _cube(spark, rows):
    df = spark.createDataFrame(rows, TRIP_DDL)
    return marts.trip_cube(cleaning.enrich_trips(cleaning.clean_trips(df)))


def test_empty_input(spark):
    cube = _cube(spark, [])
    built = marts.build_marts(cube, run_time=dt.datetime(2024, 1, 1))
    for name in ["monthly", "hourly", "vendor", "day_type"]:
        assert built[name].count() == 0, name
    kpi = built["kpis"].collect()
    assert len(kpi) == 1 and kpi[0].total_trips == 0 and kpi[0].overall_avg_fare is None
    assert kpi[0].report_generated_at == dt.datetime(2024, 1, 1)
    summary = reports.business_summary(built["kpis"]).collect()[0]
    assert summary.data_period is None


def test_zero_passengers_gives_null_ratio(spark):
    rows = [(1, 0.0, 12.0, dt.datetime(2023, 5, 1, 8), dt.datetime(2023, 5, 1, 8, 30))]
    kpi = marts.kpi_mart(_cube(spark, rows)).collect()[0]
    assert kpi.overall_avg_passengers == 0.0
    assert kpi.avg_revenue_per_passenger is None
    assert kpi.avg_revenue_per_minute == 0.4


def test_half_up_rounding_of_means(spark):
    base = dt.datetime(2023, 5, 1, 8)
    rows = [(1, 1.0, 1.0, base, base + dt.timedelta(minutes=1)),
            (1, 2.0, 1.01, base, base + dt.timedelta(minutes=1))]
    monthly = marts.monthly_mart(_cube(spark, rows)).collect()[0]
    assert monthly.avg_total_amount == 1.01  # 1.005 rounds up
    assert monthly.avg_passenger_count == 1.5
    assert monthly.total_vendors == 2 and monthly.distinct_vendors == 1


def test_tied_peak_hours(spark):
    rows = []
    for hour in (3, 9):
        t = dt.datetime(2023, 5, 2, hour)
        rows += [(1, 4.0, 10.0, t, t + dt.timedelta(minutes=5))]
    t = dt.datetime(2023, 5, 2, 12)
    rows += [(1, 1.0, 10.0, t, t + dt.timedelta(minutes=5))]
    hourly = marts.hourly_mart(_cube(spark, rows))
    ties = reports.peak_hours_with_ties(hourly).collect()
    assert [r.pickup_hour for r in ties] == [3, 9]
    assert [r.hour_display for r in ties] == ["3:00 AM", "9:00 AM"]
    monthly_report = reports.report_monthly_fare(marts.monthly_mart(_cube(spark, rows)))
    best = reports.best_month_and_hour(monthly_report, reports.report_hourly_passengers(hourly)).collect()[0]
    assert best.peak_hour == 3 and best.best_month == 5 and best.best_month_name == "May"


def test_best_month_with_no_hours(spark):
    rows = [(1, 1.0, 10.0, dt.datetime(2023, 1, 2, 8), dt.datetime(2023, 1, 2, 8, 5))]
    cube = _cube(spark, rows)
    best = reports.best_month_and_hour(
        reports.report_monthly_fare(marts.monthly_mart(cube)),
        reports.report_hourly_passengers(marts.hourly_mart(cube)),
    ).collect()[0]
    assert best.best_month == 1 and best.peak_hour is None and best.peak_hour_display is None


def test_busiest_hours_breaks_ties_by_hour(spark):
    rows = []
    for hour, n in [(1, 2), (2, 2), (3, 1), (4, 2), (5, 1), (6, 1), (7, 1)]:
        t = dt.datetime(2023, 5, 3, hour)
        rows += [(1, 1.0, 10.0, t, t + dt.timedelta(minutes=5))] * n
    top = reports.busiest_hours(marts.hourly_mart(_cube(spark, rows))).collect()
    assert [r.pickup_hour for r in top] == [1, 2, 4, 3, 5]


def test_trend_directions(spark):
    rows = []
    for month, fare in [(1, 10.0), (2, 12.0), (3, 12.0), (5, 11.0)]:
        t = dt.datetime(2023, month, 4, 9)
        rows.append((1, 1.0, fare, t, t + dt.timedelta(minutes=5)))
    trend = reports.monthly_fare_trend(marts.monthly_mart(_cube(spark, rows))).collect()
    assert [r.direction for r in trend] == [None, "up", "flat", "down"]
    assert [r.previous_avg for r in trend] == [None, 10.0, 12.0, 12.0]
    assert trend[3].change == -1.0


def test_display_strings(spark):
    df = spark.createDataFrame([(1234.5, 18.445, 1.425, 16.25, -3.5)], "r double, f double, p double, d double, n double")
    row = df.select(
        X.money_text("r", True).alias("r"), X.money_text("f", False).alias("f"),
        X.plain_decimal_text("p", 2).alias("p"), X.plain_decimal_text("d", 1).alias("d"),
        X.money_text("n", False).alias("n"),
    ).collect()[0]
    assert row.r == "$1,234.50"
    assert row.f == f"${18.445:.2f}" and row.p == f"{1.425:.2f}" and row.d == f"{16.25:.1f}"
    assert row.n == "-$3.50"


def test_labels_and_names(spark):
    df = spark.range(24).select(F.col("id").cast("int").alias("h"))
    rows = df.select("h", X.hour_label_12h("h").alias("l12"), X.hour_label_24h("h").alias("l24"),
                     X.day_part("h").alias("part")).orderBy("h").collect()
    assert [rows[i].l12 for i in (0, 9, 12, 13, 23)] == ["12:00 AM", "9:00 AM", "12:00 PM", "1:00 PM", "11:00 PM"]
    assert rows[7].l24 == "07:00"
    assert [rows[i].part for i in (0, 5, 6, 12, 18, 23)] == [
        "Madrugada (00h-05h)", "Madrugada (00h-05h)", "Manha (06h-11h)", "Tarde (12h-17h)",
        "Noite (18h-23h)", "Noite (18h-23h)"]
    months = spark.range(0, 14).select(X.month_name(F.col("id").cast("int")).alias("m")).collect()
    assert [m.m for m in months][:2] == [None, "January"] and months[12].m == "December" and months[13].m is None


def test_fare_stats_keep_the_last_day_of_may(spark):
    t = dt.datetime(2023, 5, 31, 23, 30)
    rows = [(1, 2.0, 10.0, t, t + dt.timedelta(minutes=5)), (1, 3.0, 20.0, t, t + dt.timedelta(minutes=5))]
    clean = cleaning.clean_trips(spark.createDataFrame(rows, TRIP_DDL))
    monthly = fare_stats.monthly_fare_stats(clean).collect()
    assert monthly[0].month_name == "Maio" and monthly[0].total_trips == 2 and monthly[0].std_deviation == 7.07
    hourly = fare_stats.hourly_occupancy_stats(clean).collect()
    assert hourly[0].pickup_hour == 23 and hourly[0].avg_passenger_count == 2.5
    bands = {r.band: r for r in fare_stats.time_band_occupancy(fare_stats.hourly_occupancy_stats(clean)).collect()}
    assert len(bands) == 6 and bands["late_night"].hours_present == 1 and bands["lunch_time"].avg_passengers is None


def test_timestamp_text_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30),), (dt.datetime(2023, 1, 1, 0, 0, 0, 500),)],
                                   "t timestamp_ntz")
        out = [r[0] for r in df.select(X.timestamp_text("t")).collect()]
        assert out == ["2023-03-12 02:30:00", "2023-01-01 00:00:00.000500"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_target_month_in_any_year_or_one_year(spark):
    rows = [(1, 1.0, 10.0, dt.datetime(y, 5, 2, 8), dt.datetime(y, 5, 2, 8, 5)) for y in (2022, 2023, 2023)]
    cube = _cube(spark, rows)
    assert marts.hourly_mart(cube).collect()[0].total_trips == 3
    assert marts.hourly_mart(cube, 5, 2023).collect()[0].total_trips == 2
    enriched = cleaning.enrich_trips(cleaning.clean_trips(spark.createDataFrame(rows, TRIP_DDL)))
    assert cleaning.trips_in_month(enriched, 5, 2022).count() == 1


def test_period_cube_rebuilds_the_statistics(spark, data_root):
    for folder in ("sf0.01", "odd"):
        clean = trip_plans.clean(spark, os.path.join(data_root, folder))
        cube = fare_stats.period_cube(clean)
        pairs = [
            (fare_stats.monthly_fare_stats_from_cube(cube), fare_stats.monthly_fare_stats(clean)),
            (fare_stats.hourly_occupancy_stats_from_cube(cube), fare_stats.hourly_occupancy_stats(clean)),
            (fare_stats.analysis_completeness_from_cube(cube), fare_stats.analysis_completeness(clean)),
        ]
        for rebuilt, direct in pairs:
            assert rebuilt.dtypes == direct.dtypes
            assert rebuilt.collect() == direct.collect(), folder
