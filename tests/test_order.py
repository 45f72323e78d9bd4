"""Sorted outputs come back in their documented order, and the marts reconcile."""

import os

import pytest

from triplake.operators import marts
from triplake.plans import trip_plans


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _keys(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_monthly_outputs_are_in_calendar_order(spark, data_dir):
    for plan in (trip_plans.mart_monthly, trip_plans.report_monthly_fare, trip_plans.monthly_fare_trend):
        keys = _keys(plan(spark, data_dir), "pickup_year", "pickup_month")
        assert keys == sorted(keys) and len(keys) == len(set(keys)), plan.__name__
    months = _keys(trip_plans.monthly_fare_stats(spark, data_dir), "pickup_month")
    assert months == sorted(months)


def test_hourly_outputs_are_in_hour_order(spark, data_dir):
    for plan in (trip_plans.mart_hourly, trip_plans.report_hourly_passengers, trip_plans.hourly_passengers_24h,
                 trip_plans.hourly_occupancy_stats, trip_plans.peak_hours_with_ties):
        hours = _keys(plan(spark, data_dir), "pickup_hour")
        assert hours == sorted(hours), plan.__name__


def test_ranked_outputs(spark, data_dir):
    vendors = _keys(trip_plans.report_vendors(spark, data_dir), "total_trips", "VendorID")
    assert vendors == sorted(vendors, key=lambda k: (-k[0], k[1]))
    busiest = _keys(trip_plans.busiest_hours(spark, data_dir), "total_trips", "pickup_hour")
    assert len(busiest) == 5 and busiest == sorted(busiest, key=lambda k: (-k[0], k[1]))
    assert [r.day_type for r in trip_plans.report_day_type(spark, data_dir).collect()] == ["Weekday", "Weekend"]


def test_marts_account_for_every_clean_trip(spark, data_dir):
    cube = trip_plans.cube(spark, data_dir)
    built = marts.build_marts(cube)
    total = trip_plans.clean(spark, data_dir).count()
    for name in ("monthly", "vendor", "day_type"):
        assert sum(r.total_trips for r in built[name].collect()) == total, name
    assert built["kpis"].collect()[0].total_trips == total
    assert all(r.matches for r in marts.reconcile_marts(built).collect())


def test_cube_sums_do_not_depend_on_how_rows_are_split(spark):
    trips = spark.range(200_000).selectExpr(
        "2023 pickup_year", "1 pickup_month", "2 pickup_hour", "false is_weekend", "1 VendorID", "1 passenger_count",
        "0.1d + id % 7 total_amount", "(id % 50) / 60d trip_duration_minutes", "timestamp_ntz'2023-01-02 02:00:00' tpep_pickup_datetime")
    found = {(r.sum_amount, r.sum_duration) for n in (1, 7) for r in marts.trip_cube(trips.repartition(n)).collect()}
    amount = sum(1 + 10 * (i % 7) for i in range(200_000)) * 100_000
    assert found == {(amount, sum(i % 50 for i in range(200_000)))}
