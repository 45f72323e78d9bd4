"""Demand plans on a few trips whose results are worked out by hand."""

import datetime as dt

import pytest

from triplake.operators import demand

TRIPS = ("PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
         "total_amount double, trip_duration_minutes double")


def trip(zone, to, start, end, amount=10.0, minutes=20.0):
    return zone, to, dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end), amount, minutes


def test_fleet_needs_what_its_lowest_balance_lacks(spark):
    rows = [  # made-up trips
        trip(1, 2, "2023-01-05 08:00", "2023-01-05 09:30"), trip(1, 2, "2023-01-05 09:00", "2023-01-06 00:10"),
        trip(3, 1, "2023-01-05 08:10", "2023-01-05 08:30"),
        # a taxi freed at an instant serves the pickup at that instant, but not one a microsecond earlier
        trip(2, 2, "2023-01-05 09:30", "2023-01-05 09:45"),
        trip(4, 5, "2023-01-05 10:00", "2023-01-05 11:00"), trip(5, 4, "2023-01-05 10:59:59.999999", "2023-01-05 12:00")]
    rows += [trip(4, 5, "2023-01-05 12:00", "2023-01-05 13:00")] * 3
    got = {(r.zone_id, str(r.service_date)): tuple(r)[2:] for r in demand.fleet_staging_plan(spark.createDataFrame(rows, TRIPS)).collect()}
    assert got == {
        (1, "2023-01-05"): (2, 1, 1, 0), (2, "2023-01-05"): (1, 2, 0, 1), (2, "2023-01-06"): (0, 1, 0, 1), (3, "2023-01-05"): (1, 0, 1, 0),
        (4, "2023-01-05"): (4, 1, 3, 0), (5, "2023-01-05"): (1, 4, 1, 4)}


def test_one_trip_fills_a_whole_week(spark):
    trips = spark.createDataFrame([trip(1, 2, "2023-01-01 08:00", "2023-01-01 08:20"), trip(9, 2, "2022-12-31 08:00", "2022-12-31 08:20")], TRIPS)
    zones = spark.createDataFrame([(1, "North", "x")], "LocationID long, Borough string, Zone string")
    rows = demand.borough_demand_patterns(trips, zones).collect()
    assert len(rows) == 168 and {r.borough for r in rows} == {"North"}
    only = next(r for r in rows if r.total_trips)
    assert (only.pickup_day, only.pickup_hour, only.revenue_per_minute, only.price_index) == (1, 8, 0.5, 1.0)
    assert only.demand_index == pytest.approx(3624 / 22)
    assert all((r.demand_index, r.revenue_per_minute, r.price_index) == (0, None, None) for r in rows if not r.total_trips)


def test_equal_days_have_no_weekday_effect(spark):
    days = [f"{dt.date(2023, 1, 1) + dt.timedelta(days=i)} 12:00" for i in range(151)]
    trips = spark.createDataFrame([trip(7, 7, d, d) for d in days for _ in range(2)], TRIPS)
    rows = demand.daily_demand_trend(trips, spark.createDataFrame([], "LocationID long, Borough string, Zone string")).orderBy("pickup_date").collect()
    assert len(rows) == 151 and {(r.borough, r.total_trips, r.weekday_factor) for r in rows} == {("Unknown", 2, 1.0)}
    assert [r.trend for r in rows] == [None] * 3 + [2.0] * 145 + [None] * 3


def test_rides_within_the_limit_share_a_taxi(spark):
    def route(zone, *times, party=1):  # made-up rides
        return [(zone, 9, dt.datetime.fromisoformat(f"2023-01-0{t}"), party) for t in times]

    rows = (route(1, "5 08:00", "5 08:09", "5 08:18", "5 08:27") + route(2, "5 08:00", "5 08:09", "5 08:18") + route(3, "5 08:00", "5 08:11")
            + route(4, "5 23:55", "6 00:05", "6 00:15:00.000001") + route(5, "5 08:00", "5 08:00", party=2) + route(6, "5 08:00", "5 08:01", party=3)
            + route(7, "5 08:00", "5 08:10:00.000001"))
    trips = spark.createDataFrame(rows, "PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, passenger_count int")
    got = {r.PULocationID: (r.rides, r.taxis_spared) for r in demand.ride_sharing_potential(trips).collect()}
    assert got == {1: (4, 2), 2: (3, 1), 3: (2, 0), 4: (3, 1), 5: (1, 0), 7: (2, 0)}
    longer = {r.PULocationID: r.taxis_spared for r in demand.ride_sharing_potential(trips, dt.timedelta(minutes=11)).collect()}
    assert longer == {1: 2, 2: 1, 3: 1, 4: 1, 5: 0, 7: 1}
    assert {r.taxis_spared for r in demand.ride_sharing_potential(trips, dt.timedelta(0)).collect()} == {0}
