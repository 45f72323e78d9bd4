"""Demand forecast: exact on a regular history, better than a flat guess on held-out trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from triplake.operators import forecast
from triplake.plans import trip_plans


def test_regular_history_is_forecast_exactly(spark):
    rows = []  # made-up pickups for the test
    start = dt.date(2023, 5, 1)
    for week in range(8):
        for k in range(3):  # three trips every Tuesday 08:00 in zone 7, one every Friday 17:00 in zone 9
            t = dt.datetime(2023, 4, 25, 8, 5) - dt.timedelta(weeks=week)
            rows.append((7, t))
        t = dt.datetime(2023, 4, 28, 17, 40) - dt.timedelta(weeks=week)
        rows.append((9, t))
    trips = spark.createDataFrame(rows, "PULocationID long, tpep_pickup_datetime timestamp_ntz")
    out = forecast.forecast_hourly_demand(trips, start, horizon_days=14).orderBy("forecast_hour").collect()
    got = [(r.PULocationID, r.forecast_hour, round(r.predicted_trips, 9)) for r in out if r.predicted_trips]
    assert len(out) == 2 * 14 * 24  # every hour of both zones, zeros included
    assert got == [
        (7, dt.datetime(2023, 5, 2, 8), 3.0),
        (9, dt.datetime(2023, 5, 5, 17), 1.0),
        (7, dt.datetime(2023, 5, 9, 8), 3.0),
        (9, dt.datetime(2023, 5, 12, 17), 1.0),
    ]


def test_old_trips_count_with_their_weight(spark):
    # made-up pickups for the test: one last week, one twenty weeks earlier at another hour
    times = [(7, dt.datetime(2023, 4, 25, 8)), (7, dt.datetime(2023, 4, 25, 9) - dt.timedelta(weeks=20))]
    trips = spark.createDataFrame(times, "PULocationID long, tpep_pickup_datetime timestamp_ntz")
    out = forecast.forecast_hourly_demand(trips, dt.date(2023, 5, 1)).filter("predicted_trips > 0").orderBy("forecast_hour").collect()
    assert [round(r.predicted_trips, 6) for r in out] == [round(w / (1 + 0.85**20), 6) for w in (1, 0.85**20)]


def test_held_out_week_beats_a_flat_forecast(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    enriched = trip_plans.enriched(spark, data_dir)
    start = dt.date(2023, 5, 1)
    predicted = forecast.forecast_hourly_demand(enriched, start, horizon_days=7)
    actual = forecast.zone_hour_demand(enriched, dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 8))
    model = forecast.forecast_errors(predicted, actual).collect()[0]
    mean = predicted.agg(F.avg("predicted_trips")).collect()[0][0]
    flat = forecast.forecast_errors(predicted.withColumn("predicted_trips", F.lit(mean)), actual).collect()[0]
    assert model.actual_trips > 0
    assert model.mae < flat.mae
    assert abs(model.predicted_trips - model.actual_trips) / model.actual_trips < 0.5


def test_forecast_starts_after_latest_file(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_records.parquet"))
    assert forecast.next_period_start(raw) == dt.date(2023, 6, 1)
