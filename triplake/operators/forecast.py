"""Hourly trip demand per pickup zone: a seasonal forecast and its held-out evaluation.

The model is the weighted weekly average of trips in the same zone, day of
week and hour over all weeks before the
forecast start, recent weeks weighing more (``decay`` per week of age). A
week without trips in a cell counts as zero, because the weights' total is
taken over all weeks with any trip, not over the weeks that had trips.

Everything is aggregation: trips are reduced map-side to (zone, day of
week, hour) cells, one shuffle of at most zones x 168 rows per task, so a
zone holding a large share of all trips costs no more than any other. The
cells are projected onto the forecast hours with ``sequence`` and
``explode``; no grid of zones and hours is built by a join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.expressions import period_from_file_name


def zone_hour_demand(enriched: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Trips per pickup zone and pickup hour slot in [start, end)."""
    pickup = F.col("tpep_pickup_datetime")
    return (
        enriched.filter((pickup >= F.lit(start).cast("timestamp_ntz")) & (pickup < F.lit(end).cast("timestamp_ntz")))
        .groupBy("PULocationID", F.to_date(pickup).alias("pickup_date"), F.hour(pickup).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            "PULocationID",
            F.make_timestamp_ntz(
                F.year("pickup_date"), F.month("pickup_date"), F.dayofmonth("pickup_date"),
                F.col("pickup_hour"), F.lit(0), F.lit(0),
            ).alias("forecast_hour"),
            "trips",
        )
    )


def forecast_hourly_demand(
    enriched: DataFrame,
    forecast_start: _dt.date,
    horizon_days: int = 7,
    decay: float = 0.85,
) -> DataFrame:
    """Predicted trips per pickup zone and hour for ``horizon_days`` days from ``forecast_start``.

    All trips before the start count, each week ``decay`` times as much as the
    week after it. Output: PULocationID, forecast_hour (zone-less timestamp at
    the start of the hour), predicted_trips. Every zone with past trips gets
    every hour, 0 where it never had a trip.
    """
    start = F.lit(_dt.datetime.combine(forecast_start, _dt.time())).cast("timestamp_ntz")
    pickup = F.col("tpep_pickup_datetime")
    week_age = F.floor((F.datediff(F.lit(forecast_start), F.to_date(pickup)) - 1) / 7)
    slot = F.dayofweek(pickup) * 24 + F.hour(pickup)
    weekly = enriched.filter(pickup < start).groupBy("PULocationID", slot.alias("slot"), week_age.alias("age")).count()
    cells = weekly.groupBy("PULocationID", "slot").agg(
        F.sum(F.col("count") * F.pow(F.lit(decay), "age")).alias("trips"), F.collect_set("age").alias("ages"))
    zones = cells.groupBy("PULocationID").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "trips"))).alias("trips"), F.array_distinct(F.flatten(F.collect_list("ages"))).alias("ages"))
    # one row per zone: the weeks seen anywhere set the scale for all
    weeks = F.array_distinct(F.flatten(F.collect_list("ages").over(Window.partitionBy())))
    zones = zones.withColumn("weight", F.aggregate(weeks, F.lit(0.0), lambda total, age: total + F.pow(F.lit(decay), age)))
    hours = F.transform(F.sequence(F.lit(0), F.lit(horizon_days * 24 - 1)), lambda h: start + F.make_dt_interval(hours=h))
    hour = F.col("forecast_hour")
    return zones.select("PULocationID", "trips", "weight", F.explode(hours).alias("forecast_hour")).select(
        "PULocationID", "forecast_hour",
        (F.coalesce(F.try_element_at("trips", F.dayofweek(hour) * 24 + F.hour(hour)), F.lit(0.0)) / F.col("weight")).alias("predicted_trips"))


def forecast_errors(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Mean absolute error of a forecast against actual zone-hour trips.

    Hours missing on either side count as zero trips. Both inputs are per
    zone and hour, so the outer join is between two small aggregates.
    """
    joined = forecast.join(actual, ["PULocationID", "forecast_hour"], "full_outer").select(
        F.coalesce("predicted_trips", F.lit(0.0)).alias("p"), F.coalesce("trips", F.lit(0)).cast("double").alias("a")
    )
    return joined.agg(
        F.count(F.lit(1)).alias("zone_hours"),
        F.avg(F.abs(F.col("p") - F.col("a"))).alias("mae"),
        F.sum("a").alias("actual_trips"),
        F.sum("p").alias("predicted_trips"),
    )


def next_period_start(raw: DataFrame) -> _dt.date:
    """First day after the month of the latest monthly source file named in ``source_file``."""
    year, month = period_from_file_name("source_file")
    latest = raw.agg(F.max(year * 12 + month - 1).alias("p")).first()["p"]
    if latest is None:
        raise ValueError("no row names a monthly source file")
    following = latest + 1
    return _dt.date(following // 12, following % 12 + 1, 1)
