"""The aggregate marts over clean, enriched trips.

Every mart is a regrouping of one small pre-aggregate, the *trip cube*:
trips grouped by pickup year, month, hour, weekend flag and vendor, with
counts, sums, minima and maxima. Building the cube is the only pass over the
trip rows; Spark aggregates it map-side first, so even a hot key (one busy
month or vendor) is combined inside each task before the shuffle, and the
shuffle carries at most a few thousand rows per task. The marts then read
the cube, which is tiny, so the five marts cost one scan of the clean table
instead of five.

Averages are sums over counts taken from the cube and rounded half-up to two
decimals (``r2``). The cube's sums are whole numbers, so a result does not depend on
how the rows are split over tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.expressions import day_part, day_type_label, r2, safe_ratio
from triplake.operators.cleaning import ENRICHED_TRIPS_SQL

CUBE_KEYS = ["pickup_year", "pickup_month", "pickup_hour", "is_weekend", "VendorID"]


AMOUNT_UNITS, DURATION_UNITS = 1_000_000, 60  # per 1 in the sums


def whole_sum(column: str, units: int) -> Column:
    """Sum in whole ``units`` per 1: exact, however the rows are split over tasks, with room for 10**28 units."""
    return F.sum(F.rint(F.col(column) * units).cast("long").cast("decimal(18,0)"))


def exact_revenue(amount: Column | str) -> Column:
    """Revenue, rounded half-up to two decimals, from a sum of whole amount units."""
    units = F.col(amount) if isinstance(amount, str) else amount
    return F.round(units.cast("decimal(32,0)") / F.lit(AMOUNT_UNITS).cast("decimal(7,0)"), 2).cast("double")


def trip_cube(enriched: DataFrame, *more_keys: str) -> DataFrame:
    """Pre-aggregate enriched trips by pickup year, month, hour, weekend flag and vendor, and by ``more_keys``.

    Amounts are added as whole millionths and trip times as whole seconds, in
    types that no number of trips overflows, and stay whole until the marts'
    last division. Cubes of different trips can be united.
    """
    return enriched.groupBy(*CUBE_KEYS, *more_keys).agg(
        F.count(F.lit(1)).alias("trips"),
        whole_sum("total_amount", AMOUNT_UNITS).alias("sum_amount"),
        F.sum(F.col("passenger_count").cast("long")).alias("sum_passengers"),
        whole_sum("trip_duration_minutes", DURATION_UNITS).alias("sum_duration"),
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
        F.count("VendorID").alias("vendor_rows"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )


def _trips() -> Column:
    return F.sum("trips")


def _mean(sum_column: str, units: int = 1) -> Column:
    return F.try_divide(F.sum(sum_column).cast("double"), _trips() * units)


def _revenue() -> Column:
    return exact_revenue(F.sum("sum_amount"))


def standard_measures(amount_name: str = "avg_total_amount") -> list[Column]:
    """count, r2 means of amount, passengers and minutes, and r2 revenue, over cube rows."""
    return [
        _trips().alias("total_trips"),
        r2(_mean("sum_amount", AMOUNT_UNITS)).alias(amount_name),
        r2(_mean("sum_passengers")).alias("avg_passenger_count"),
        r2(_mean("sum_duration", DURATION_UNITS)).alias("avg_trip_duration_minutes"),
        _revenue().alias("total_revenue"),
    ]


def monthly_mart(cube: DataFrame) -> DataFrame:
    """Per pickup year and month: standard measures, fare range and vendor counts.

    ``total_vendors`` counts rows with a vendor, so it equals ``total_trips``;
    ``distinct_vendors`` is the number of different vendors.
    """
    return (
        cube.groupBy("pickup_year", "pickup_month")
        .agg(
            *standard_measures(),
            F.min("min_amount").alias("min_total_amount"),
            F.max("max_amount").alias("max_total_amount"),
            F.sum("vendor_rows").alias("total_vendors"),
            F.count_distinct("VendorID").alias("distinct_vendors"),
        )
        .select(
            "pickup_year", "pickup_month", "total_trips", "avg_total_amount",
            "avg_passenger_count", "avg_trip_duration_minutes", "total_revenue",
            "min_total_amount", "max_total_amount", "total_vendors", "distinct_vendors",
        )
        .orderBy("pickup_year", "pickup_month")
    )


def hourly_mart(cube: DataFrame, target_month: int = 5, target_year: int | None = None) -> DataFrame:
    """Per pickup hour of one month number (any year, or ``target_year``): standard measures, by hour."""
    month = F.col("pickup_month") == F.lit(target_month)
    if target_year is not None:
        month = month & (F.col("pickup_year") == F.lit(target_year))
    return (
        cube.filter(month)
        .groupBy("pickup_hour")
        .agg(
            _trips().alias("total_trips"),
            r2(_mean("sum_amount", AMOUNT_UNITS)).alias("avg_total_amount"),
            r2(_mean("sum_passengers")).alias("avg_passenger_count"),
            r2(_mean("sum_duration", DURATION_UNITS)).alias("avg_trip_duration_minutes"),
            _revenue().alias("total_revenue"),
        )
        .orderBy("pickup_hour")
    )


def vendor_mart(cube: DataFrame) -> DataFrame:
    """Per vendor: standard measures and unrounded revenue per trip, busiest first."""
    return (
        cube.groupBy("VendorID")
        .agg(*standard_measures())
        .withColumn("revenue_per_trip", F.col("total_revenue") / F.col("total_trips"))
        .orderBy(F.desc("total_trips"), F.asc("VendorID"))
    )


def day_type_mart(cube: DataFrame) -> DataFrame:
    """Per weekend flag: standard measures and the 'Weekday'/'Weekend' label."""
    return (
        cube.groupBy("is_weekend")
        .agg(*standard_measures())
        .withColumn("day_type", day_type_label("is_weekend"))
    )


def day_part_mart(cube: DataFrame) -> DataFrame:
    """Standard measures per six-hour part of the pickup day."""
    return cube.groupBy(day_part("pickup_hour").alias("day_part")).agg(*standard_measures())


def zone_monthly_mart(enriched: DataFrame) -> DataFrame:
    """Per pickup zone, year and month: standard measures.

    Built straight from the trips (zones are not in the cube). The partial
    aggregate combines a hot zone's rows inside each task, so a zone with a
    large share of all trips does not load one task.
    """
    return (
        enriched.groupBy("PULocationID", "pickup_year", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            r2(F.avg("total_amount")).alias("avg_total_amount"),
            r2(F.avg("passenger_count")).alias("avg_passenger_count"),
            r2(F.avg("trip_duration_minutes")).alias("avg_trip_duration_minutes"),
            exact_revenue(whole_sum("total_amount", AMOUNT_UNITS)).alias("total_revenue"),
        )
        .orderBy("PULocationID", "pickup_year", "pickup_month")
    )


def kpi_mart(cube: DataFrame, run_time: _dt.datetime | None = None) -> DataFrame:
    """One row of business KPIs, also on empty input (then 0 trips and NULL values).

    The two ratios divide the already rounded averages, NULL when the
    divisor is 0 or NULL.
    """
    stamp = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    return cube.agg(
        F.coalesce(_trips(), F.lit(0).cast("long")).alias("total_trips"),
        r2(_mean("sum_amount", AMOUNT_UNITS)).alias("overall_avg_fare"),
        _revenue().alias("total_revenue"),
        r2(_mean("sum_passengers")).alias("overall_avg_passengers"),
        r2(_mean("sum_duration", DURATION_UNITS)).alias("overall_avg_duration"),
        F.min("first_pickup").alias("data_start_date"),
        F.max("last_pickup").alias("data_end_date"),
    ).select(
        "total_trips", "overall_avg_fare", "total_revenue", "overall_avg_passengers",
        "overall_avg_duration", "data_start_date", "data_end_date",
        r2(safe_ratio("overall_avg_fare", "overall_avg_duration")).alias("avg_revenue_per_minute"),
        r2(safe_ratio("overall_avg_fare", "overall_avg_passengers")).alias("avg_revenue_per_passenger"),
        stamp.alias("report_generated_at"),
    )


def build_marts(
    cube: DataFrame, target_month: int = 5, run_time: _dt.datetime | None = None, target_year: int | None = None
) -> dict[str, DataFrame]:
    """All five marts from one cube, keyed by mart name."""
    return {
        "monthly": monthly_mart(cube),
        "hourly": hourly_mart(cube, target_month, target_year),
        "vendor": vendor_mart(cube),
        "day_type": day_type_mart(cube),
        "kpis": kpi_mart(cube, run_time),
    }


def reconcile_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Check that the monthly, vendor and day-type marts count the KPI table's trips.

    One row per mart with its summed trips, the KPI trips and whether they
    match. The marts are a few rows each, so the union and the final
    one-row aggregate are trivial.
    """
    parts = None
    for name in ["monthly", "vendor", "day_type"]:
        part = marts[name].select(F.lit(name).alias("mart"), F.col("total_trips").alias("trips"), F.lit(None).cast("long").alias("kpi"))
        parts = part if parts is None else parts.unionByName(part)
    kpi = marts["kpis"].select(F.lit("kpis").alias("mart"), F.lit(None).cast("long").alias("trips"), F.col("total_trips").alias("kpi"))
    totals = parts.unionByName(kpi).agg(
        *[F.sum(F.when(F.col("mart") == n, F.col("trips"))).alias(n) for n in ["monthly", "vendor", "day_type"]],
        F.max("kpi").alias("kpi_trips"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("mart"),
                        F.coalesce(F.col(n), F.lit(0).cast("long")).alias("mart_trips"),
                        F.col("kpi_trips").alias("kpi_trips"),
                    )
                    for n in ["monthly", "vendor", "day_type"]
                ]
            )
        ).alias("r")
    ).select(
        "r.mart", "r.mart_trips", "r.kpi_trips",
        (F.col("r.mart_trips") == F.col("r.kpi_trips")).alias("matches"),
    )


# Reference SQL (DuckDB dialect) for the marts over a view named trip_records.

_STANDARD_SQL = """
       count(*) AS total_trips,
       CAST(round(CAST(avg(total_amount) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_total_amount,
       CAST(round(CAST(avg(passenger_count) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_passenger_count,
       CAST(round(CAST(avg(trip_duration_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_trip_duration_minutes,
       CAST(round(CAST(sum(total_amount) AS DECIMAL(38,8)), 2) AS DOUBLE) AS total_revenue"""

MONTHLY_MART_SQL = f"""
SELECT pickup_year, pickup_month, {_STANDARD_SQL},
       min(total_amount) AS min_total_amount, max(total_amount) AS max_total_amount,
       count(VendorID) AS total_vendors, count(DISTINCT VendorID) AS distinct_vendors
FROM ({ENRICHED_TRIPS_SQL}) t
GROUP BY pickup_year, pickup_month
ORDER BY pickup_year, pickup_month
"""

HOURLY_MART_SQL = f"""
SELECT pickup_hour, {_STANDARD_SQL}
FROM ({ENRICHED_TRIPS_SQL}) t
WHERE pickup_month = 5
GROUP BY pickup_hour
ORDER BY pickup_hour
"""

VENDOR_MART_SQL = f"""
SELECT *, total_revenue / total_trips AS revenue_per_trip FROM (
  SELECT VendorID, {_STANDARD_SQL}
  FROM ({ENRICHED_TRIPS_SQL}) t
  GROUP BY VendorID
) v
ORDER BY total_trips DESC, VendorID
"""

DAY_TYPE_MART_SQL = f"""
SELECT is_weekend, {_STANDARD_SQL},
       CASE WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM ({ENRICHED_TRIPS_SQL}) t
GROUP BY is_weekend
"""

DAY_PART_MART_SQL = f"""
SELECT CASE WHEN pickup_hour < 6 THEN 'Madrugada (00h-05h)' WHEN pickup_hour < 12 THEN 'Manha (06h-11h)'
            WHEN pickup_hour < 18 THEN 'Tarde (12h-17h)' ELSE 'Noite (18h-23h)' END AS day_part,
       {_STANDARD_SQL}
FROM ({ENRICHED_TRIPS_SQL}) t
GROUP BY 1
"""

ZONE_MONTHLY_MART_SQL = f"""
SELECT PULocationID, pickup_year, pickup_month, {_STANDARD_SQL}
FROM ({ENRICHED_TRIPS_SQL}) t
GROUP BY PULocationID, pickup_year, pickup_month
ORDER BY PULocationID, pickup_year, pickup_month
"""

# The KPI row without its run-time column.
KPI_MART_SQL = f"""
SELECT total_trips, overall_avg_fare, total_revenue, overall_avg_passengers, overall_avg_duration,
       data_start_date, data_end_date,
       CAST(round(CAST(overall_avg_fare / NULLIF(overall_avg_duration, 0) AS DECIMAL(38,8)), 2) AS DOUBLE)
         AS avg_revenue_per_minute,
       CAST(round(CAST(overall_avg_fare / NULLIF(overall_avg_passengers, 0) AS DECIMAL(38,8)), 2) AS DOUBLE)
         AS avg_revenue_per_passenger
FROM (
  SELECT count(*) AS total_trips,
         CAST(round(CAST(avg(total_amount) AS DECIMAL(38,8)), 2) AS DOUBLE) AS overall_avg_fare,
         CAST(round(CAST(sum(total_amount) AS DECIMAL(38,8)), 2) AS DOUBLE) AS total_revenue,
         CAST(round(CAST(avg(passenger_count) AS DECIMAL(38,8)), 2) AS DOUBLE) AS overall_avg_passengers,
         CAST(round(CAST(avg(trip_duration_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS overall_avg_duration,
         min(tpep_pickup_datetime) AS data_start_date, max(tpep_pickup_datetime) AS data_end_date
  FROM ({ENRICHED_TRIPS_SQL}) t
) k
"""

MART_RECONCILIATION_SQL = f"""
WITH e AS ({ENRICHED_TRIPS_SQL}), k AS (SELECT count(*) AS n FROM e)
SELECT mart, mart_trips, kpi_trips, mart_trips = kpi_trips AS matches FROM (
  SELECT 'monthly' AS mart, CAST(count(*) AS BIGINT) AS mart_trips, (SELECT n FROM k) AS kpi_trips FROM e
  UNION ALL SELECT 'vendor', CAST(count(*) AS BIGINT), (SELECT n FROM k) FROM e
  UNION ALL SELECT 'day_type', CAST(count(*) AS BIGINT), (SELECT n FROM k) FROM e
) r
"""
