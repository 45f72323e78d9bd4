"""Monthly fare and May occupancy statistics, their summaries and bands.

The statistics filter clean trips by a half-open pickup range and a value
range, then group by month or hour, so each is one pass with map-side
aggregation. The summaries, bands and completeness work on the statistics
(at most 12 or 24 rows) or on one global aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.expressions import hour_label_12h, month_name_pt, r2, round_half_up
from triplake.operators.cleaning import CLEAN_TRIPS_SQL

FARE_PERIOD = (_dt.datetime(2023, 1, 1), _dt.datetime(2023, 6, 1))
OCCUPANCY_PERIOD = (_dt.datetime(2023, 5, 1), _dt.datetime(2023, 6, 1))

# Named bands of the day with their hours, ends included; bands overlap.
TIME_BANDS = [
    ("morning_rush", [7, 8, 9]),
    ("lunch_time", [12, 13, 14]),
    ("evening_rush", [17, 18, 19]),
    ("late_night", [23, 0, 1, 2, 3, 4, 5]),
    ("business_hours", list(range(9, 19))),
    ("night_hours", [23, 0, 1, 2, 3, 4, 5]),
]


def _in_period(period: tuple[_dt.datetime, _dt.datetime]):
    start, end = period
    pickup = F.col("tpep_pickup_datetime")
    return (pickup >= F.lit(start).cast("timestamp_ntz")) & (pickup < F.lit(end).cast("timestamp_ntz"))


def within_period(df: DataFrame, period: tuple[_dt.datetime, _dt.datetime]) -> DataFrame:
    """Rows whose pickup lies in the half-open period.

    When the rows carry ``pickup_year`` and ``pickup_month`` (the clean
    table's partition columns) the same bounds are also stated on those
    columns, so a read of the partitioned table skips every partition
    outside the period instead of filtering its rows.
    """
    out = df.filter(_in_period(period))
    if {"pickup_year", "pickup_month"} <= set(df.columns):
        start, end = period
        last = end - _dt.timedelta(microseconds=1)
        month_index = F.col("pickup_year") * 12 + F.col("pickup_month")
        out = out.filter(month_index.between(start.year * 12 + start.month, last.year * 12 + last.month))
    return out


def _valid_fare():
    return F.col("VendorID").isNotNull() & (F.col("total_amount") > 0) & (F.col("total_amount") < 1000)


def _valid_occupancy():
    return F.col("VendorID").isNotNull() & (F.col("passenger_count") > 0) & (F.col("passenger_count") <= 6)


def monthly_fare_stats(clean: DataFrame, period: tuple[_dt.datetime, _dt.datetime] = FARE_PERIOD) -> DataFrame:
    """Per pickup month number: mean, count, range and sample deviation of valid fares.

    A valid fare has a vendor and 0 < amount < 1000 (both exclusive); the
    pickup must lie in the half-open ``period``.
    """
    return (
        within_period(clean, period).filter(_valid_fare())
        .groupBy(F.month("tpep_pickup_datetime").alias("pickup_month"))
        .agg(
            r2(F.avg("total_amount")).alias("avg_total_amount"),
            F.count(F.lit(1)).alias("total_trips"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
            r2(F.stddev_samp("total_amount")).alias("std_deviation"),
        )
        .select(
            "pickup_month",
            month_name_pt("pickup_month").alias("month_name"),
            "avg_total_amount", "total_trips", "min_amount", "max_amount", "std_deviation",
        )
        .orderBy("pickup_month")
    )


def hourly_occupancy_stats(clean: DataFrame, period: tuple[_dt.datetime, _dt.datetime] = OCCUPANCY_PERIOD) -> DataFrame:
    """Per pickup hour: mean passengers and trips, over trips with 1 to 6 passengers."""
    return (
        within_period(clean, period).filter(_valid_occupancy())
        .groupBy(F.hour("tpep_pickup_datetime").alias("pickup_hour"))
        .agg(
            r2(F.avg("passenger_count")).alias("avg_passenger_count"),
            F.count(F.lit(1)).alias("total_trips"),
        )
        .select(
            "pickup_hour",
            hour_label_12h("pickup_hour").alias("hour_display"),
            "avg_passenger_count",
            "total_trips",
        )
        .orderBy("pickup_hour")
    )


def monthly_fare_summary(stats: DataFrame) -> DataFrame:
    """Overall (unweighted) mean, total trips, highest and lowest month of the fare statistics."""
    value, key = F.col("avg_total_amount"), F.col("pickup_month")
    high = F.when(value.isNotNull(), F.struct(value, -key))
    low = F.when(value.isNotNull(), F.struct(value, key))
    return stats.agg(
        F.count(F.lit(1)).alias("months_analyzed"),
        r2(F.avg(value)).alias("overall_average"),
        F.sum("total_trips").alias("total_trips"),
        F.max_by("month_name", high).alias("highest_month"),
        F.max_by(value, high).alias("highest_avg"),
        F.min_by("month_name", low).alias("lowest_month"),
        F.min_by(value, low).alias("lowest_avg"),
    )


def hourly_occupancy_summary(stats: DataFrame) -> DataFrame:
    """Overall mean, total trips, and the peak and lowest hour with their trips."""
    value, key = F.col("avg_passenger_count"), F.col("pickup_hour")
    high = F.when(value.isNotNull(), F.struct(value, -key))
    low = F.when(value.isNotNull(), F.struct(value, key))
    return stats.agg(
        r2(F.avg(value)).alias("overall_average"),
        F.sum("total_trips").alias("total_trips"),
        F.max_by("hour_display", high).alias("peak_hour"),
        F.max_by(value, high).alias("peak_value"),
        F.max_by("total_trips", high).alias("peak_trips"),
        F.min_by("hour_display", low).alias("lowest_hour"),
        F.min_by(value, low).alias("lowest_value"),
        F.min_by("total_trips", low).alias("lowest_trips"),
    )


def time_band_occupancy(stats: DataFrame) -> DataFrame:
    """Unweighted mean passengers over the hours of each named band; all bands always listed."""
    hour, value = F.col("pickup_hour"), F.col("avg_passenger_count")
    aggs = []
    for name, hours in TIME_BANDS:
        inside = hour.isin(*hours)
        aggs += [
            F.count_if(inside).cast("int").alias(f"{name}_n"),
            r2(F.avg(F.when(inside, value))).alias(f"{name}_v"),
        ]
    one_row = stats.agg(*aggs)
    bands = F.array(
        *[
            F.struct(
                F.lit(name).alias("band"),
                F.col(f"{name}_n").alias("hours_present"),
                F.col(f"{name}_v").alias("avg_passengers"),
            )
            for name, _ in TIME_BANDS
        ]
    )
    return one_row.select(F.explode(bands).alias("b")).select("b.*")


def analysis_completeness(
    clean: DataFrame,
    fare_period: tuple[_dt.datetime, _dt.datetime] = FARE_PERIOD,
    occupancy_period: tuple[_dt.datetime, _dt.datetime] = OCCUPANCY_PERIOD,
) -> DataFrame:
    """Rows processed, filtered out and outliers per analysis, and the share kept.

    An outlier fails the analysis' value range; a filtered row is an outlier
    or lacks a vendor. Completeness is 100 * (1 - filtered / processed),
    rounded half-up to one decimal, NULL when nothing was processed.
    """
    amount, passengers = F.col("total_amount"), F.col("passenger_count")
    fare_out = ~((amount > 0) & (amount < 1000))
    occ_out = ~((passengers > 0) & (passengers <= 6))
    no_vendor = F.col("VendorID").isNull()
    in_fare, in_occ = _in_period(fare_period), _in_period(occupancy_period)
    # Rows outside both periods count nowhere; dropping them first lets a clean-table read prune.
    span = (min(fare_period[0], occupancy_period[0]), max(fare_period[1], occupancy_period[1]))
    counts = within_period(clean, span).agg(
        F.count_if(in_fare).alias("monthly_p"),
        F.count_if(in_fare & (fare_out | no_vendor)).alias("monthly_f"),
        F.count_if(in_fare & fare_out).alias("monthly_o"),
        F.count_if(in_occ).alias("hourly_p"),
        F.count_if(in_occ & (occ_out | no_vendor)).alias("hourly_f"),
        F.count_if(in_occ & occ_out).alias("hourly_o"),
    )
    return _completeness_rows(counts)


def _completeness_rows(counts: DataFrame) -> DataFrame:
    """Two rows (monthly, hourly) from one row of processed, filtered and outlier counts."""

    def entry(name: str):
        p, f = F.col(f"{name}_p"), F.col(f"{name}_f")
        share = F.when(p > 0, round_half_up(F.lit(100.0) * (F.lit(1.0) - f / p), 1))
        return F.struct(
            F.lit(name).alias("analysis"),
            p.alias("records_processed"),
            f.alias("records_filtered_out"),
            F.col(f"{name}_o").alias("outliers_removed"),
            share.alias("data_completeness"),
        )

    return counts.select(F.explode(F.array(entry("monthly"), entry("hourly"))).alias("a")).select("a.*")


def period_cube(
    clean: DataFrame,
    fare_period: tuple[_dt.datetime, _dt.datetime] = FARE_PERIOD,
    occupancy_period: tuple[_dt.datetime, _dt.datetime] = OCCUPANCY_PERIOD,
) -> DataFrame:
    """One pass over clean trips: per pickup month number and hour, what every period statistic needs.

    Valid fares of the fare period give count, sum, range and sample
    variance; valid occupancies of the occupancy period give count and
    passenger sum; both periods give the processed, filtered and outlier
    counts. At most 12 x 24 rows, from which ``*_from_cube`` rebuild the
    statistics without another scan.
    """
    span = (min(fare_period[0], occupancy_period[0]), max(fare_period[1], occupancy_period[1]))
    amount, passengers = F.col("total_amount"), F.col("passenger_count")
    no_vendor = F.col("VendorID").isNull()
    in_fare, in_occ = _in_period(fare_period), _in_period(occupancy_period)
    fare_out = ~((amount > 0) & (amount < 1000))
    occ_out = ~((passengers > 0) & (passengers <= 6))
    fare = F.when(in_fare & _valid_fare(), amount)
    pickup = F.col("tpep_pickup_datetime")
    return within_period(clean, span).groupBy(
        F.month(pickup).alias("pickup_month"), F.hour(pickup).alias("pickup_hour")
    ).agg(
        F.count(fare).alias("fare_n"),
        F.sum(fare).alias("fare_sum"),
        F.min(fare).alias("fare_min"),
        F.max(fare).alias("fare_max"),
        F.var_samp(fare).alias("fare_var"),
        F.count_if(in_occ & _valid_occupancy()).alias("occ_n"),
        F.sum(F.when(in_occ & _valid_occupancy(), passengers.cast("long"))).alias("occ_sum"),
        F.count_if(in_fare).alias("monthly_p"),
        F.count_if(in_fare & (fare_out | no_vendor)).alias("monthly_f"),
        F.count_if(in_fare & fare_out).alias("monthly_o"),
        F.count_if(in_occ).alias("hourly_p"),
        F.count_if(in_occ & (occ_out | no_vendor)).alias("hourly_f"),
        F.count_if(in_occ & occ_out).alias("hourly_o"),
    )


def monthly_fare_stats_from_cube(cube: DataFrame) -> DataFrame:
    """``monthly_fare_stats`` rebuilt from the period cube.

    The month's sample deviation merges the hours' variances exactly:
    M2 = sum of (n_h - 1) * var_h + sum of n_h * (mean_h - mean)^2. The
    window only spans one month's hour cells (at most 24 rows).
    """
    cells = cube.filter(F.col("fare_n") > 0)
    month = Window.partitionBy("pickup_month")
    mean = F.sum("fare_sum").over(month) / F.sum("fare_n").over(month)
    spread = F.coalesce(F.col("fare_var"), F.lit(0.0)) * (F.col("fare_n") - 1) + F.col("fare_n") * F.pow(
        F.col("fare_sum") / F.col("fare_n") - F.col("month_mean"), 2
    )
    n = F.sum("fare_n")
    return (
        cells.withColumn("month_mean", mean)
        .groupBy("pickup_month")
        .agg(
            r2(F.sum("fare_sum") / n).alias("avg_total_amount"),
            n.alias("total_trips"),
            F.min("fare_min").alias("min_amount"),
            F.max("fare_max").alias("max_amount"),
            r2(F.when(n > 1, F.sqrt(F.sum(spread) / (n - 1)))).alias("std_deviation"),
        )
        .select(
            "pickup_month",
            month_name_pt("pickup_month").alias("month_name"),
            "avg_total_amount", "total_trips", "min_amount", "max_amount", "std_deviation",
        )
        .orderBy("pickup_month")
    )


def hourly_occupancy_stats_from_cube(cube: DataFrame) -> DataFrame:
    """``hourly_occupancy_stats`` rebuilt from the period cube."""
    return (
        cube.filter(F.col("occ_n") > 0)
        .groupBy("pickup_hour")
        .agg(
            r2(F.sum("occ_sum") / F.sum("occ_n")).alias("avg_passenger_count"),
            F.sum("occ_n").alias("total_trips"),
        )
        .select(
            "pickup_hour",
            hour_label_12h("pickup_hour").alias("hour_display"),
            "avg_passenger_count",
            "total_trips",
        )
        .orderBy("pickup_hour")
    )


def analysis_completeness_from_cube(cube: DataFrame) -> DataFrame:
    """``analysis_completeness`` rebuilt from the period cube."""
    names = ["monthly_p", "monthly_f", "monthly_o", "hourly_p", "hourly_f", "hourly_o"]
    return _completeness_rows(cube.agg(*[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in names]))


# Reference SQL (DuckDB dialect) over a view named trip_records.

MONTHLY_FARE_STATS_SQL = f"""
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       ['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro',
        'Novembro','Dezembro'][month(tpep_pickup_datetime)] AS month_name,
       CAST(round(CAST(avg(total_amount) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_total_amount,
       count(*) AS total_trips, min(total_amount) AS min_amount, max(total_amount) AS max_amount,
       CAST(round(CAST(stddev_samp(total_amount) AS DECIMAL(38,8)), 2) AS DOUBLE) AS std_deviation
FROM ({CLEAN_TRIPS_SQL}) c
WHERE VendorID IS NOT NULL AND total_amount > 0 AND total_amount < 1000
  AND tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
GROUP BY 1, 2
ORDER BY 1
"""

HOURLY_OCCUPANCY_STATS_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(((hour(tpep_pickup_datetime) + 11) % 12) + 1 AS VARCHAR) || ':00 '
         || CASE WHEN hour(tpep_pickup_datetime) < 12 THEN 'AM' ELSE 'PM' END AS hour_display,
       CAST(round(CAST(avg(passenger_count) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_passenger_count,
       count(*) AS total_trips
FROM ({CLEAN_TRIPS_SQL}) c
WHERE VendorID IS NOT NULL AND passenger_count > 0 AND passenger_count <= 6
  AND tpep_pickup_datetime >= TIMESTAMP '2023-05-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
GROUP BY 1, 2
ORDER BY 1
"""

MONTHLY_FARE_SUMMARY_SQL = f"""
WITH s AS ({MONTHLY_FARE_STATS_SQL})
SELECT count(*) AS months_analyzed,
       CAST(round(CAST(avg(avg_total_amount) AS DECIMAL(38,8)), 2) AS DOUBLE) AS overall_average,
       CAST(sum(total_trips) AS BIGINT) AS total_trips,
       arg_max(month_name, (avg_total_amount, -pickup_month)) AS highest_month,
       max(avg_total_amount) AS highest_avg,
       arg_min(month_name, (avg_total_amount, pickup_month)) AS lowest_month,
       min(avg_total_amount) AS lowest_avg
FROM s
"""

HOURLY_OCCUPANCY_SUMMARY_SQL = f"""
WITH s AS ({HOURLY_OCCUPANCY_STATS_SQL})
SELECT CAST(round(CAST(avg(avg_passenger_count) AS DECIMAL(38,8)), 2) AS DOUBLE) AS overall_average,
       CAST(sum(total_trips) AS BIGINT) AS total_trips,
       arg_max(hour_display, (avg_passenger_count, -pickup_hour)) AS peak_hour,
       max(avg_passenger_count) AS peak_value,
       arg_max(total_trips, (avg_passenger_count, -pickup_hour)) AS peak_trips,
       arg_min(hour_display, (avg_passenger_count, pickup_hour)) AS lowest_hour,
       min(avg_passenger_count) AS lowest_value,
       arg_min(total_trips, (avg_passenger_count, pickup_hour)) AS lowest_trips
FROM s
"""

TIME_BAND_OCCUPANCY_SQL = f"""
WITH s AS ({HOURLY_OCCUPANCY_STATS_SQL}),
bands(band, hours) AS (VALUES
  ('morning_rush', [7, 8, 9]), ('lunch_time', [12, 13, 14]), ('evening_rush', [17, 18, 19]),
  ('late_night', [23, 0, 1, 2, 3, 4, 5]), ('business_hours', [9, 10, 11, 12, 13, 14, 15, 16, 17, 18]),
  ('night_hours', [23, 0, 1, 2, 3, 4, 5]))
SELECT band, CAST(count(s.pickup_hour) AS INTEGER) AS hours_present,
       CAST(round(CAST(avg(s.avg_passenger_count) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_passengers
FROM bands LEFT JOIN s ON list_contains(bands.hours, s.pickup_hour)
GROUP BY band
"""

ANALYSIS_COMPLETENESS_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
m AS (
  SELECT 'monthly' AS analysis, count(*) AS p,
         count(*) FILTER (WHERE NOT (total_amount > 0 AND total_amount < 1000) OR VendorID IS NULL) AS f,
         count(*) FILTER (WHERE NOT (total_amount > 0 AND total_amount < 1000)) AS o
  FROM c WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-06-01'
  UNION ALL
  SELECT 'hourly', count(*),
         count(*) FILTER (WHERE NOT (passenger_count > 0 AND passenger_count <= 6) OR VendorID IS NULL),
         count(*) FILTER (WHERE NOT (passenger_count > 0 AND passenger_count <= 6))
  FROM c WHERE tpep_pickup_datetime >= TIMESTAMP '2023-05-01' AND tpep_pickup_datetime < TIMESTAMP '2023-06-01')
SELECT analysis, p AS records_processed, f AS records_filtered_out, o AS outliers_removed,
       CASE WHEN p > 0 THEN CAST(round(CAST(100.0 * (1 - f / p) AS DECIMAL(38,8)), 1) AS DOUBLE) END
         AS data_completeness
FROM m
"""
