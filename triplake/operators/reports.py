"""Reports over the marts: business answers, display tables and rankings.

The marts are small (one row per month, hour, vendor or day type), so the
windows and one-row aggregates here work on bounded inputs: at most one row
per calendar month present or per hour of the day, however large the trip
data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.expressions import (
    hour_label_12h,
    hour_label_24h,
    money_text,
    month_name,
    plain_decimal_text,
    r2,
    timestamp_text,
)
from triplake.operators.cleaning import CLEAN_TRIPS_SQL
from triplake.operators.marts import (
    DAY_TYPE_MART_SQL,
    HOURLY_MART_SQL,
    KPI_MART_SQL,
    MONTHLY_MART_SQL,
    VENDOR_MART_SQL,
)


def answer_monthly_fare(monthly: DataFrame) -> DataFrame:
    """First business question: average charged amount per pickup year and month."""
    return monthly.select(
        "pickup_year", F.col("pickup_month").alias("month"), "avg_total_amount"
    ).orderBy("pickup_year", "month")


def answer_hourly_passengers(hourly: DataFrame) -> DataFrame:
    """Second business question: average passengers per pickup hour of the target month."""
    return hourly.select(F.col("pickup_hour").alias("hour"), "avg_passenger_count").orderBy("hour")


def business_summary(kpis: DataFrame) -> DataFrame:
    """Trips, revenue, average fare and passengers, and the data period as text."""
    period = F.concat(
        timestamp_text("data_start_date"), F.lit(" to "), timestamp_text("data_end_date")
    )
    return kpis.select(
        "total_trips",
        "total_revenue",
        "overall_avg_fare",
        "overall_avg_passengers",
        F.when(F.col("total_trips") > 0, period).alias("data_period"),
    )


def report_monthly_fare(monthly: DataFrame) -> DataFrame:
    """Average fare and trips per pickup month, with the month's English name."""
    return monthly.select(
        "pickup_year",
        "pickup_month",
        month_name("pickup_month").alias("month_name"),
        "avg_total_amount",
        "total_trips",
    ).orderBy("pickup_year", "pickup_month")


def report_hourly_passengers(hourly: DataFrame) -> DataFrame:
    """Average passengers and trips per pickup hour, with a 12-hour clock label."""
    return hourly.select(
        "pickup_hour",
        hour_label_12h("pickup_hour").alias("hour_display"),
        "avg_passenger_count",
        "total_trips",
    ).orderBy("pickup_hour")


def hourly_passengers_24h(hourly: DataFrame) -> DataFrame:
    """Average passengers and trips per pickup hour, labelled '07:00'."""
    return hourly.select(
        "pickup_hour",
        hour_label_24h("pickup_hour").alias("hour_label"),
        "avg_passenger_count",
        "total_trips",
    ).orderBy("pickup_hour")


def report_overall_metrics(kpis: DataFrame) -> DataFrame:
    """The KPI row as display strings ('$1,234.50', '$18.45', '1.42', '16.3 minutes')."""
    duration = plain_decimal_text("overall_avg_duration", 1)
    return kpis.select(
        "total_trips",
        money_text("total_revenue", grouping=True).alias("total_revenue"),
        money_text("overall_avg_fare", grouping=False).alias("average_fare"),
        plain_decimal_text("overall_avg_passengers", 2).alias("average_passengers"),
        F.when(duration.isNotNull(), F.concat(duration, F.lit(" minutes"))).alias("average_duration"),
    )


def report_vendors(vendor: DataFrame) -> DataFrame:
    """Vendors by trips, busiest first, with rounded fare, revenue and revenue per trip."""
    return vendor.select(
        "VendorID",
        "total_trips",
        r2("avg_total_amount").alias("avg_fare"),
        r2("total_revenue").alias("total_revenue"),
        r2("revenue_per_trip").alias("revenue_per_trip"),
    ).orderBy(F.desc("total_trips"), F.asc("VendorID"))


def report_day_type(day_type: DataFrame) -> DataFrame:
    """Weekday and weekend rows, weekday first."""
    return day_type.orderBy("is_weekend").select(
        "day_type",
        "total_trips",
        r2("avg_total_amount").alias("avg_fare"),
        r2("total_revenue").alias("total_revenue"),
    )


def busiest_hours(hourly: DataFrame, k: int = 5) -> DataFrame:
    """The k hours with most trips; ties go to the earlier hour."""
    return (
        hourly.orderBy(F.desc("total_trips"), F.asc("pickup_hour"))
        .limit(k)
        .select(
            "pickup_hour",
            "total_trips",
            r2("avg_passenger_count").alias("avg_passengers"),
            r2("avg_total_amount").alias("avg_fare"),
        )
    )


def best_month_and_hour(monthly_report: DataFrame, hourly_report: DataFrame) -> DataFrame:
    """The month with the highest average fare and the hour with the most passengers.

    Both inputs are stacked into one small frame and reduced by a single
    global aggregate; ``max_by`` over (value, -key) makes the earliest month
    or hour win a tie. A side without rows gives NULLs.
    """
    months = monthly_report.select(
        F.lit("m").alias("side"),
        F.col("pickup_year").alias("year"),
        F.col("pickup_month").alias("key"),
        F.col("month_name").alias("label"),
        F.col("avg_total_amount").alias("value"),
    )
    hours = hourly_report.select(
        F.lit("h").alias("side"),
        F.lit(None).cast("int").alias("year"),
        F.col("pickup_hour").alias("key"),
        F.col("hour_display").alias("label"),
        F.col("avg_passenger_count").alias("value"),
    )
    both = months.unionByName(hours)
    is_m, is_h = F.col("side") == "m", F.col("side") == "h"
    m_order = F.when(is_m & F.col("value").isNotNull(), F.struct(F.col("value"), -F.col("year"), -F.col("key")))
    h_order = F.when(is_h & F.col("value").isNotNull(), F.struct(F.col("value"), -F.col("key")))
    return both.agg(
        F.max_by("year", m_order).alias("best_year"),
        F.max_by("key", m_order).alias("best_month"),
        F.max_by("label", m_order).alias("best_month_name"),
        F.max_by("value", m_order).alias("best_avg_total_amount"),
        F.max_by("key", h_order).alias("peak_hour"),
        F.max_by("label", h_order).alias("peak_hour_display"),
        F.max_by("value", h_order).alias("peak_avg_passenger_count"),
    )


def peak_hours_with_ties(hourly: DataFrame) -> DataFrame:
    """Every hour whose rounded average passengers equals the maximum.

    The window has no partition key, but it runs over the hourly mart,
    which has at most 24 rows.
    """
    top = F.max("avg_passenger_count").over(Window.partitionBy())
    return (
        hourly.withColumn("top", top)
        .filter(F.col("avg_passenger_count") == F.col("top"))
        .select(
            "pickup_hour",
            hour_label_12h("pickup_hour").alias("hour_display"),
            "avg_passenger_count",
            "total_trips",
        )
        .orderBy("pickup_hour")
    )


def monthly_fare_trend(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of the average fare and its direction.

    The previous row is the nearest earlier month present. The window runs
    over the monthly mart (one row per calendar month present), never over
    trips.
    """
    order = Window.orderBy("pickup_year", "pickup_month")
    previous = F.lag("avg_total_amount").over(order)
    change = r2(F.col("avg_total_amount") - F.col("previous_avg"))
    return (
        monthly.select("pickup_year", "pickup_month", "avg_total_amount")
        .withColumn("previous_avg", previous)
        .withColumn("change", change)
        .withColumn(
            "direction",
            F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").when(F.col("change") == 0, "flat"),
        )
        .orderBy("pickup_year", "pickup_month")
    )


# Reference SQL (DuckDB dialect) over a view named trip_records.

_R2 = "CAST(round(CAST({} AS DECIMAL(38,8)), 2) AS DOUBLE)"

_HOUR_12H_SQL = (
    "CAST(((pickup_hour + 11) % 12) + 1 AS VARCHAR) || ':00 ' || CASE WHEN pickup_hour < 12 THEN 'AM' ELSE 'PM' END"
)

_MONTH_NAME_SQL = (
    "['January','February','March','April','May','June','July','August','September','October',"
    "'November','December'][pickup_month]"
)

ANSWER_MONTHLY_FARE_SQL = f"""
SELECT pickup_year, pickup_month AS month, avg_total_amount FROM ({MONTHLY_MART_SQL}) m
ORDER BY pickup_year, month
"""

ANSWER_HOURLY_PASSENGERS_SQL = f"""
SELECT pickup_hour AS hour, avg_passenger_count FROM ({HOURLY_MART_SQL}) h ORDER BY hour
"""

_TS_TEXT_SQL = (
    "CASE WHEN microsecond({0}) % 1000000 = 0 THEN strftime({0}, '%Y-%m-%d %H:%M:%S') "
    "ELSE strftime({0}, '%Y-%m-%d %H:%M:%S.%f') END"
)

BUSINESS_SUMMARY_SQL = f"""
SELECT total_trips, total_revenue, overall_avg_fare, overall_avg_passengers,
       CASE WHEN total_trips > 0 THEN
         {_TS_TEXT_SQL.format('data_start_date')} || ' to ' || {_TS_TEXT_SQL.format('data_end_date')}
       END AS data_period
FROM ({KPI_MART_SQL}) k
"""

REPORT_MONTHLY_FARE_SQL = f"""
SELECT pickup_year, pickup_month, {_MONTH_NAME_SQL} AS month_name, avg_total_amount, total_trips
FROM ({MONTHLY_MART_SQL}) m
ORDER BY pickup_year, pickup_month
"""

REPORT_HOURLY_PASSENGERS_SQL = f"""
SELECT pickup_hour, {_HOUR_12H_SQL} AS hour_display, avg_passenger_count, total_trips
FROM ({HOURLY_MART_SQL}) h
ORDER BY pickup_hour
"""

HOURLY_PASSENGERS_24H_SQL = f"""
SELECT pickup_hour, lpad(CAST(pickup_hour AS VARCHAR), 2, '0') || ':00' AS hour_label,
       avg_passenger_count, total_trips
FROM ({HOURLY_MART_SQL}) h
ORDER BY pickup_hour
"""

REPORT_VENDORS_SQL = f"""
SELECT VendorID, total_trips, {_R2.format('avg_total_amount')} AS avg_fare,
       {_R2.format('total_revenue')} AS total_revenue, {_R2.format('revenue_per_trip')} AS revenue_per_trip
FROM ({VENDOR_MART_SQL}) v
ORDER BY total_trips DESC, VendorID
"""

REPORT_DAY_TYPE_SQL = f"""
SELECT day_type, total_trips, {_R2.format('avg_total_amount')} AS avg_fare,
       {_R2.format('total_revenue')} AS total_revenue
FROM ({DAY_TYPE_MART_SQL}) d
ORDER BY is_weekend
"""

BUSIEST_HOURS_SQL = f"""
SELECT pickup_hour, total_trips, {_R2.format('avg_passenger_count')} AS avg_passengers,
       {_R2.format('avg_total_amount')} AS avg_fare
FROM ({HOURLY_MART_SQL}) h
ORDER BY total_trips DESC, pickup_hour
LIMIT 5
"""

BEST_MONTH_AND_HOUR_SQL = f"""
WITH m AS ({REPORT_MONTHLY_FARE_SQL}), h AS ({REPORT_HOURLY_PASSENGERS_SQL}),
bm AS (SELECT * FROM m ORDER BY avg_total_amount DESC, pickup_year, pickup_month LIMIT 1),
bh AS (SELECT * FROM h ORDER BY avg_passenger_count DESC, pickup_hour LIMIT 1)
SELECT (SELECT pickup_year FROM bm) AS best_year, (SELECT pickup_month FROM bm) AS best_month,
       (SELECT month_name FROM bm) AS best_month_name, (SELECT avg_total_amount FROM bm) AS best_avg_total_amount,
       (SELECT pickup_hour FROM bh) AS peak_hour, (SELECT hour_display FROM bh) AS peak_hour_display,
       (SELECT avg_passenger_count FROM bh) AS peak_avg_passenger_count
"""

PEAK_HOURS_WITH_TIES_SQL = f"""
WITH h AS ({REPORT_HOURLY_PASSENGERS_SQL})
SELECT * FROM h WHERE avg_passenger_count = (SELECT max(avg_passenger_count) FROM h)
ORDER BY pickup_hour
"""

MONTHLY_FARE_TREND_SQL = f"""
SELECT pickup_year, pickup_month, avg_total_amount, previous_avg, change,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' WHEN change = 0 THEN 'flat' END AS direction
FROM (
  SELECT *, {_R2.format('avg_total_amount - previous_avg')} AS change FROM (
    SELECT pickup_year, pickup_month, avg_total_amount,
           lag(avg_total_amount) OVER (ORDER BY pickup_year, pickup_month) AS previous_avg
    FROM ({MONTHLY_MART_SQL}) m
  ) l
) c
ORDER BY pickup_year, pickup_month
"""


def popular_routes(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean charge and mean minutes per pickup and dropoff zone, ranked by trips.

    Zones that the lookup does not list keep their trips with NULL names. Equal
    routes share a rank. The ranking window runs over one row per pair of zones.
    """
    routes = clean.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("total_amount").alias("avg_total_amount"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"))
    routes = routes.withColumn("popularity_rank", F.rank().over(Window.orderBy(F.desc("total_trips"))).cast("long"))
    for end, key in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        names = zones.select(F.col("LocationID").alias(key), F.col("Zone").alias(f"{end}_zone"), F.col("Borough").alias(f"{end}_borough"))
        routes = routes.join(names, key, "left")
    return routes.select(
        "PULocationID", "DOLocationID", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough",
        "total_trips", "avg_total_amount", "avg_trip_duration_minutes", "popularity_rank")


POPULAR_ROUTES_SQL = f"""
SELECT r.PULocationID, r.DOLocationID, p.Zone AS pickup_zone, p.Borough AS pickup_borough, d.Zone AS dropoff_zone, d.Borough AS dropoff_borough,
       total_trips, avg_total_amount, avg_trip_duration_minutes, rank() OVER (ORDER BY total_trips DESC) AS popularity_rank
FROM (
  SELECT PULocationID, DOLocationID, count(*) AS total_trips, avg(total_amount) AS avg_total_amount,
         avg(trip_duration_minutes) AS avg_trip_duration_minutes
  FROM ({CLEAN_TRIPS_SQL}) t
  GROUP BY PULocationID, DOLocationID
) r
LEFT JOIN taxi_zones p ON p.LocationID = r.PULocationID
LEFT JOIN taxi_zones d ON d.LocationID = r.DOLocationID
"""
