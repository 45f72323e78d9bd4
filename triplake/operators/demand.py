"""Demand over time and place: fleet staging per zone and day, shared rides per route, weekly patterns and daily trend per borough.

Trips are first reduced to small cells (zone and instant, zone and weekday hour,
zone and date), combined inside each task before they are shuffled, so a
busy zone loads no task more than others. Only cells meet the zone lookup.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.expressions import day_type_label, safe_ratio, weekend_flag, whole_epoch_microseconds
from triplake.operators.cleaning import CLEAN_TRIPS_SQL
from triplake.operators.marts import AMOUNT_UNITS, DURATION_UNITS, exact_revenue, whole_sum

PERIOD = (_dt.date(2023, 1, 1), _dt.date(2023, 6, 1))  # the second date is the first one after the period
UNKNOWN = "Unknown"
BLOCK_MINUTES = 10


def fleet_staging_plan(clean: DataFrame) -> DataFrame:
    """Free taxis that each zone needs at the start of each day to serve all its pickups, and how many it ends with.

    A trip takes a taxi from its pickup zone and frees one in its dropoff
    zone; a taxi freed at an instant can serve a pickup at that instant. One row
    per zone and date with a pickup or dropoff. The lowest balance of a day is
    found in blocks of ten minutes, then over the day's blocks, so a busy
    zone's day is never one sort.
    """
    def events(zone: str, time: str, leaves: int) -> Column:
        return F.struct(F.col(zone).alias("zone_id"), F.col(time).alias("at"), F.lit(leaves).alias("leaves"))

    moves = clean.select(F.explode(F.array(events("PULocationID", "tpep_pickup_datetime", 1), events("DOLocationID", "tpep_dropoff_datetime", 0))).alias("e")).select("e.*")
    instants = moves.groupBy("zone_id", "at").agg(F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals"))
    minute = F.hour("at") * 60 + F.minute("at")
    day = ["zone_id", "service_date"]
    instants = instants.withColumns({"service_date": F.to_date("at"), "block": F.floor(minute / BLOCK_MINUTES)})
    so_far = F.sum(F.col("arrivals") - F.col("departures")).over(Window.partitionBy(*day, "block").orderBy("at"))
    blocks = instants.withColumn("balance", so_far).groupBy(*day, "block").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.min("balance").alias("lowest"))
    before = F.sum(F.col("arrivals") - F.col("departures")).over(Window.partitionBy(*day).orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    days = blocks.withColumn("lowest", F.col("lowest") + F.coalesce(before, F.lit(0))).groupBy(*day).agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.greatest(-F.min("lowest"), F.lit(0)).alias("taxis_needed"))
    return days.withColumn("taxis_left", F.col("taxis_needed") + F.col("arrivals") - F.col("departures"))


def ride_sharing_potential(clean: DataFrame, limit: _dt.timedelta = _dt.timedelta(minutes=10)) -> DataFrame:
    """Taxis that each route could spare if two small parties leaving within ``limit`` of each other shared one.

    Rides have one or two passengers; a ride sent twice counts once. Pickups of a
    route that follow each other within the limit form a chain, and a chain of n
    rides gives n // 2 pairs, which is the most possible. Rides in one block
    as long as the limit always belong together, so only the blocks' counts and
    outer pickups are put in order, never a busy route's rides.
    """
    route, width = ["PULocationID", "DOLocationID"], limit // _dt.timedelta(microseconds=1)
    if width < 0:
        raise ValueError("the limit must not be negative")
    rides = clean.filter(F.col("passenger_count").isin(1, 2)).distinct().select(*route, whole_epoch_microseconds("tpep_pickup_datetime").alias("at"))
    blocks = rides.groupBy(*route, (F.col("at") - F.pmod("at", F.lit(max(width, 1)))).alias("block")).agg(
        F.count("*").alias("rides"), F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy(*route).orderBy("block")
    starts = F.coalesce((F.col("first") - F.lag("last").over(in_order) > width).cast("int"), F.lit(1))
    chains = blocks.withColumn("starts", starts).withColumn("chain", F.sum("starts").over(in_order)).groupBy(*route, "chain").agg(F.sum("rides").alias("rides"))
    return chains.groupBy(*route).agg(F.sum("rides").alias("rides"), F.sum(F.floor(F.col("rides") / 2)).alias("taxis_spared"))


def _in_period(clean: DataFrame, period: tuple[_dt.date, _dt.date]) -> DataFrame:
    start, end = (F.lit(_dt.datetime.combine(d, _dt.time())).cast("timestamp_ntz") for d in period)
    return clean.filter((F.col("tpep_pickup_datetime") >= start) & (F.col("tpep_pickup_datetime") < end))


def _with_borough(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Cells by ``PULocationID`` with the zone's borough, 'Unknown' if it is not listed or has none."""
    names = zones.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("borough"))
    return cells.join(names, "PULocationID", "left").withColumn("borough", F.coalesce("borough", F.lit(UNKNOWN)))


def borough_demand_patterns(clean: DataFrame, zones: DataFrame, period: tuple[_dt.date, _dt.date] = PERIOD) -> DataFrame:
    """Trips and revenue per minute for every weekday hour of each pickup borough, against the borough's average.

    All 168 hours of the week appear for every borough with a trip in the
    period. ``demand_index`` is trips per day over the borough's trips per hour,
    ``price_index`` revenue per minute over the borough's own; a ratio without
    trips is NULL.
    """
    pickup, (start, end) = F.col("tpep_pickup_datetime"), period
    dates = [start + _dt.timedelta(days=i) for i in range((end - start).days)]
    weekdays = [sum(d.isoweekday() % 7 == w for d in dates) for w in range(7)]  # Sunday first
    sums = {"trips": F.count("*"), "amount": whole_sum("total_amount", AMOUNT_UNITS), "seconds": whole_sum("trip_duration_minutes", DURATION_UNITS)}
    zone_hours = _in_period(clean, period).groupBy("PULocationID", F.dayofweek(pickup).alias("pickup_day"), F.hour(pickup).alias("pickup_hour")).agg(
        *(total.alias(name) for name, total in sums.items()))
    cells = _with_borough(zone_hours, zones).groupBy("borough", "pickup_day", "pickup_hour").agg(*(F.sum(c).alias(c) for c in sums))
    boroughs = cells.groupBy("borough").agg(*(F.sum(c).alias(f"all_{c}") for c in sums))
    grid = boroughs.withColumn("pickup_day", F.explode(F.sequence(F.lit(1), F.lit(7)))).withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    per_minute = lambda amount, seconds: safe_ratio(F.col(amount).cast("double") / AMOUNT_UNITS, F.col(seconds).cast("double") / DURATION_UNITS)
    days = F.element_at(F.array(*map(F.lit, weekdays)), F.col("pickup_day"))
    return grid.join(cells, ["borough", "pickup_day", "pickup_hour"], "left").withColumns({
        "total_trips": F.coalesce("trips", F.lit(0)), "revenue_per_minute": per_minute("amount", "seconds")}).withColumn(
        "trips_per_day", safe_ratio(F.col("total_trips").cast("double"), days)).select(
        "borough", "pickup_day", "pickup_hour", "total_trips", "trips_per_day",
        safe_ratio("trips_per_day", F.col("all_trips") / F.lit(24.0 * len(dates))).alias("demand_index"), "revenue_per_minute",
        safe_ratio("revenue_per_minute", per_minute("all_amount", "all_seconds")).alias("price_index"))


def daily_demand_trend(clean: DataFrame, zones: DataFrame, period: tuple[_dt.date, _dt.date] = PERIOD) -> DataFrame:
    """Trips per pickup borough and date with their weekly moving average and what each weekday adds or takes.

    ``trend`` is the mean of seven dates, NULL for the period's first and last
    three. ``weekday_factor`` is the mean share of the trend that the borough's
    dates of one weekday reach; ``expected_trips`` is their product. Windows run
    over one row per date of the period.
    """
    start, last = F.lit(period[0]), F.lit(period[1] - _dt.timedelta(days=1))
    zone_days = _in_period(clean, period).groupBy("PULocationID", F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(F.count("*").alias("trips"))
    found = _with_borough(zone_days, zones).groupBy("borough", "pickup_date").agg(F.sum("trips").alias("trips"))
    dates = found.select("borough").distinct().withColumn("pickup_date", F.explode(F.sequence(start, last)))
    days = dates.join(found, ["borough", "pickup_date"], "left").withColumn("total_trips", F.coalesce("trips", F.lit(0)))
    week = Window.partitionBy("borough").orderBy("pickup_date").rowsBetween(-3, 3)
    days = days.withColumn("trend", F.when(F.count("*").over(week) == 7, F.avg("total_trips").over(week)))
    factor = F.avg(safe_ratio("total_trips", "trend")).over(Window.partitionBy("borough", F.dayofweek("pickup_date")))
    return days.withColumn("weekday_factor", factor).select(
        "borough", "pickup_date", "total_trips", "trend", "weekday_factor", (F.col("trend") * F.col("weekday_factor")).alias("expected_trips"))


def dashboard_totals(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and active pickup zones for every choice of month, borough, day type and payment type.

    An open dimension is NULL, so the row with four NULLs covers all trips. The
    16 levels are built from one cell per zone and combination, not from trips.
    """
    pickup, dimensions = F.col("tpep_pickup_datetime"), ["pickup_period", "borough", "day_type", "payment_type"]
    cells = clean.groupBy(
        "PULocationID", F.date_format(pickup, "yyyy-MM").alias("pickup_period"), day_type_label(weekend_flag(F.dayofweek(pickup))).alias("day_type"),
        F.coalesce("payment_type", F.lit(0)).alias("payment_type")).agg(F.count("*").alias("trips"), whole_sum("total_amount", AMOUNT_UNITS).alias("amount"))
    totals = _with_borough(cells, zones).cube(*dimensions).agg(
        F.sum("trips").alias("total_trips"), F.sum("amount").alias("amount"), F.count_distinct("PULocationID").alias("active_zones"))
    return totals.select(*dimensions, "total_trips", exact_revenue("amount").alias("total_revenue"),
                         (F.col("amount").cast("double") / AMOUNT_UNITS / F.col("total_trips")).alias("avg_total_amount"), "active_zones")


# Reference SQL (DuckDB dialect) over views named trip_records and taxi_zones.

FLEET_STAGING_PLAN_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
events AS (
  SELECT PULocationID AS zone_id, tpep_pickup_datetime AS moment, -1 AS change FROM clean
  UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, 1 FROM clean
),
balances AS (
  SELECT *, sum(change) OVER (PARTITION BY zone_id, CAST(moment AS DATE) ORDER BY moment, change DESC ROWS UNBOUNDED PRECEDING) AS balance FROM events
),
days AS (
  SELECT zone_id, CAST(moment AS DATE) AS service_date, count(*) FILTER (WHERE change = -1) AS departures,
         count(*) FILTER (WHERE change = 1) AS arrivals, CAST(greatest(-min(balance), 0) AS BIGINT) AS taxis_needed
  FROM balances GROUP BY ALL
)
SELECT *, taxis_needed + arrivals - departures AS taxis_left FROM days
"""

RIDE_SHARING_POTENTIAL_SQL = f"""
WITH rides AS (SELECT DISTINCT * FROM ({CLEAN_TRIPS_SQL}) WHERE passenger_count IN (1, 2)),
instants AS (SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS moment, count(*) AS n FROM rides GROUP BY ALL),
gaps AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY moment) <= INTERVAL 10 MINUTE, false) AS follows FROM instants
),
chains AS (
  SELECT *, count(*) FILTER (WHERE NOT follows) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY moment) AS chain FROM gaps
),
sizes AS (SELECT PULocationID, DOLocationID, chain, sum(n) AS n FROM chains GROUP BY ALL)
SELECT PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS rides, CAST(sum(n // 2) AS BIGINT) AS taxis_spared FROM sizes GROUP BY ALL
"""

_BOROUGH_TRIPS_SQL = f"""
SELECT coalesce(z.Borough, 'Unknown') AS borough, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, total_amount, trip_duration_minutes
FROM ({CLEAN_TRIPS_SQL}) t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
WHERE tpep_pickup_datetime >= '2023-01-01' AND tpep_pickup_datetime < '2023-06-01'
"""

BOROUGH_DEMAND_PATTERNS_SQL = f"""
WITH trips AS ({_BOROUGH_TRIPS_SQL}),
boroughs AS (
  SELECT borough, count(*) AS all_trips, sum(total_amount) / sum(trip_duration_minutes) AS all_per_minute FROM trips GROUP BY borough
),
grid AS (
  SELECT borough, all_trips, all_per_minute, d.d AS pickup_day, h.h AS pickup_hour, CASE WHEN d.d <= 4 THEN 22 ELSE 21 END AS dates
  FROM boroughs, (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS d) d, (SELECT CAST(unnest(range(24)) AS INTEGER) AS h) h
),
cells AS (
  SELECT borough, dayofweek(pickup_date) + 1 AS pickup_day, pickup_hour, count(*) AS trips,
         sum(total_amount) / nullif(sum(trip_duration_minutes), 0) AS per_minute
  FROM trips GROUP BY ALL
)
SELECT borough, pickup_day, pickup_hour, coalesce(trips, 0) AS total_trips, coalesce(trips, 0) / dates AS trips_per_day,
       coalesce(trips, 0) / dates / (all_trips / 3624) AS demand_index, per_minute AS revenue_per_minute, per_minute / nullif(all_per_minute, 0) AS price_index
FROM grid LEFT JOIN cells USING (borough, pickup_day, pickup_hour)
"""

DAILY_DEMAND_TREND_SQL = f"""
WITH trips AS ({_BOROUGH_TRIPS_SQL}),
days AS (
  SELECT b.borough, d.pickup_date, count(t.borough) AS total_trips
  FROM (SELECT DISTINCT borough FROM trips) b
  CROSS JOIN (SELECT CAST(unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 DAY)) AS DATE) AS pickup_date) d
  LEFT JOIN trips t ON t.borough = b.borough AND t.pickup_date = d.pickup_date
  GROUP BY ALL
),
trends AS (
  SELECT *, CASE WHEN pickup_date BETWEEN '2023-01-04' AND '2023-05-28' THEN
    avg(total_trips) OVER (PARTITION BY borough ORDER BY pickup_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend
  FROM days
),
factors AS (
  SELECT *, avg(total_trips / nullif(trend, 0)) OVER (PARTITION BY borough, dayofweek(pickup_date)) AS weekday_factor FROM trends
)
SELECT *, trend * weekday_factor AS expected_trips FROM factors
"""

DASHBOARD_TOTALS_SQL = f"""
WITH trips AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_period, coalesce(z.Borough, 'Unknown') AS borough,
         CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
         coalesce(payment_type, 0) AS payment_type, total_amount, PULocationID
  FROM ({CLEAN_TRIPS_SQL}) t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
)
SELECT pickup_period, borough, day_type, payment_type, count(*) AS total_trips,
       CAST(round(CAST(sum(total_amount) AS DECIMAL(38,8)), 2) AS DOUBLE) AS total_revenue, avg(total_amount) AS avg_total_amount,
       count(DISTINCT PULocationID) AS active_zones
FROM trips GROUP BY CUBE (pickup_period, borough, day_type, payment_type)
HAVING count(*) > 0
"""
