"""Data-quality profiles of trip rows.

Each profile is one global aggregate, so it costs one pass over its input
and ends in a single small row; Spark computes partial aggregates in every
task and merges a handful of values per task, never moving the rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions.expressions import period_from_file_name
from triplake.operators.cleaning import (
    CLEAN_TRIPS_SQL,
    ENRICHED_TRIPS_SQL,
    CONTRACT_COLUMNS,
    CONVERTED_TRIPS_SQL,
    DEFAULT_RULES,
    QualityRules,
    all_rules,
    enforce_schema,
    with_duration,
)

# The profiled numeric columns and the names their statistics carry.
NUMERIC_PROFILE_COLUMNS = [
    ("passenger_count", "passenger_count"),
    ("total_amount", "total_amount"),
    ("trip_duration_minutes", "trip_duration"),
]

NUMERIC_STATISTICS_TYPE = T.StructType(
    [
        T.StructField(f"{stat}_{label}", T.DoubleType())
        for _, label in NUMERIC_PROFILE_COLUMNS
        for stat in ("avg", "min", "max")
    ]
)

NULL_ENTRY_TYPE = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("null_percentage", T.DoubleType()),
    ]
)

# Layout of one appended row of the quality-report history.
QUALITY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("report_timestamp", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("null_analysis", T.ArrayType(NULL_ENTRY_TYPE)),
        T.StructField("numeric_statistics", NUMERIC_STATISTICS_TYPE),
        T.StructField(
            "date_range",
            T.StructType(
                [
                    T.StructField("earliest_pickup", T.TimestampNTZType()),
                    T.StructField("latest_pickup", T.TimestampNTZType()),
                ]
            ),
        ),
        T.StructField("error", T.StringType()),
    ]
)


def _percentage(part, whole):
    return F.when(whole > 0, F.lit(100.0) * part / whole).otherwise(F.lit(0.0))


def cleaning_stats(raw: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Rows before and after cleaning, rows removed and the percent removed.

    Both counts come from one pass over the raw rows; the percentage is 0 on
    empty input.
    """
    counted = with_duration(enforce_schema(raw)).agg(
        F.count(F.lit(1)).alias("records_before"),
        F.count_if(F.coalesce(all_rules(rules), F.lit(False))).alias("records_after"),
    )
    removed = F.col("records_before") - F.col("records_after")
    return counted.select(
        "records_before",
        "records_after",
        removed.alias("records_removed"),
        _percentage(removed, F.col("records_before")).alias("removal_percentage"),
    )


def _null_entries(total):
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"nulls_{name}").alias("null_count"),
                _percentage(F.col(f"nulls_{name}"), total).alias("null_percentage"),
            )
            for name in CONTRACT_COLUMNS
        ]
    )


def null_count_columns():
    return [F.count_if(F.col(name).isNull()).alias(f"nulls_{name}") for name in CONTRACT_COLUMNS]


def null_profile(raw: DataFrame) -> DataFrame:
    """NULL count and percent per contract column of converted, uncleaned rows.

    A NaN amount is not NULL. Percentages are 0 when there are no rows.
    """
    counts = enforce_schema(raw).agg(F.count(F.lit(1)).alias("total"), *null_count_columns())
    return counts.select(F.explode(_null_entries(F.col("total"))).alias("e")).select("e.*")


def numeric_stat_columns():
    out = []
    for column, label in NUMERIC_PROFILE_COLUMNS:
        value = F.col(column).cast("double")
        out += [
            F.avg(value).alias(f"avg_{label}"),
            F.min(value).alias(f"min_{label}"),
            F.max(value).alias(f"max_{label}"),
        ]
    return out


def numeric_profile(clean: DataFrame) -> DataFrame:
    """Unrounded average, minimum and maximum of passengers, amount and minutes."""
    return clean.agg(*numeric_stat_columns())


def pickup_range(clean: DataFrame) -> DataFrame:
    """Earliest and latest pickup among the given trips."""
    return clean.agg(
        F.min("tpep_pickup_datetime").alias("earliest_pickup"),
        F.max("tpep_pickup_datetime").alias("latest_pickup"),
    )


def quality_report(trips: DataFrame, run_id: int | None = None, report_time: _dt.datetime | None = None) -> DataFrame:
    """One quality-report row: row count, NULL profile, numeric profile and pickup range.

    Everything comes from a single aggregate over ``trips`` (which must carry
    ``trip_duration_minutes``). The row has the layout of the report history
    table, so a job can append it as it is.
    """
    when = report_time or _dt.datetime.now()
    agg = trips.agg(
        F.count(F.lit(1)).alias("total"),
        *null_count_columns(),
        *numeric_stat_columns(),
        F.min("tpep_pickup_datetime").alias("earliest_pickup"),
        F.max("tpep_pickup_datetime").alias("latest_pickup"),
    )
    stats = [f"{stat}_{label}" for _, label in NUMERIC_PROFILE_COLUMNS for stat in ("avg", "min", "max")]
    return agg.select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(when.isoformat()).alias("report_timestamp"),
        F.col("total").alias("total_records"),
        _null_entries(F.col("total")).alias("null_analysis"),
        F.struct(*[F.col(s) for s in stats]).alias("numeric_statistics"),
        F.struct("earliest_pickup", "latest_pickup").alias("date_range"),
        F.lit(None).cast("string").alias("error"),
    )


def file_period_mismatch(raw: DataFrame) -> DataFrame:
    """Per source file: raw rows whose pickup lies outside the file's own month.

    The file's year and month come from its name. Comparing year * 12 +
    month of the pickup with that of the file splits the strays into
    earlier and later rows without building any timestamp.
    """
    file_year, file_month = period_from_file_name("source_file")
    pickup = F.col("tpep_pickup_datetime").try_cast("timestamp_ntz")
    file_period = F.col("file_year") * 12 + F.col("file_month")
    return (
        raw.select("source_file", pickup.alias("pickup"), file_year.alias("file_year"), file_month.alias("file_month"))
        .withColumn("pickup_period", F.year("pickup") * 12 + F.month("pickup"))
        .groupBy("source_file", "file_year", "file_month")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("pickup").isNull()).alias("null_pickup_rows"),
            F.count_if(F.col("pickup_period") != file_period).alias("other_period_rows"),
            F.count_if(F.col("pickup_period") < file_period).alias("earlier_rows"),
            F.count_if(F.col("pickup_period") > file_period).alias("later_rows"),
        )
    )


def filled_by_file(trips: DataFrame, *columns: str) -> DataFrame:
    """Per source file: its rows (``kept_rows``) and, as ``<column>_rows``, those in which a column is not NULL."""
    return trips.groupBy("source_file").agg(F.count("*").alias("kept_rows"), *(F.count(c).alias(f"{c}_rows") for c in columns))


def repeated_rows_by_file(raw: DataFrame) -> DataFrame:
    """Per source file: raw rows, distinct rows and rows that exactly repeat another row.

    Few rows repeat, so counting before the shuffle would only hold nearly all
    rows of a file split in memory. Rows are first dealt out by a hash of all
    columns, and each task compares the whole rows of its small share.
    """
    dealt = raw.withColumn("row_hash", F.xxhash64(*raw.columns)).repartition("row_hash")
    copies = dealt.groupBy("row_hash", *raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("source_file").agg(
        F.sum("copies").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    )


def approx_distinct_vendors_monthly(enriched: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Trips and an approximate count of distinct vendors per pickup year and month.

    The HyperLogLog++ sketch merges map-side, so each task ships one small
    sketch per month instead of its vendor values; with few vendors the
    estimate is exact.
    """
    return enriched.groupBy("pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.approx_count_distinct("VendorID", relative_error).alias("approx_distinct_vendors"),
    )


# Reference SQL (DuckDB dialect) over a view named trip_records.

FILE_PERIOD_MISMATCH_SQL = """
WITH f AS (
  SELECT source_file, tpep_pickup_datetime AS p,
         TRY_CAST(regexp_extract(source_file, '^yellow_tripdata_(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER) AS file_year,
         TRY_CAST(regexp_extract(source_file, '^yellow_tripdata_(\\d{4})-(\\d{2})\\.parquet$', 2) AS INTEGER) AS file_month
  FROM trip_records)
SELECT source_file, file_year, file_month, count(*) AS total_rows,
       count(*) FILTER (WHERE p IS NULL) AS null_pickup_rows,
       count(*) FILTER (WHERE year(p) * 12 + month(p) <> file_year * 12 + file_month) AS other_period_rows,
       count(*) FILTER (WHERE year(p) * 12 + month(p) < file_year * 12 + file_month) AS earlier_rows,
       count(*) FILTER (WHERE year(p) * 12 + month(p) > file_year * 12 + file_month) AS later_rows
FROM f
GROUP BY source_file, file_year, file_month
"""

REPEATED_ROWS_BY_FILE_SQL = """
SELECT source_file, CAST(sum(copies) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows
FROM (SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL) c
GROUP BY source_file
"""

APPROX_DISTINCT_VENDORS_MONTHLY_SQL = f"""
SELECT pickup_year, pickup_month, count(*) AS total_trips, count(DISTINCT VendorID) AS approx_distinct_vendors
FROM ({ENRICHED_TRIPS_SQL}) e
GROUP BY pickup_year, pickup_month
"""

CLEANING_STATS_SQL = f"""
WITH b AS (SELECT count(*) AS n FROM trip_records), a AS (SELECT count(*) AS n FROM ({CLEAN_TRIPS_SQL}) c)
SELECT b.n AS records_before, a.n AS records_after, b.n - a.n AS records_removed,
       CASE WHEN b.n > 0 THEN 100.0 * (b.n - a.n) / b.n ELSE 0.0 END AS removal_percentage
FROM b, a
"""

NULL_PROFILE_SQL = f"""
WITH c AS ({CONVERTED_TRIPS_SQL}), n AS (SELECT count(*) AS total FROM c)
SELECT column_name, null_count,
       CASE WHEN total > 0 THEN 100.0 * null_count / total ELSE 0.0 END AS null_percentage
FROM (
  SELECT 'VendorID' AS column_name, count(*) FILTER (WHERE VendorID IS NULL) AS null_count FROM c
  UNION ALL SELECT 'passenger_count', count(*) FILTER (WHERE passenger_count IS NULL) FROM c
  UNION ALL SELECT 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM c
  UNION ALL SELECT 'tpep_pickup_datetime', count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) FROM c
  UNION ALL SELECT 'tpep_dropoff_datetime', count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) FROM c
) p, n
"""

NUMERIC_PROFILE_SQL = f"""
SELECT avg(passenger_count) AS avg_passenger_count,
       CAST(min(passenger_count) AS DOUBLE) AS min_passenger_count,
       CAST(max(passenger_count) AS DOUBLE) AS max_passenger_count,
       avg(total_amount) AS avg_total_amount, min(total_amount) AS min_total_amount,
       max(total_amount) AS max_total_amount,
       avg(trip_duration_minutes) AS avg_trip_duration, min(trip_duration_minutes) AS min_trip_duration,
       max(trip_duration_minutes) AS max_trip_duration
FROM ({CLEAN_TRIPS_SQL}) c
"""

PICKUP_RANGE_SQL = f"""
SELECT min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM ({CLEAN_TRIPS_SQL}) c
"""


def quality_report_trend(reports: DataFrame) -> DataFrame:
    """Per calendar month of the report time: reports, failures and profiled volumes.

    Exact repeats of a report row (a report appended twice) count once. A
    report failed when it carries an error or no row count. Reports with
    non-zero NULL counts come from the layout that profiled rows before
    cleaning. Grouping by month is a partial aggregate, so a month with
    most of the reports is combined inside each task first.
    """
    distinct = reports.dropDuplicates()
    report_time = F.col("report_timestamp").try_cast("timestamp_ntz")
    failed = F.col("error").isNotNull() | F.col("total_records").isNull()
    nulls = F.aggregate(
        F.coalesce(F.col("null_analysis"), F.array().cast(T.ArrayType(NULL_ENTRY_TYPE))),
        F.lit(0).cast("long"),
        lambda acc, e: acc + F.coalesce(e["null_count"], F.lit(0).cast("long")),
    )
    return (
        distinct.withColumn("report_month", F.format_string("%04d-%02d", F.year(report_time), F.month(report_time)))
        .groupBy("report_month")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(failed).alias("failed_reports"),
            F.count_if(~failed & (nulls > 0)).alias("reports_with_null_counts"),
            F.avg("total_records").alias("avg_total_records"),
            F.min("total_records").alias("min_total_records"),
            F.max("total_records").alias("max_total_records"),
            F.avg(F.col("numeric_statistics.avg_trip_duration")).alias("avg_trip_duration"),
        )
        .orderBy("report_month")
    )


# Reference SQL (DuckDB dialect) over a view named quality_reports.
QUALITY_REPORT_TREND_SQL = """
SELECT strftime(TRY_CAST(report_timestamp AS TIMESTAMP), '%Y-%m') AS report_month,
       count(*) AS reports,
       count(*) FILTER (WHERE error IS NOT NULL OR total_records IS NULL) AS failed_reports,
       count(*) FILTER (WHERE NOT (error IS NOT NULL OR total_records IS NULL)
                        AND coalesce(list_sum([coalesce(e.null_count, 0) FOR e IN null_analysis]), 0) > 0)
         AS reports_with_null_counts,
       avg(total_records) AS avg_total_records, min(total_records) AS min_total_records,
       max(total_records) AS max_total_records,
       avg(numeric_statistics.avg_trip_duration) AS avg_trip_duration
FROM (SELECT DISTINCT * FROM quality_reports) d
GROUP BY 1
ORDER BY 1
"""
