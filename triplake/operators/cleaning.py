"""The trip contract, the cleaning rules and the enrichment of clean trips.

All functions are lazy ``DataFrame -> DataFrame`` transformations. The
cleaning rules are one ordered list of named boolean columns, so the same
list drives the clean row set, the quarantine of rejected rows and the
standalone single-rule filters. Catalyst merges the rules into one filter
and pushes the parts that touch uncast columns (amount, both times) into
the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions.expressions import trip_duration_minutes, weekend_flag

# The five columns every trip row must carry, with their contract types.
CONTRACT_TYPES: dict[str, T.DataType] = {
    "VendorID": T.IntegerType(),
    "passenger_count": T.IntegerType(),
    "total_amount": T.DoubleType(),
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
}

CONTRACT_COLUMNS = list(CONTRACT_TYPES)

# Names of the cleaning rules, in the order a row is checked against them.
RULE_NAMES = [
    "required_not_null",
    "passenger_range",
    "amount_range",
    "time_order",
    "duration_range",
]

DURATION_COLUMN = "trip_duration_minutes"
REJECTION_COLUMN = "rejection_rule"

# Columns that enrichment adds, in output order.
ENRICH_COLUMNS = [
    "pickup_year", "pickup_month", "pickup_day", "pickup_hour",
    "dropoff_hour", "is_weekend", "processing_timestamp",
]


class ContractError(ValueError):
    """Raised when trip rows lack contract columns."""


@dataclass(frozen=True)
class QualityRules:
    """Inclusive bounds of the value-range cleaning rules."""

    passenger_min: int = 0
    passenger_max: int = 8
    amount_min: float = 0.0
    amount_max: float = 1000.0
    duration_min: float = 0.0
    duration_max: float = 480.0


DEFAULT_RULES = QualityRules()


def enforce_schema(df: DataFrame) -> DataFrame:
    """Check the contract columns and convert them to the contract types.

    Names match exactly and case-sensitively; a missing column raises
    ``ContractError`` naming every missing one. Columns keep their place and
    every other column passes through. Conversions are ``try_cast``: a
    fraction truncates toward zero, while NaN, unparsable text or an
    out-of-range number becomes NULL instead of failing the job. Only columns
    whose type differs are cast, so filters on the others still reach the
    Parquet reader.
    """
    missing = [c for c in CONTRACT_COLUMNS if c not in df.columns]
    if missing:
        raise ContractError("trip rows lack contract columns: " + ", ".join(missing))
    current = dict(df.dtypes)
    casts = {}
    for name, dtype in CONTRACT_TYPES.items():
        if current[name] == dtype.simpleString():
            continue
        source = F.col(name)
        if current[name] == "string" and isinstance(dtype, T.IntegerType):
            # Text such as '2.0' reads as a number first, then truncates like a double.
            source = source.try_cast("double")
        casts[name] = source.try_cast(dtype)
    return df.withColumns(casts) if casts else df


def rule_predicates(rules: QualityRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """The cleaning rules in checking order, as (name, keep-predicate) pairs.

    The predicates expect converted rows that already carry
    ``trip_duration_minutes``. A NULL or NaN tested value never satisfies
    a range rule.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    not_null = F.lit(True)
    for name in CONTRACT_COLUMNS:
        not_null = not_null & F.col(name).isNotNull()
    return [
        ("required_not_null", not_null),
        ("passenger_range", F.col("passenger_count").between(rules.passenger_min, rules.passenger_max)),
        ("amount_range", F.col("total_amount").between(rules.amount_min, rules.amount_max)),
        ("time_order", pickup < dropoff),
        ("duration_range", F.col(DURATION_COLUMN).between(rules.duration_min, rules.duration_max)),
    ]


def with_duration(df: DataFrame) -> DataFrame:
    """Append ``trip_duration_minutes`` computed from the two meter times."""
    return df.withColumn(
        DURATION_COLUMN, trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )


def all_rules(rules: QualityRules = DEFAULT_RULES) -> Column:
    """One predicate that holds when a row passes every cleaning rule."""
    keep = F.lit(True)
    for _, predicate in rule_predicates(rules):
        keep = keep & predicate
    return keep


def first_failed_rule(rules: QualityRules = DEFAULT_RULES) -> Column:
    """Name of the first rule a row fails, NULL when it passes them all."""
    label = None
    for name, predicate in rule_predicates(rules):
        failed = ~F.coalesce(predicate, F.lit(False))
        label = F.when(failed, F.lit(name)) if label is None else label.when(failed, F.lit(name))
    return label


def clean_trips(df: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Converted rows that pass every cleaning rule, with ``trip_duration_minutes``.

    Repeated rows stay repeated and pickups outside the file's period are
    kept. Cleaning the output again returns it unchanged.
    """
    return with_duration(enforce_schema(df)).filter(all_rules(rules))


def rejected_trips(df: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Converted rows that cleaning drops, labelled ``rejection_rule``.

    Together with ``clean_trips`` of the same input this accounts for every
    input row exactly once.
    """
    converted = enforce_schema(df)
    return (
        with_duration(converted)
        .withColumn("rejection_rule", first_failed_rule(rules))
        .filter(F.col("rejection_rule").isNotNull())
        .select(*converted.columns, "rejection_rule")
    )


def split_by_rule(df: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Converted rows with duration and ``rejection_rule`` (NULL for kept rows).

    One pass that a writer can route to the clean table and to quarantine.
    """
    return with_duration(enforce_schema(df)).withColumn("rejection_rule", first_failed_rule(rules))


def filter_by_rule(df: DataFrame, rule: str, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Apply one named cleaning rule alone to converted rows.

    The duration rule keeps ``trip_duration_minutes`` in its output; the
    other rules return the converted columns only.
    """
    predicates = dict(rule_predicates(rules))
    if rule not in predicates:
        raise ValueError(f"unknown cleaning rule {rule!r}; expected one of {RULE_NAMES}")
    converted = enforce_schema(df)
    if rule == "duration_range":
        return with_duration(converted).filter(predicates[rule])
    return with_duration(converted).filter(predicates[rule]).select(*converted.columns)


def enrich_trips(df: DataFrame, run_time: _dt.datetime | None = None) -> DataFrame:
    """Add pickup calendar parts, the weekend flag and the processing time.

    ``pickup_day`` is the day of the week, Sunday 1 through Saturday 7, all
    taken from the wall-clock pickup. ``processing_timestamp`` keeps a value
    already present and otherwise is one run time for every row
    (``run_time``, default the query's current time). No row is added or
    dropped.
    """
    pickup = F.col("tpep_pickup_datetime")
    stamp = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    if "processing_timestamp" in df.columns:
        stamp = F.coalesce(F.col("processing_timestamp").cast("timestamp"), stamp)
    return df.withColumns(
        {
            "pickup_year": F.year(pickup),
            "pickup_month": F.month(pickup),
            "pickup_day": F.dayofweek(pickup),
            "pickup_hour": F.hour(pickup),
            "dropoff_hour": F.hour("tpep_dropoff_datetime"),
        }
    ).withColumns(
        {
            "is_weekend": weekend_flag("pickup_day"),
            "processing_timestamp": stamp,
        }
    )


def trips_in_month(enriched: DataFrame, month: int = 5, year: int | None = None) -> DataFrame:
    """Enriched trips whose pickup month number equals ``month``, in any year unless ``year`` is given."""
    in_month = F.col("pickup_month") == F.lit(month)
    if year is not None:
        in_month = in_month & (F.col("pickup_year") == F.lit(year))
    return enriched.filter(in_month)


def duration_of_timed_trips(df: DataFrame) -> DataFrame:
    """Pickup, dropoff, source file and minutes for every row with both times.

    Negative and zero durations are returned as they are.
    """
    return (
        df.filter(F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull())
        .select(
            F.col("tpep_pickup_datetime").try_cast("timestamp_ntz").alias("tpep_pickup_datetime"),
            F.col("tpep_dropoff_datetime").try_cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
            "source_file",
        )
        .withColumn(DURATION_COLUMN, trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    )


# Reference SQL (DuckDB dialect) stating the same results over a view named
# trip_records; the tests compare the Spark code with it.

# Every raw row with the contract conversion applied.
CONVERTED_TRIPS_SQL = """
SELECT TRY_CAST(VendorID AS INTEGER) AS VendorID,
       tpep_pickup_datetime, tpep_dropoff_datetime,
       TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file
FROM trip_records
"""

# Converted rows with the whole-second duration in minutes.
TIMED_TRIPS_SQL = f"""
SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0
          AS trip_duration_minutes
FROM ({CONVERTED_TRIPS_SQL}) converted
"""

# Clean rows: all five cleaning rules.
CLEAN_TRIPS_SQL = f"""
SELECT * FROM ({TIMED_TRIPS_SQL}) timed
WHERE VendorID IS NOT NULL AND passenger_count IS NOT NULL AND total_amount IS NOT NULL
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND passenger_count BETWEEN 0 AND 8
  AND total_amount BETWEEN 0 AND 1000 AND NOT isnan(total_amount)
  AND tpep_pickup_datetime < tpep_dropoff_datetime
  AND trip_duration_minutes BETWEEN 0 AND 480
"""

# Clean rows with calendar parts (Sunday = 1) and the weekend flag.
ENRICHED_TRIPS_SQL = f"""
SELECT *,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour,
       CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM ({CLEAN_TRIPS_SQL}) clean
"""

REJECTED_TRIPS_SQL = f"""
SELECT * EXCLUDE (trip_duration_minutes, rejection_rule), rejection_rule FROM (
  SELECT *, CASE
    WHEN VendorID IS NULL OR passenger_count IS NULL OR total_amount IS NULL
      OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'required_not_null'
    WHEN NOT (passenger_count BETWEEN 0 AND 8) THEN 'passenger_range'
    WHEN isnan(total_amount) OR NOT (total_amount BETWEEN 0 AND 1000) THEN 'amount_range'
    WHEN NOT (tpep_pickup_datetime < tpep_dropoff_datetime) THEN 'time_order'
    WHEN NOT (trip_duration_minutes BETWEEN 0 AND 480) THEN 'duration_range'
  END AS rejection_rule
  FROM ({TIMED_TRIPS_SQL}) timed
) labelled
WHERE rejection_rule IS NOT NULL
"""

FILTER_REQUIRED_NOT_NULL_SQL = f"""
SELECT * FROM ({CONVERTED_TRIPS_SQL}) converted
WHERE VendorID IS NOT NULL AND passenger_count IS NOT NULL AND total_amount IS NOT NULL
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
"""

FILTER_PASSENGER_RANGE_SQL = f"""
SELECT * FROM ({CONVERTED_TRIPS_SQL}) converted WHERE passenger_count BETWEEN 0 AND 8
"""

FILTER_AMOUNT_RANGE_SQL = f"""
SELECT * FROM ({CONVERTED_TRIPS_SQL}) converted
WHERE total_amount BETWEEN 0 AND 1000 AND NOT isnan(total_amount)
"""

FILTER_TIME_ORDER_SQL = f"""
SELECT * FROM ({CONVERTED_TRIPS_SQL}) converted WHERE tpep_pickup_datetime < tpep_dropoff_datetime
"""

FILTER_DURATION_RANGE_SQL = f"""
SELECT * FROM ({TIMED_TRIPS_SQL}) timed WHERE trip_duration_minutes BETWEEN 0 AND 480
"""

TRIP_DURATION_MINUTES_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, source_file,
       date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0 AS trip_duration_minutes
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
"""
