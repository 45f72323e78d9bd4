"""Cleaning rules on hand-built rows on both sides of every bound."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from triplake.operators import cleaning
from triplake.sources.trip_files import bronze_table_name, period_file_name

SCHEMA = "VendorID double, passenger_count double, total_amount double, tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_id int"
# Made-up trip rows for the test: one valid base row and one change per case.
BASE = dict(VendorID=1.0, passenger_count=1.0, total_amount=10.0,
            tpep_pickup_datetime="2023-05-01 10:00:00", tpep_dropoff_datetime="2023-05-01 10:10:00")

# (case, changes, first failed rule or None when kept, minutes when kept)
CASES = [
    ("base row", {}, None, 10.0),
    ("no vendor", {"VendorID": None}, "required_not_null", None),
    ("unparsable time", {"tpep_pickup_datetime": "soon"}, "required_not_null", None),
    ("NaN passengers", {"passenger_count": math.nan}, "required_not_null", None),
    ("fewest passengers", {"passenger_count": 0.0}, None, 10.0),
    ("fraction cut to 8", {"passenger_count": 8.9}, None, 10.0),
    ("too many passengers", {"passenger_count": 9.0}, "passenger_range", None),
    ("negative passengers", {"passenger_count": -1.0}, "passenger_range", None),
    ("free ride", {"total_amount": 0.0}, None, 10.0),
    ("highest fare", {"total_amount": 1000.0}, None, 10.0),
    ("refund", {"total_amount": -0.01}, "amount_range", None),
    ("fare too high", {"total_amount": 1000.01}, "amount_range", None),
    ("NaN fare", {"total_amount": math.nan}, "amount_range", None),
    ("zero length", {"tpep_dropoff_datetime": "2023-05-01 10:00:00"}, "time_order", None),
    ("reversed", {"tpep_dropoff_datetime": "2023-05-01 09:59:00"}, "time_order", None),
    ("inside one second", {"tpep_dropoff_datetime": "2023-05-01 10:00:00.5"}, None, 0.0),
    ("fraction cut before subtracting", {"tpep_pickup_datetime": "2023-05-01 10:00:00.9"}, None, 10.0),
    ("exactly eight hours", {"tpep_dropoff_datetime": "2023-05-01 18:00:00"}, None, 480.0),
    ("one second more", {"tpep_dropoff_datetime": "2023-05-01 18:00:01"}, "duration_range", None),
]


@pytest.fixture(scope="module")
def boundary(spark):
    rows = []
    for i, (_, change, _, _) in enumerate(CASES):
        row = dict(BASE, **change)
        rows.append((row["VendorID"], row["passenger_count"], row["total_amount"],
                     row["tpep_pickup_datetime"], row["tpep_dropoff_datetime"], i))
    return spark.createDataFrame(rows, SCHEMA)


def test_each_case_kept_or_rejected_by_its_rule(boundary):
    kept = {r.trip_id: r.trip_duration_minutes for r in cleaning.clean_trips(boundary).collect()}
    rejected = {r.trip_id: r.rejection_rule for r in cleaning.rejected_trips(boundary).collect()}
    for i, (case, _, rule, minutes) in enumerate(CASES):
        if rule is None:
            assert kept.get(i) == minutes, case
            assert i not in rejected, case
        else:
            assert rejected.get(i) == rule, case
            assert i not in kept, case


def test_contract_types_and_truncation(boundary):
    converted = cleaning.enforce_schema(boundary)
    types = dict(converted.dtypes)
    assert types["VendorID"] == "int" and types["passenger_count"] == "int"
    assert types["tpep_pickup_datetime"] == "timestamp_ntz"
    assert converted.columns == boundary.columns
    by_id = {r.trip_id: r for r in converted.collect()}
    assert by_id[5].passenger_count == 8
    assert by_id[3].passenger_count is None
    assert math.isnan(by_id[12].total_amount)


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([(1, 2.0)], "VendorID long, passenger_count double")
    with pytest.raises(cleaning.ContractError) as err:
        cleaning.enforce_schema(df)
    for name in ["total_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime"]:
        assert name in str(err.value)


def test_case_matters_for_contract_names(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0, None, None)],
                               "vendorid long, passenger_count double, total_amount double, "
                               "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    with pytest.raises(cleaning.ContractError, match="VendorID"):
        cleaning.enforce_schema(df)


def test_cleaning_is_idempotent_and_accounts_for_every_row(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/trip_records.parquet")
    clean = cleaning.clean_trips(raw)
    again = cleaning.clean_trips(clean)
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0
    assert clean.count() + cleaning.rejected_trips(raw).count() == raw.count()


def test_single_rule_filters_partition_the_input(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet")
    converted = cleaning.with_duration(cleaning.enforce_schema(raw))
    for rule, predicate in cleaning.rule_predicates():
        kept = cleaning.filter_by_rule(raw, rule).count()
        dropped = converted.filter(~F.coalesce(predicate, F.lit(False))).count()
        assert kept + dropped == raw.count(), rule


def test_week_edges(spark):
    rows = [(1, 1.0, 5.0, dt.datetime(2023, 5, d, 12), dt.datetime(2023, 5, d, 12, 5)) for d in (5, 6, 7, 8)]
    df = spark.createDataFrame(rows, "VendorID long, passenger_count double, total_amount double, "
                                     "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    out = cleaning.enrich_trips(cleaning.clean_trips(df)).orderBy("tpep_pickup_datetime").collect()
    assert [r.pickup_day for r in out] == [6, 7, 1, 2]
    assert [r.is_weekend for r in out] == [0, 1, 1, 0]


def test_enrich_keeps_every_row_and_one_run_time(spark, data_root):
    run = dt.datetime(2024, 2, 3, 4, 5, 6)
    clean = cleaning.clean_trips(spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet"))
    enriched = cleaning.enrich_trips(clean, run)
    assert enriched.count() == clean.count()
    stamps = enriched.select("processing_timestamp").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] == run


def test_minutes_are_wall_clock_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(1, 1.0, 5.0, dt.datetime(2023, 3, 12, 1, 50), dt.datetime(2023, 3, 12, 3, 10)),
             (1, 1.0, 5.0, dt.datetime(1999, 12, 31, 23, 59, 59, 900000), dt.datetime(2000, 1, 1, 0, 0, 1))],
            "VendorID long, passenger_count double, total_amount double, "
            "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
        minutes = [r.trip_duration_minutes for r in cleaning.clean_trips(df).orderBy("tpep_pickup_datetime").collect()]
        assert minutes == [2 / 60, 80.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_numbers_arriving_as_text(spark):
    df = spark.createDataFrame(
        [("2", "2.0", "12.5", "2023-05-01 10:00:00", "2023-05-01 10:06:00"),
         ("x", "8.9", "n/a", "2023-05-01 10:00:00", "2023-05-01 10:06:00")],
        "VendorID string, passenger_count string, total_amount string, "
        "tpep_pickup_datetime string, tpep_dropoff_datetime string")
    rows = cleaning.enforce_schema(df).collect()
    assert (rows[0].VendorID, rows[0].passenger_count, rows[0].total_amount) == (2, 2, 12.5)
    assert (rows[1].VendorID, rows[1].passenger_count, rows[1].total_amount) == (None, 8, None)
    assert rows[0].tpep_dropoff_datetime == dt.datetime(2023, 5, 1, 10, 6)


def test_two_plain_rows_survive_the_contract(spark):
    # made-up rows for the test: times arrive as text
    df = spark.createDataFrame(
        [(1, 3, 41.20, "2023-03-18 22:40:00", "2023-03-18 23:22:00"),
         (2, 0, 7.05, "2023-04-06 06:12:30", "2023-04-06 06:18:00")],
        "VendorID int, passenger_count int, total_amount double, tpep_pickup_datetime string, tpep_dropoff_datetime string")
    converted = cleaning.enforce_schema(df)
    assert converted.count() == 2
    assert dict(converted.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    assert [r.trip_duration_minutes for r in cleaning.clean_trips(df).orderBy("VendorID").collect()] == [42.0, 5.5]


def test_monthly_file_names():
    assert [period_file_name(2023, m) for m in (1, 2)] == ["yellow_tripdata_2023-01.parquet", "yellow_tripdata_2023-02.parquet"]
    assert bronze_table_name(2023, 5) == "bronze_taxi_data_2023_05"
