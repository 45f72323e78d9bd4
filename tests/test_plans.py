"""Physical plans: filters reach the Parquet scan, columns are pruned, partitions are pruned, no Python."""

import contextlib
import io
import os

from triplake.operators import cleaning, fare_stats, marts
from triplake.plans import layers, trip_plans


def _plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _scan_line(plan):
    return next(line for line in plan.splitlines() if "FileScan parquet" in line)


def test_cleaning_filters_reach_the_scan(spark, data_root):
    scan = _scan_line(_plan(trip_plans.clean_trips(spark, os.path.join(data_root, "sf0.001"))))
    assert "PushedFilters" in scan
    for fragment in ["IsNotNull(total_amount)", "GreaterThanOrEqual(total_amount,0.0)", "LessThanOrEqual(total_amount,1000.0)",
                     "IsNotNull(tpep_pickup_datetime)", "IsNotNull(tpep_dropoff_datetime)"]:
        assert fragment in scan, fragment


def test_marts_read_only_needed_columns_and_use_no_python(spark, data_root):
    plan = _plan(marts.monthly_mart(trip_plans.cube(spark, os.path.join(data_root, "sf0.001"))))
    scan = _scan_line(plan)
    read_schema = scan.split("ReadSchema:")[1]
    for unused in ["trip_distance", "fare_amount", "store_and_fwd_flag", "PULocationID", "source_file"]:
        assert unused not in read_schema, unused
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_month_filter_prunes_clean_table_partitions(spark, data_root, scratch):
    lake = layers.Lake(f"{scratch}/lake", database="plans_lake")
    rows = trip_plans.enriched(spark, os.path.join(data_root, "sf0.001"))
    layers.write_silver(rows.select(*layers.silver_column_order(rows.columns)), lake)
    hourly = marts.hourly_mart(marts.trip_cube(layers.read_silver(spark, lake)), 5)
    scan = _scan_line(_plan(hourly))
    assert "PartitionFilters" in scan and "pickup_month" in scan.split("PartitionFilters:")[1].split("]")[0]
    assert hourly.count() == rows.filter("pickup_month = 5").select("pickup_hour").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_records.parquet"))
    one = marts.monthly_mart(marts.trip_cube(cleaning.enrich_trips(cleaning.clean_trips(raw.repartition(1)))))
    many = marts.monthly_mart(marts.trip_cube(cleaning.enrich_trips(cleaning.clean_trips(raw.repartition(13)))))
    assert one.collect() == many.collect()


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")

    def snapshot():
        c = trip_plans.cube(spark, data_dir)
        return [marts.monthly_mart(c).collect(), marts.hourly_mart(c).collect(), marts.day_type_mart(c).collect(),
                trip_plans.business_summary(spark, data_dir).collect(), trip_plans.clean_trips(spark, data_dir).collect()]

    previous = spark.conf.get("spark.sql.session.timeZone")
    base = snapshot()
    try:
        for zone in ["America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert snapshot() == base, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_fare_statistics_prune_clean_table_partitions(spark, data_root, scratch):
    lake = layers.Lake(f"{scratch}/lake", database="plans_lake_stats")
    rows = trip_plans.enriched(spark, os.path.join(data_root, "sf0.001"))
    layers.write_silver(rows.select(*layers.silver_column_order(rows.columns)), lake)
    silver = layers.read_silver(spark, lake)
    stats = fare_stats.hourly_occupancy_stats(silver)
    scan = _scan_line(_plan(stats))
    assert "pickup_year" in scan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    direct = fare_stats.hourly_occupancy_stats(trip_plans.clean(spark, os.path.join(data_root, "sf0.001")))
    assert sorted(map(tuple, stats.collect())) == sorted(map(tuple, direct.collect()))
    monthly = fare_stats.monthly_fare_stats(silver).collect()
    assert [r.pickup_month for r in monthly] == [1, 2, 3, 4, 5]
