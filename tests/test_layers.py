"""Layer jobs on small monthly files built by the tests: reloads, missing months, drift, resume."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from triplake import cli
from triplake.operators import cleaning, marts
from triplake.plans import layers
from triplake.sources import tables, trip_files

DDL = ("VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
       "passenger_count double, total_amount double, trip_distance double")


def _rows(month, n, spill=0):
    """Made-up valid trips of one month for the test, plus late rows of the next month."""
    out = []
    for i in range(n):
        t = dt.datetime(2023, month, 1 + i % 27, 6 + i % 12)
        out.append((1 + i % 2, t, t + dt.timedelta(minutes=5 + i), float(i % 4), 10.0 + i, 1.5))
    for i in range(spill):  # pickups in the next month, as late rows of this file
        t = dt.datetime(2023, month + 1, 1, 0, 30)
        out.append((2, t, t + dt.timedelta(minutes=9), 1.0, 7.0, 0.5))
    return out


@pytest.fixture()
def source(spark, scratch):
    root = f"{scratch}/source"
    for month in (1, 2, 3):
        spark.createDataFrame(_rows(month, 20 + month, spill=2), DDL).write.parquet(
            f"{root}/{trip_files.period_file_name(2023, month)}")
    return root


@pytest.fixture()
def lake(scratch):
    return layers.Lake(f"{scratch}/lake", database=f"lake_{os.path.basename(scratch).replace('-', '_')}")


def _counts(inventory):
    return {r.table_name: r.record_count for r in inventory.collect()}


def test_bronze_reload_replaces_only_its_month(spark, source, lake):
    first = _counts(layers.bronze_job(spark, lake, source, months=[1, 2, 3]).inventory)
    assert first == {"bronze_taxi_data_2023_01": 23, "bronze_taxi_data_2023_02": 24, "bronze_taxi_data_2023_03": 25}
    again = layers.bronze_job(spark, lake, source, months=[2])
    assert _counts(again.inventory) == first
    inventory = again.inventory.collect()
    assert {r.column_count for r in inventory} == {10}


def test_missing_month_is_reported_and_none_fails(spark, source, lake):
    result = layers.bronze_job(spark, lake, source, months=[1, 4, 2])
    assert result.skipped == [(2023, 4)] and sorted(result.loaded) == [(2023, 1), (2023, 2)]
    with pytest.raises(trip_files.NoSourceFilesError):
        layers.bronze_job(spark, lake, source, months=[7, 8])


def test_lineage_comes_from_the_file_name(spark, source):
    stamped = trip_files.stamped_periods(spark, source, months=[2], run_time=dt.datetime(2024, 1, 1))
    rows = stamped.filter(F.month("tpep_pickup_datetime") == 3).collect()
    assert rows and all(r.ingestion_month == 2 and r.source_file == "yellow_tripdata_2023-02.parquet" for r in rows)
    assert stamped.columns[-4:] == trip_files.LINEAGE_COLUMNS


def test_schema_drift_is_united_by_name(spark, scratch):
    root = f"{scratch}/drift"
    spark.createDataFrame(_rows(1, 3), DDL).write.parquet(f"{root}/{trip_files.period_file_name(2023, 1)}")
    drifted = spark.createDataFrame(
        [(5.5, "x", 2, dt.datetime(2023, 2, 2, 1), dt.datetime(2023, 2, 2, 1, 9), 1)],
        "Total_Amount double, extra_note string, passenger_count long, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, vendorid int")
    drifted.write.parquet(f"{root}/{trip_files.period_file_name(2023, 2)}")
    united, skipped = trip_files.scan_period_files(spark, root, months=[1, 2])
    assert skipped == []
    types = dict(united.dtypes)
    assert types["passenger_count"] == "double" and types["VendorID"] == "bigint"
    feb = united.filter(F.col("source_file").contains("2023-02")).collect()[0]
    assert feb.total_amount == 5.5 and feb.VendorID == 1 and feb.trip_distance is None and feb.extra_note == "x"


def test_silver_gold_and_quality_history(spark, source, lake):
    layers.bronze_job(spark, lake, source)
    silver = layers.silver_job(spark, lake, run_id=7)
    assert silver.records_before == 72
    expected = cleaning.clean_trips(tables.union_tables(spark, lake.database)).count()
    assert silver.records_after == expected == silver.table.count()
    assert sorted({(r.pickup_year, r.pickup_month) for r in silver.table.select(*layers.PARTITION_COLUMNS).collect()}) == [
        (2023, 1), (2023, 2), (2023, 3), (2023, 4)]
    layers.silver_job(spark, lake, run_id=8)
    history = spark.table(tables.qualified(lake.database, tables.QUALITY_TABLE)).orderBy("run_id").collect()
    assert [h.run_id for h in history] == [7, 8] and history[0].total_records == expected
    stats = spark.table(tables.qualified(lake.database, tables.CLEANING_STATS_TABLE)).orderBy("run_id").collect()
    assert [(s.run_id, s.records_before, s.records_after) for s in stats] == [(7, 72, expected), (8, 72, expected)]
    gold = layers.gold_job(spark, lake)
    monthly = gold.marts["monthly"].collect()
    direct = marts.monthly_mart(marts.trip_cube(layers.read_silver(spark, lake))).collect()
    assert sorted(map(tuple, monthly)) == sorted(map(tuple, direct))
    status = {r.layer: (r.status, r.table_count) for r in tables.layer_status(spark, lake.database).collect()}
    # no May pickups in these files, so the May hourly mart is empty and gold is incomplete
    assert status == {"bronze": ("valid", 3), "silver": ("valid", 1), "gold": ("incomplete", 5)}
    layers.gold_job(spark, lake, target_month=2)
    status = {r.layer: r.status for r in tables.layer_status(spark, lake.database).collect()}
    assert status == {"bronze": "valid", "silver": "valid", "gold": "valid"}


def test_reload_month_keeps_other_files_rows(spark, source, lake):
    layers.bronze_job(spark, lake, source)
    layers.silver_job(spark, lake)
    stamps = ["processing_timestamp", "ingestion_timestamp"]
    before = Counter(map(tuple, layers.read_silver(spark, lake).drop(*stamps).collect()))
    after = Counter(map(tuple, layers.reload_silver_month(spark, lake, source, month=2).drop(*stamps).collect()))
    assert after == before
    twice = Counter(map(tuple, layers.reload_silver_month(spark, lake, source, month=2).drop(*stamps).collect()))
    assert twice == before


def test_layer_status_before_and_after(spark, lake):
    tables.ensure_database(spark, lake.database)
    status = {r.layer: (r.status, r.table_count) for r in tables.layer_status(spark, lake.database).collect()}
    assert status == {"bronze": ("empty", 0), "silver": ("not_found", 0), "gold": ("incomplete", 0)}


def test_unreadable_layer_is_an_error_and_hides_no_other(spark, source, lake):
    layers.run_layers(spark, lake, source, months=[1], target_month=1)
    for folder, _, names in os.walk(lake.silver_path):
        for name in names:
            if name.endswith(".parquet"):
                with open(f"{folder}/{name}", "w") as fh:  # deliberately corrupted for the test
                    fh.write("no parquet\n")
    spark.catalog.refreshByPath(lake.silver_path)
    status = {r.layer: r.status for r in tables.layer_status(spark, lake.database).collect()}
    assert status == {"bronze": "valid", "silver": "error", "gold": "valid"}


def test_resume_loads_a_month_that_was_not_requested_before(spark, source, lake):
    os.makedirs(lake.root, exist_ok=True)
    with open(f"{lake.root}/gold", "w") as fh:  # a file where the gold folder should go makes gold fail
        fh.write("blocked\n")
    assert layers.run_layers(spark, lake, source, months=[1]).failed_layer == "gold"
    os.remove(f"{lake.root}/gold")
    assert layers.run_layers(spark, lake, source, months=[2], resume=True).completed == ["bronze", "silver", "gold"]
    files = {r.source_file for r in layers.read_silver(spark, lake).select("source_file").distinct().collect()}
    assert files == {trip_files.period_file_name(2023, m) for m in (1, 2)}


def test_another_lakes_tables_are_not_attached(spark, source, lake, scratch):
    layers.run_layers(spark, lake, source, months=[1])
    other = layers.Lake(f"{scratch}/other", database=lake.database)
    with pytest.raises(ValueError, match="database of its own"):
        layers.attach_lake(spark, other)


def test_failed_run_is_logged_and_resumed(spark, source, lake):
    os.makedirs(lake.root, exist_ok=True)
    with open(f"{lake.root}/gold", "w") as fh:  # a file where the gold folder should go makes gold fail
        fh.write("blocked\n")
    first = layers.run_layers(spark, lake, source)
    assert first.failed_layer == "gold" and first.completed == ["bronze", "silver"]
    again = layers.run_layers(spark, lake, source, resume=True)
    assert again.failed_layer == "gold" and again.skipped == ["bronze", "silver"]
    os.remove(f"{lake.root}/gold")
    second = layers.run_layers(spark, lake, source, resume=True)
    assert second.succeeded and second.skipped == ["bronze", "silver"] and second.completed == ["gold"]
    assert layers.layers_done_by_last_run(spark, lake) == []
    log = spark.read.parquet(lake.run_log_path)
    events = sorted((r.run_id == first.run_id, r.layer, r.status) for r in log.filter(F.col("run_id") != again.run_id).collect())
    assert (True, "gold", "failed") in events and (False, "gold", "completed") in events
    assert (False, "bronze", "started") not in events
    trips = layers.read_mart(spark, lake, "monthly").agg(F.sum("total_trips")).collect()[0][0]
    assert trips == layers.read_silver(spark, lake).count()


def test_reload_of_a_smaller_file_empties_its_partitions(spark, source, lake, scratch):
    layers.bronze_job(spark, lake, source)
    layers.silver_job(spark, lake)
    other_files = layers.read_silver(spark, lake).filter(~F.col("source_file").contains("2023-03")).count()
    smaller = f"{scratch}/smaller"
    t = dt.datetime(2023, 3, 9, 9)
    spark.createDataFrame([(1, t, t + dt.timedelta(minutes=7), 1.0, 12.0, 2.0)], DDL).write.parquet(
        f"{smaller}/{trip_files.period_file_name(2023, 3)}")
    after = layers.reload_silver_month(spark, lake, smaller, month=3)
    assert after.filter(F.col("source_file").contains("2023-03")).count() == 1
    assert after.count() == other_files + 1
    assert after.filter((F.col("pickup_month") == 4) & F.col("source_file").contains("2023-03")).count() == 0


def test_attach_lake_in_a_new_catalog_database(spark, source, lake):
    layers.run_layers(spark, lake, source)
    again = layers.Lake(lake.root, database=lake.database + "_again")
    attached = layers.attach_lake(spark, again)
    assert "silver_taxi_trips_clean" in attached and "bronze_taxi_data_2023_02" in attached
    assert layers.read_silver(spark, again).count() == layers.read_silver(spark, lake).count()
    assert sorted(map(tuple, layers.read_mart(spark, again, "monthly").collect())) == sorted(
        map(tuple, layers.read_mart(spark, lake, "monthly").collect()))
    status = {r.layer: r.table_count for r in tables.layer_status(spark, again.database).collect()}
    assert status == {"bronze": 3, "silver": 1, "gold": 5}


def test_command_line_runs_the_layers(spark, source, lake):
    assert cli.main(["run", "--source", source, "--lake", lake.root, "--database", lake.database, "--months", "1-3"]) == 0
    assert layers.read_mart(spark, lake, "monthly").count() > 0
    assert cli.parse_args(["run", "--source", "a", "--lake", "b", "--months", "1,3-4"]).months == [1, 3, 4]
    before = layers.read_silver(spark, lake).count()
    assert cli.main(["load", "--source", source, "--lake", lake.root, "--database", lake.database, "--month", "2"]) == 0
    assert layers.read_silver(spark, lake).count() == before
    assert cli.main(["run", "--source", f"{source}-missing", "--lake", lake.root, "--database", lake.database]) == 1


def test_silver_without_rebalance_stores_the_same_rows(spark, source, lake):
    layers.bronze_job(spark, lake, source)
    shuffled = Counter(map(tuple, layers.silver_job(spark, lake, run_time=dt.datetime(2024, 1, 1)).table.collect()))
    local = layers.silver_job(spark, lake, run_time=dt.datetime(2024, 1, 1), rebalance=False).table
    assert Counter(map(tuple, local.collect())) == shuffled


def test_silver_job_on_an_empty_month(spark, scratch):
    root = f"{scratch}/empty_source"
    spark.createDataFrame([], DDL).write.parquet(f"{root}/{trip_files.period_file_name(2023, 1)}")
    lake = layers.Lake(f"{scratch}/empty_lake", database="empty_lake")
    layers.bronze_job(spark, lake, root, months=[1])
    result = layers.silver_job(spark, lake, run_id=1)
    assert (result.records_before, result.records_after, result.table.count()) == (0, 0, 0)
    report = result.report.collect()[0]
    assert report.total_records == 0 and report.null_analysis[0].null_percentage == 0.0
    assert report.numeric_statistics.avg_total_amount is None
    status = {r.layer: r.status for r in tables.layer_status(spark, lake.database).collect()}
    assert status["bronze"] == "empty" and status["silver"] == "empty"


def test_run_without_any_source_file_fails_in_bronze_and_keeps_its_log(spark, scratch, lake):
    result = layers.run_layers(spark, lake, f"{scratch}/nowhere")
    assert result.failed_layer == "bronze" and "NoSourceFilesError" in result.error
    assert result.completed == [] and result.skipped == []
    events = [(r.layer, r.status) for r in spark.read.parquet(lake.run_log_path).collect()]
    assert sorted(events) == [("bronze", "failed"), ("bronze", "started")]
    failed = spark.read.parquet(lake.run_log_path).filter("status = 'failed'").collect()[0]
    assert failed.duration_seconds is not None and "no source file" in failed.error


def test_silver_quarantine_holds_every_dropped_row(spark, scratch, lake):
    root = f"{scratch}/dirty"
    t = dt.datetime(2023, 1, 5, 9)
    bad = [(1, t, t + dt.timedelta(minutes=5), 9.0, 10.0, 1.0),   # too many passengers
           (1, t, t + dt.timedelta(minutes=5), 1.0, -3.0, 1.0),   # refund
           (None, t, t + dt.timedelta(minutes=5), 1.0, 3.0, 1.0)]  # no vendor
    spark.createDataFrame(_rows(1, 10) + bad, DDL).write.parquet(f"{root}/{trip_files.period_file_name(2023, 1)}")
    layers.bronze_job(spark, lake, root, months=[1])
    result = layers.silver_job(spark, lake, quarantine=True)
    rejected = spark.table(tables.qualified(lake.database, tables.QUARANTINE_TABLE))
    assert rejected.count() == result.records_removed == 3
    assert {r.rejection_rule for r in rejected.select("rejection_rule").distinct().collect()} == {
        "passenger_range", "amount_range", "required_not_null"}


def test_running_twice_replaces_rather_than_duplicates(spark, source, lake):
    first = layers.run_layers(spark, lake, source)
    status_first = sorted(map(tuple, first.status.collect()))
    silver_first = layers.read_silver(spark, lake).count()
    second = layers.run_layers(spark, lake, source)
    assert sorted(map(tuple, second.status.collect())) == status_first
    assert layers.read_silver(spark, lake).count() == silver_first
    runs = spark.read.parquet(lake.run_log_path).select("run_id").distinct().count()
    assert runs == 2


NAME = trip_files.period_file_name(2023, 2)
STAMPS = ["processing_timestamp", "ingestion_timestamp"]


def _stored(spark, lake):
    """Rows of the clean table and of all marts, without times of processing."""
    frames = [layers.read_silver(spark, lake), *(layers.read_mart(spark, lake, m).drop("report_generated_at") for m in tables.GOLD_TABLES)]
    return [Counter(map(str, df.select(*sorted(set(df.columns) - {*STAMPS})).collect())) for df in frames]


def test_loaded_month_adds_and_lacks_columns(spark, source, lake, scratch):
    layers.run_layers(spark, lake, source, months=[1, 3], target_month=1)
    rows = spark.createDataFrame(_rows(2, 5), DDL)
    rows.drop("trip_distance").withColumn("zone_fee", F.lit(0.75)).write.parquet(f"{scratch}/new/{NAME}")
    layers.load_month(spark, lake, f"{scratch}/new", month=2, target_month=1)
    by_file = {r.source_file: tuple(r)[1:] for r in layers.read_silver(spark, lake).groupBy("source_file").agg(
        F.count("*"), F.count("trip_distance"), F.count("zone_fee")).collect()}
    assert by_file == {trip_files.period_file_name(2023, 1): (23, 23, 0), NAME: (5, 0, 5), trip_files.period_file_name(2023, 3): (25, 25, 0)}
    trips = {r.pickup_month: r.total_trips for r in layers.read_mart(spark, lake, "monthly").collect()}
    assert trips == {1: 21, 2: 7, 3: 23, 4: 2}
    once = _stored(spark, lake)
    layers.load_month(spark, lake, f"{scratch}/new", month=2, target_month=1)
    assert _stored(spark, lake) == once
    log = layers.RunLog(spark, lake.run_log_path).read().groupBy("run_id").agg(F.count_if(F.col("status") == "completed").alias("n")).collect()
    assert [r.n for r in log] == [3, 3, 3]
    again = layers.Lake(lake.root, database=lake.database + "_again")
    layers.attach_lake(spark, again)
    assert _stored(spark, again) == once
    # the marts equal those of all stored trips
    layers.gold_job(spark, lake, target_month=1)
    assert _stored(spark, lake) == once


def test_unfit_month_changes_nothing(spark, source, lake, scratch):
    layers.run_layers(spark, lake, source, target_month=1)
    before, rows = _stored(spark, lake), spark.createDataFrame(_rows(2, 5), DDL)
    for n, unfit in enumerate((rows.withColumn("trip_distance", F.lit("far")), rows.drop("total_amount"))):
        unfit.write.parquet(f"{scratch}/unfit{n}/{NAME}")
        with pytest.raises(ValueError, match="trip_distance|total_amount"):
            layers.load_month(spark, lake, f"{scratch}/unfit{n}", month=2, target_month=1)
    assert _stored(spark, lake) == before
    assert spark.table(f"{lake.database}.{trip_files.bronze_table_name(2023, 2)}").count() == 24


def test_broken_load_changes_nothing_and_a_load_can_be_undone(spark, source, lake, scratch, monkeypatch):
    layers.run_layers(spark, lake, source, target_month=1)
    before = _stored(spark, lake)
    spark.createDataFrame(_rows(2, 4), DDL).write.parquet(f"{scratch}/corrected/{NAME}")
    with monkeypatch.context() as m:
        m.setattr(layers.marts, "kpi_mart", lambda *_: spark.range(1).select(F.raise_error(F.lit("broken on purpose")).alias("x")))
        with pytest.raises(Exception, match="broken on purpose"):
            layers.load_month(spark, lake, f"{scratch}/corrected", month=2, target_month=1)
    assert _stored(spark, lake) == before
    run = layers.load_month(spark, lake, f"{scratch}/corrected", month=2, target_month=1)
    corrected = _stored(spark, lake)
    assert corrected != before
    assert tables.SILVER_TABLE in layers.undo_run(spark, lake, run)
    assert _stored(spark, lake) == before
    with pytest.raises(ValueError, match="published nothing"):
        layers.undo_run(spark, lake, 1)
    layers.load_month(spark, lake, f"{scratch}/corrected", month=2, target_month=1)
    assert _stored(spark, lake) == corrected


def test_broken_overwrite_leaves_the_old_rows(spark, source, lake):
    layers.run_layers(spark, lake, source, months=[1])
    rows = layers.read_silver(spark, lake)
    before = Counter(map(tuple, rows.collect()))
    with pytest.raises(Exception, match="broken on purpose"):
        layers.write_silver(rows.withColumn("trip_distance", F.when(F.col("passenger_count") == 3, F.raise_error(F.lit("broken on purpose")).cast("double")).otherwise(1.0)), lake)
    assert Counter(map(tuple, layers.read_silver(spark, lake).collect())) == before


def test_resume_with_other_rules_builds_the_clean_table_again(spark, source, lake):
    os.makedirs(lake.root, exist_ok=True)
    with open(f"{lake.root}/gold", "w") as fh:  # a file where the gold folder should go makes gold fail
        fh.write("blocked\n")
    assert layers.run_layers(spark, lake, source).failed_layer == "gold"
    os.remove(f"{lake.root}/gold")
    second = layers.run_layers(spark, lake, source, resume=True, rules=cleaning.QualityRules(passenger_min=1, passenger_max=1))
    assert second.skipped == ["bronze"] and second.completed == ["silver", "gold"]
    assert {r.passenger_count for r in layers.read_silver(spark, lake).collect()} == {1}


def test_run_that_breaks_off_leaves_a_start_and_is_resumed(spark, source, lake, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(layers, "silver_job", stop)
        with pytest.raises(KeyboardInterrupt):
            layers.run_layers(spark, lake, source, months=[1])
    log = layers.RunLog(spark, lake.run_log_path).read()
    assert {(r.layer, r.status) for r in log.collect()} == {("bronze", "started"), ("bronze", "completed"), ("silver", "started")}
    assert layers.run_layers(spark, lake, source, months=[1], resume=True).skipped == ["bronze"]


def test_command_line_rules_change_the_kept_rows(spark, source, lake):
    options = ["--source", source, "--lake", lake.root, "--database", lake.database, "--months", "1", "--no-validate", "--quarantine"]
    assert cli.main(["run", *options, "--passenger-max", "2"]) == 0
    kept = layers.read_silver(spark, lake)
    dropped = spark.table(f"{lake.database}.{tables.QUARANTINE_TABLE}")
    assert kept.count() == 18 and kept.agg(F.max("passenger_count")).first()[0] == 2
    assert dropped.count() == 5
