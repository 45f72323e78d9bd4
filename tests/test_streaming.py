"""Streaming jobs restart from their checkpoints without losing or repeating rows."""

import datetime as dt
import time

from pyspark.sql import functions as F

from triplake.operators import cleaning, marts
from triplake.streaming import jobs


def _batch(spark, month, n):
    """Made-up raw trip rows for the test; every seventh one is a refund."""
    rows = []
    for i in range(n):
        t = dt.datetime(2023, month, 2 + i % 20, i % 24)
        amount = -5.0 if i % 7 == 0 else 10.0 + i
        rows.append((1 + i % 2, t, t + dt.timedelta(minutes=3 + i % 50), float(i % 10), 1.0, 1.0, "N", 132, 4, 1,
                     amount, 0.0, 0.5, 0.0, 0.0, 0.3, amount, 2.5, 0.0, f"yellow_tripdata_2023-{month:02d}.parquet"))
    return spark.createDataFrame(rows, jobs.RAW_TRIP_SCHEMA)


def _two_waves(spark, scratch, start):
    landing = f"{scratch}/landing"
    data = []
    for month, n in [(4, 40), (5, 55)]:
        wave = _batch(spark, month, n)
        data.append(wave)
        wave.write.mode("append").parquet(landing)
        query = start(jobs.trip_stream(spark, landing, max_files_per_trigger=1))
        query.awaitTermination()
        assert query.exception() is None
    return data[0].unionByName(data[1])


def test_bronze_stream(spark, scratch):
    bronze, cp = f"{scratch}/bronze", f"{scratch}/cp"
    _two_waves(spark, scratch, lambda s: jobs.start_bronze_stream(s, bronze, cp))
    got = {(r.source_file, r.ingestion_month): r.record_count for r in jobs.bronze_file_counts(spark, bronze).collect()}
    assert got == {("yellow_tripdata_2023-04.parquet", 4): 40, ("yellow_tripdata_2023-05.parquet", 5): 55}


def test_clean_stream_routes_every_row_once(spark, scratch):
    raw = _two_waves(spark, scratch, lambda s: jobs.start_clean_stream(s, "streamed", f"{scratch}/tables", f"{scratch}/cp"))
    counts = {(r.source_file, r.outcome): r.record_count for r in jobs.outcome_counts(spark, "streamed").collect()}
    assert sum(counts.values()) == raw.count()
    kept = sum(v for (f, o), v in counts.items() if o == "kept")
    assert kept == cleaning.clean_trips(raw).count()
    assert set(o for _, o in counts) <= {"kept", *cleaning.RULE_NAMES}


def test_clean_stream_that_keeps_no_row_can_be_read(spark, scratch):
    _batch(spark, 4, 9).write.parquet(f"{scratch}/landing")
    none = cleaning.QualityRules(amount_min=900)
    jobs.start_clean_stream(jobs.trip_stream(spark, f"{scratch}/landing"), "streamed_none", f"{scratch}/tables", f"{scratch}/cp", none).awaitTermination()
    assert {r.outcome for r in jobs.outcome_counts(spark, "streamed_none").collect()} == {
        r.rejection_rule for r in cleaning.rejected_trips(_batch(spark, 4, 9), none).collect()}
    clean = spark.table("streamed_none." + jobs.CLEAN_TABLE)
    assert clean.count() == 0 and {"pickup_month", "trip_duration_minutes"} <= set(clean.columns)


def test_mart_stream_equals_batch_marts(spark, scratch):
    monthly, hourly, cp = f"{scratch}/monthly", f"{scratch}/hourly", f"{scratch}/cp"
    outputs = {"monthly": (jobs.streaming_monthly_mart, monthly), "hourly": (jobs.streaming_hourly_mart(5), hourly)}
    raw = _two_waves(spark, scratch, lambda s: jobs.start_mart_stream(s, outputs, cp))
    cube = marts.trip_cube(cleaning.enrich_trips(cleaning.clean_trips(raw)))
    want_m = sorted(map(tuple, marts.monthly_mart(cube).drop("distinct_vendors").collect()))
    assert sorted(map(tuple, spark.read.parquet(monthly).collect())) == want_m
    want_h = sorted(map(tuple, marts.hourly_mart(cube).collect()))
    assert sorted(map(tuple, spark.read.parquet(hourly).collect())) == want_h


def test_bronze_stream_stopped_mid_way_loses_and_repeats_nothing(spark, scratch):
    landing, bronze, cp = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/cp"
    for month, n in [(1, 11), (2, 12), (3, 13), (4, 14)]:
        _batch(spark, month, n).coalesce(1).write.mode("append").parquet(landing)
    first = jobs.start_bronze_stream(
        jobs.trip_stream(spark, landing, max_files_per_trigger=1), bronze, cp, available_now=False, interval="0 seconds")
    deadline = time.time() + 120
    while not [p for p in first.recentProgress if p["numInputRows"] > 0] and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    landed_before_restart = spark.read.parquet(bronze).count() if first.recentProgress else 0
    assert 0 < landed_before_restart < 50
    second = jobs.start_bronze_stream(jobs.trip_stream(spark, landing, max_files_per_trigger=1), bronze, cp)
    second.awaitTermination()
    counts = {r.ingestion_month: r.record_count for r in jobs.bronze_file_counts(spark, bronze).collect()}
    assert counts == {1: 11, 2: 12, 3: 13, 4: 14}


def test_newest_delivery_of_a_file_replaces_the_others(spark, scratch):
    def deliver(month, n, delivery):
        rows = _batch(spark, month, n).withColumn("delivery", F.lit(delivery))
        rows.unionByName(rows.limit(1)).write.mode("append").parquet(f"{scratch}/landing")  # one trip twice, both count
        stream = jobs.trip_stream(spark, f"{scratch}/landing", jobs.DELIVERED_SCHEMA, max_files_per_trigger=1)
        jobs.start_delivery_stream(stream, "delivered", f"{scratch}/table", f"{scratch}/cp").awaitTermination()

    for delivery in [(4, 20, 1), (5, 30, 2), (4, 40, 3), (5, 10, 1), (4, 9, 2), (6, 1, 1)]:
        deliver(*delivery)
    got = {r.source_file[-10:-8]: r for r in jobs.newest_deliveries(spark, "delivered").collect()}
    assert {m: (r.delivery, r.record_count) for m, r in got.items()} == {"04": (3, 41), "05": (2, 31), "06": (1, 2)}
    assert spark.table("delivered." + jobs.DELIVERED_TABLE).count() == 41 + 31 + 2
    kept = cleaning.clean_trips(_batch(spark, 4, 40)).collect()
    assert (got["04"].kept_trips, got["04"].total_revenue) == (len(kept), sum(r.total_amount for r in kept))
    assert (got["06"].kept_trips, got["06"].total_revenue) == (0, None)


def _backlog(spark, scratch):
    for month, n in [(1, 11), (2, 12), (3, 13)]:
        _batch(spark, month, n).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    return jobs.trip_stream(spark, f"{scratch}/landing", max_bytes_per_trigger=1)


def test_clean_stream_works_off_a_backlog_in_bounded_batches(spark, scratch):
    jobs.start_clean_stream(_backlog(spark, scratch), "streamed_backlog", f"{scratch}/tables", f"{scratch}/cp").awaitTermination()
    stored = [spark.table(f"streamed_backlog.{t}").select("batch_id", "source_file") for t in (jobs.CLEAN_TABLE, jobs.REJECTED_TABLE)]
    rows = stored[0].union(stored[1])
    assert rows.count() == 11 + 12 + 13
    assert rows.distinct().count() == rows.select("batch_id").distinct().count() == 3


def test_bronze_stream_works_off_a_backlog_in_bounded_batches(spark, scratch):
    query = jobs.start_bronze_stream(_backlog(spark, scratch), f"{scratch}/bronze", f"{scratch}/cp")
    query.awaitTermination()
    assert sorted(p["numInputRows"] for p in query.recentProgress if p["numInputRows"]) == [11, 12, 13]
    assert {r.ingestion_month: r.record_count for r in jobs.bronze_file_counts(spark, f"{scratch}/bronze").collect()} == {1: 11, 2: 12, 3: 13}
