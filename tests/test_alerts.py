"""Alerts and outages on hand-written histories, made up for the test."""

from triplake.operators import alerts, quality, runlog


def reports(spark, rows):
    made = [(run, at, total, [("VendorID", nulls, 0.0)] if nulls is not None else None, None, None, error) for run, at, total, nulls, error in rows]
    return spark.createDataFrame(made, quality.QUALITY_REPORT_SCHEMA)


def steps(spark, rows):
    return spark.createDataFrame([(run, at, layer, status, None, None) for run, at, layer, status in rows], runlog.RUN_LOG_SCHEMA)


def test_each_alert_is_raised_once(spark):
    history = [
        (1, "2023-07-01T10:00:00", 1000, 0, None), (2, "2023-07-01T11:00:00", 500, 0, None),  # exactly half is no drop
        (3, "2023-07-01T12:00:00", None, None, "boom"), (4, "2023-07-09T10:00:00", 249, 2, None),  # over eight days, past a failed report
        (5, "2023-07-09T10:00:00", 100, 0, None), (5, "2023-07-10T10:00:00", 40, 0, None)]
    log = [(6, "2023-07-11T10:00:00", "silver", "completed"), (6, "2023-07-11T09:00:00", "silver", "started"), (7, "2023-07-12T10:00:00", "silver", "failed"),
           (1, "2023-07-01T10:00:00", "silver", "completed"), (8, "2023-07-12T10:00:00", "gold", "completed")]
    for times in (1, 2):
        got = sorted((r.run_id, r.alert, r.alert_time.isoformat()) for r in alerts.quality_alerts(reports(spark, history * times), steps(spark, log * times)).collect())
        assert got == [
            (3, "report_failed", "2023-07-01T12:00:00"), (4, "nulls_found", "2023-07-09T10:00:00"), (4, "volume_drop", "2023-07-09T10:00:00"),
            (5, "volume_drop", "2023-07-10T10:00:00"), (6, "report_missing", "2023-07-11T10:00:00")]


def test_outages_end_with_the_next_completed_run(spark):
    log = [(1, "2023-07-01T10:00:00", "gold", "failed"), (2, "2023-07-03T10:00:00", "gold", "failed"), (2, "2023-07-03T11:00:00", "gold", "failed"),
           (3, "2023-07-05T10:00:30", "gold", "completed"), (4, "2023-07-05T10:00:30", "gold", "failed"), (5, "2023-07-05T12:00:00", "gold", "completed"),
           (6, "2023-07-06T10:00:00", "gold", "failed"), (6, "2023-07-06T10:00:00", "silver", "completed"), (7, "2023-07-07T10:00:00", "silver", "failed")]
    got = sorted(((r.layer, str(r.outage_start), r.failed_runs, r.recovered_by, r.outage_minutes) for r in alerts.layer_outages(steps(spark, log * 2)).collect()), key=str)
    # at equal times the failure comes first, so run 4 belongs to the outage that run 3 ends
    assert got == [("gold", "2023-07-01 10:00:00", 3, 3, 5760.5), ("gold", "2023-07-06 10:00:00", 1, None, None), ("silver", "2023-07-07 10:00:00", 1, None, None)]


def test_events_are_appended_once(spark, scratch):
    log = f"{scratch}/log"
    first = [(1, "2023-07-01T10:00:00", "gold", "started"), (1, "2023-07-01T10:01:00", "gold", "failed")]
    runlog.append_events(steps(spark, first * 2), log)
    runlog.append_events(steps(spark, first), log)
    runlog.append_events(steps(spark, [*first, (2, "2023-07-02T10:00:00", "gold", "started")]), log)
    assert sorted((r.run_id, r.status) for r in spark.read.parquet(log).collect()) == [(1, "failed"), (1, "started"), (2, "started")]
