"""Run-log analytics on hand-built logs with repeats, ties and failures."""

from triplake.operators import runlog

ROWS = [  # made-up log events for the test, including the traceback text
    # run 1: three layers completed; its silver pair shares one time
    (1, "2023-07-01T10:00:00", "bronze", "started", None, None),
    (1, "2023-07-01T10:05:00.5", "bronze", "completed", 300.5, None),
    (1, "2023-07-01T10:05:00.5", "silver", "started", None, None),
    (1, "2023-07-01T10:09:00", "silver", "completed", 239.5, None),
    (1, "2023-07-01T10:09:00", "gold", "started", None, None),
    (1, "2023-07-01T10:09:00", "gold", "completed", 60.0, None),
    # run 2: logged twice, fails in silver with a multi-line error
    (2, "2023-08-01T09:00:00", "silver", "started", None, None),
    (2, "2023-08-01T09:01:00", "silver", "failed", 60.0, "Traceback\n  line 1\nValueError: bad"),
    (2, "2023-08-01T09:00:00", "silver", "started", None, None),
    (2, "2023-08-01T09:01:00", "silver", "failed", 60.0, "Traceback\n  line 1\nValueError: bad"),
    # run 3: started and never finished
    (3, "2023-09-01T09:00:00", "gold", "started", None, None),
    # run 4: two failures at the same latest time in silver
    (4, "2023-08-01T09:01:00", "silver", "failed", 5.0, "B error"),
    (4, "2023-08-01T09:01:00", "silver", "failed", 6.0, "A error"),
]


def _log(spark):
    return spark.createDataFrame(ROWS, runlog.RUN_LOG_SCHEMA)


def test_run_summary(spark):
    out = {r.run_id: r for r in runlog.run_audit_summary(_log(spark)).collect()}
    assert (out[1].total_steps, out[1].successful_steps, out[1].failed_steps, out[1].run_status) == (6, 3, 0, "completed")
    assert (out[2].total_steps, out[2].failed_steps, out[2].run_status) == (2, 1, "failed")
    assert out[3].run_status == "incomplete"


def test_failures_by_layer(spark):
    out = runlog.failed_steps_by_layer(_log(spark)).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.layer, row.failed_events, row.failed_runs) == ("silver", 3, 2)
    assert row.last_error == "Traceback\n  line 1\nValueError: bad"


def test_durations(spark):
    out = {(r.layer, r.status): r for r in runlog.layer_duration_stats(_log(spark)).collect()}
    assert out[("silver", "failed")].steps == 3
    assert out[("silver", "failed")].max_duration_seconds == 60.0
    assert out[("silver", "failed")].avg_duration_seconds == (60.0 + 5.0 + 6.0) / 3
    assert ("gold", "started") not in out


def test_run_log_appends(spark, scratch):
    log = runlog.RunLog(spark, f"{scratch}/log", run_id=11)
    log.record("bronze", "started")
    log.record("bronze", "failed", 1.5, "boom")
    log.save()
    log2 = runlog.RunLog(spark, f"{scratch}/log", run_id=12)
    log2.record("gold", "started")
    log2.save()
    rows = log2.read().collect()
    assert sorted((r.run_id, r.status) for r in rows) == [(11, "failed"), (11, "started"), (12, "started")]
