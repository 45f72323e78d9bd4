"""Analytics over the job run log (one row per logged step event).

An exact repeat of a log row is the same event logged twice, so every
query first removes exact repeats. That de-duplication hashes on the whole
row, which spreads even a run with a huge number of events evenly over the
tasks; the per-run and per-layer aggregates that follow are all partial
aggregates (counts, maxima, ``max_by``), so a hot run or layer is combined
inside each task before its shuffle.
"""

from __future__ import annotations

import datetime as _dt
import time
import traceback
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions.expressions import whole_epoch_seconds

# Layout of the run log.
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)

LAYERS = ["bronze", "silver", "gold"]


def distinct_events(steps: DataFrame) -> DataFrame:
    """The log without exact repeats, with the event time parsed as a wall-clock time."""
    return steps.dropDuplicates().withColumn("event_time", F.col("timestamp").try_cast("timestamp_ntz"))


# Status codes; at equal times a higher code counts as the later event.
_STATUS_CODES = {"started": 0, "completed": 1, "failed": 2}


def _event_order():
    """Event time and status folded into one long: wall-clock microseconds * 4 + status code.

    A single long keeps the per-run "last event" a plain maximum, which
    Spark aggregates in its hash aggregate, and puts an end event after a
    start logged at the same time. The microseconds come from the calendar
    fields, so no session time zone takes part.
    """
    t = F.col("event_time")
    micros = whole_epoch_seconds(t) * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long") % 1_000_000
    status = F.col("status")
    code = F.when(status == "completed", _STATUS_CODES["completed"]).when(status == "failed", _STATUS_CODES["failed"]).otherwise(0)
    return micros * 4 + code


def run_audit_summary(steps: DataFrame) -> DataFrame:
    """Per run: distinct, successful and failed steps, and the run's final status.

    A run with a failed step is 'failed'; otherwise it is 'completed' when
    its last event is a completion and 'incomplete' when it is not.
    """
    events = distinct_events(steps)
    per_run = events.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_steps"),
        F.count_if(F.col("status") == "completed").alias("successful_steps"),
        F.count_if(F.col("status") == "failed").alias("failed_steps"),
        F.max(_event_order()).alias("last_event"),
    )
    return per_run.select(
        "run_id",
        "total_steps",
        "successful_steps",
        "failed_steps",
        F.when(F.col("failed_steps") > 0, "failed")
        .when(F.col("last_event") % 4 == _STATUS_CODES["completed"], "completed")
        .otherwise("incomplete")
        .alias("run_status"),
    )


def failed_steps_by_layer(steps: DataFrame) -> DataFrame:
    """Per layer with failures: failed events, failed runs, and the latest failure and its error.

    When several failures share the latest time the largest error text wins.
    """
    failed = distinct_events(steps).filter(F.col("status") == "failed")
    order = F.struct(F.col("event_time"), F.col("error"))
    return failed.groupBy("layer").agg(
        F.count(F.lit(1)).alias("failed_events"),
        F.count_distinct("run_id").alias("failed_runs"),
        F.max("event_time").alias("last_failure_time"),
        F.max_by("error", order).alias("last_error"),
    )


def layer_duration_stats(steps: DataFrame) -> DataFrame:
    """Per layer and final status: steps and their mean, longest and total duration."""
    ended = distinct_events(steps).filter(F.col("status").isin("completed", "failed"))
    return ended.groupBy("layer", "status").agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
        F.sum("duration_seconds").alias("total_duration_seconds"),
    )


def append_events(steps: DataFrame, log_path: str) -> None:
    """Append to the log at ``log_path`` the events of ``steps`` that it lacks, each once.

    Appending the same events again, also after a run that broke off, adds
    nothing. Events are compared in all columns, with NULL equal to NULL.
    """
    columns = RUN_LOG_SCHEMA.names
    events = steps.select(*columns).dropDuplicates()
    try:
        stored = steps.sparkSession.read.schema(RUN_LOG_SCHEMA).parquet(log_path)
    except AnalysisException:  # the log starts with these events
        stored = None
    if stored is not None:
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns]
        events = events.alias("new").join(stored.alias("old"), same, "left_anti")
    events.write.mode("append").parquet(log_path)


class RunLog:
    """Collects the step events of one job run and appends them to a log table.

    Events are held on the driver only for the run being executed (a
    handful of rows: a start and an end per layer); the log table itself is
    an append-only Parquet folder shared by all runs.
    """

    def __init__(self, spark: SparkSession, log_path: str, run_id: int | None = None):
        self.spark = spark
        self.log_path = log_path
        self.run_id = run_id if run_id is not None else uuid.uuid4().int >> 65
        self.events: list[tuple] = []

    def record(self, layer: str, status: str, duration: float | None = None, error: str | None = None) -> None:
        now = _dt.datetime.now().isoformat()
        self.events.append((self.run_id, now, layer, status, duration, error))

    @contextmanager
    def step(self, layer: str) -> Iterator[None]:
        """Log the start and the outcome of the enclosed work, each saved as it happens."""
        self.record(layer, "started")
        self.save()
        begun = time.monotonic()
        try:
            yield
        except Exception:
            self.record(layer, "failed", time.monotonic() - begun, traceback.format_exc())
            raise
        else:
            self.record(layer, "completed", time.monotonic() - begun)
        finally:
            self.save()

    def save(self) -> None:
        """Append this run's events to the log folder."""
        if self.events:
            self.spark.createDataFrame(self.events, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
            self.events = []

    def read(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.log_path)


# Reference SQL (DuckDB dialect) over a view named etl_run_steps.

_DISTINCT_EVENTS_SQL = """
SELECT DISTINCT run_id, "timestamp", layer, status, duration_seconds, error FROM etl_run_steps
"""

RUN_AUDIT_SUMMARY_SQL = f"""
SELECT run_id, total_steps, successful_steps, failed_steps,
       CASE WHEN failed_steps > 0 THEN 'failed' WHEN last_status = 'completed' THEN 'completed'
            ELSE 'incomplete' END AS run_status
FROM (
  SELECT run_id, count(*) AS total_steps,
         count(*) FILTER (WHERE status = 'completed') AS successful_steps,
         count(*) FILTER (WHERE status = 'failed') AS failed_steps,
         arg_max(status, (CAST("timestamp" AS TIMESTAMP), CASE WHEN status = 'started' THEN 0 ELSE 1 END))
           AS last_status
  FROM ({_DISTINCT_EVENTS_SQL}) d
  GROUP BY run_id
) r
"""

FAILED_STEPS_BY_LAYER_SQL = f"""
SELECT layer, count(*) AS failed_events, count(DISTINCT run_id) AS failed_runs,
       max(CAST("timestamp" AS TIMESTAMP)) AS last_failure_time,
       arg_max(error, (CAST("timestamp" AS TIMESTAMP), error)) AS last_error
FROM ({_DISTINCT_EVENTS_SQL}) d
WHERE status = 'failed'
GROUP BY layer
"""

LAYER_DURATION_STATS_SQL = f"""
SELECT layer, status, count(*) AS steps, avg(duration_seconds) AS avg_duration_seconds,
       max(duration_seconds) AS max_duration_seconds, sum(duration_seconds) AS total_duration_seconds
FROM ({_DISTINCT_EVENTS_SQL}) d
WHERE status IN ('completed', 'failed')
GROUP BY layer, status
"""
