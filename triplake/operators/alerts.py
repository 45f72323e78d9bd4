"""Watching past runs: alerts from the quality reports and outages from the run log.

Both compare neighbours in time. A history is cut into days: neighbours within a
day are found there, and only one row per day is carried over to the
next one, so no task sorts a whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.operators.runlog import distinct_events

DROP_SHARE = 0.5


def _time(text: str) -> Column:
    return F.col(text).try_cast("timestamp_ntz")


def volume_drops(reports: DataFrame, share: float = DROP_SHARE) -> DataFrame:
    """Reports (``run_id``, ``at``) with fewer records than ``share`` of the report before, over all runs."""
    order = ["at", "run_id", "total_records"]
    sized = reports.filter("total_records is not null").select(*order).distinct().withColumn("day", F.to_date("at"))
    within = F.lag("total_records").over(Window.partitionBy("day").orderBy(*order))
    # one row per day
    ends = sized.groupBy("day").agg(F.max(F.struct(*order))["total_records"].alias("ended"))
    ends = ends.select("day", F.lag("ended").over(Window.orderBy("day")).alias("carried"))
    compared = sized.withColumn("previous", within).join(ends, "day")
    return compared.filter(F.col("total_records") < share * F.coalesce("previous", "carried")).select("run_id", "at")


def quality_alerts(reports: DataFrame, steps: DataFrame, share: float = DROP_SHARE) -> DataFrame:
    """One row per run and alert that applies to it, with the latest time of what raised it.

    'report_failed': a report holds an error; 'nulls_found': a report counts NULLs;
    'volume_drop': see ``volume_drops``; 'report_missing': the run's silver layer
    completed, but no report names the run. Repeated rows change nothing.
    """
    timed = reports.withColumn("at", _time("report_timestamp"))
    silver = steps.filter((F.col("layer") == "silver") & (F.col("status") == "completed")).select("run_id", _time("timestamp").alias("at"))
    raised = {
        "report_failed": timed.filter("error is not null"),
        "nulls_found": timed.filter(F.exists("null_analysis", lambda e: e["null_count"] > 0)),
        "volume_drop": volume_drops(timed, share),
        "report_missing": silver.join(reports.select("run_id").distinct(), "run_id", "left_anti"),
    }
    found = None
    for alert, rows in raised.items():
        part = rows.select("run_id", F.lit(alert).alias("alert"), "at")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("run_id", "alert").agg(F.max("at").alias("alert_time"))


def layer_outages(steps: DataFrame) -> DataFrame:
    """Per layer, each stretch of failed events up to the next completed one, which recovers it.

    ``failed_runs`` counts different runs; end, recovering run and minutes are
    NULL while the outage lasts. At equal times failures come first, then the lower run.
    """
    ended = distinct_events(steps).filter(F.col("status").isin("completed", "failed"))
    place = F.struct(F.col("event_time").alias("time"), (F.col("status") == "completed").alias("done"), F.col("run_id").alias("run"))
    events = ended.select("layer", "run_id", "status", place.alias("place"), F.to_date("event_time").alias("day"))
    done = F.when(F.col("status") == "completed", F.col("place"))
    rest = lambda order: order.rowsBetween(0, Window.unboundedFollowing)
    within = F.first(done, ignorenulls=True).over(rest(Window.partitionBy("layer", "day").orderBy("place")))
    # one row per layer and day
    days = events.groupBy("layer", "day").agg(F.min(done).alias("first_done"))
    later = F.first("first_done", ignorenulls=True).over(Window.partitionBy("layer").orderBy("day").rowsBetween(1, Window.unboundedFollowing))
    failed = events.withColumn("recovery", within).filter("status = 'failed'").join(days.select("layer", "day", later.alias("later")), ["layer", "day"])
    outages = failed.groupBy("layer", F.coalesce("recovery", "later").alias("recovery")).agg(
        F.min("place.time").alias("outage_start"), F.count_distinct("run_id").alias("failed_runs"))
    micros = F.timestamp_diff("MICROSECOND", F.col("outage_start"), F.col("recovery.time"))
    return outages.select("layer", "outage_start", "failed_runs", F.col("recovery.time").alias("outage_end"), F.col("recovery.run").alias("recovered_by"),
                          (micros / F.lit(60_000_000.0)).alias("outage_minutes"))


# Reference SQL (DuckDB dialect) over views named quality_reports and etl_run_steps.

QUALITY_ALERTS_SQL = f"""
WITH reports AS (SELECT *, CAST(report_timestamp AS TIMESTAMP) AS moment FROM quality_reports),
sized AS (SELECT DISTINCT moment, run_id, total_records FROM reports WHERE total_records IS NOT NULL),
compared AS (SELECT *, lag(total_records) OVER (ORDER BY moment, run_id, total_records) AS previous FROM sized),
raised AS (
  SELECT run_id, 'report_failed' AS alert, moment FROM reports WHERE error IS NOT NULL
  UNION ALL SELECT run_id, 'nulls_found', moment FROM reports WHERE len(list_filter(null_analysis, lambda e: e.null_count > 0)) > 0
  UNION ALL SELECT run_id, 'volume_drop', moment FROM compared WHERE total_records < {DROP_SHARE} * previous
  UNION ALL SELECT run_id, 'report_missing', CAST("timestamp" AS TIMESTAMP) FROM etl_run_steps
    WHERE layer = 'silver' AND status = 'completed' AND run_id NOT IN (SELECT run_id FROM quality_reports)
)
SELECT run_id, alert, max(moment) AS alert_time FROM raised GROUP BY ALL
"""

LAYER_OUTAGES_SQL = """
WITH events AS (
  SELECT DISTINCT run_id, "timestamp", layer, status, duration_seconds, error FROM etl_run_steps WHERE status IN ('completed', 'failed')
),
counted AS (
  SELECT layer, run_id, status, CAST("timestamp" AS TIMESTAMP) AS moment,
         count(*) FILTER (WHERE status = 'completed') OVER (
           PARTITION BY layer ORDER BY CAST("timestamp" AS TIMESTAMP), status = 'completed', run_id ROWS UNBOUNDED PRECEDING) AS completions
  FROM events
),
outages AS (
  SELECT layer, completions, min(moment) AS outage_start, count(DISTINCT run_id) AS failed_runs FROM counted WHERE status = 'failed' GROUP BY ALL
)
SELECT o.layer, outage_start, failed_runs, c.moment AS outage_end, c.run_id AS recovered_by,
       date_diff('microsecond', outage_start, c.moment) / 60000000 AS outage_minutes
FROM outages o LEFT JOIN counted c ON c.layer = o.layer AND c.status = 'completed' AND c.completions = o.completions + 1
"""
