"""Ready-made plans over a folder holding the job run log ``etl_run_steps.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.operators import alerts, runlog
from triplake.session import work_location
from triplake.sources.tables import read_dataset

RUN_STEPS = "etl_run_steps"


def run_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, RUN_STEPS)


def run_audit_summary(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Add the folder's events to the audit log (a new one unless ``log_path`` names it) and summarise exactly its runs."""
    steps, log_path = run_steps(spark, data_dir), log_path or work_location(spark, "audit_log")
    runlog.append_events(steps, log_path)
    stored = spark.read.schema(runlog.RUN_LOG_SCHEMA).parquet(log_path)
    return runlog.run_audit_summary(stored.join(steps.select("run_id").distinct(), "run_id", "left_semi"))


def layer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.layer_outages(run_steps(spark, data_dir))


def failed_steps_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.failed_steps_by_layer(run_steps(spark, data_dir))


def layer_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.layer_duration_stats(run_steps(spark, data_dir))
