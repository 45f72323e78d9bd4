"""Ready-made plans over a folder holding the quality-report history ``quality_reports.parquet`` and, for alerts, the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.operators import alerts, quality
from triplake.sources.tables import read_dataset


def quality_report_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report_trend(read_dataset(spark, data_dir, "quality_reports"))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.quality_alerts(read_dataset(spark, data_dir, "quality_reports"), read_dataset(spark, data_dir, "etl_run_steps"))
