"""Ready-made layer and reporting runs over a folder holding ``trip_records.parquet``.

Each function builds what it needs in a fresh lake under the session's
shared work folder (see ``triplake.session.shared_root``) and returns the
stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.plans import layers, reporting, trip_plans
from triplake.session import work_location


def _lake_with_silver(spark: SparkSession, data_dir: str) -> layers.Lake:
    root = work_location(spark, "lake")
    lake = layers.Lake(root, database=f"triplake_{root.rpartition('-')[2]}")  # a database of its own leaves other lakes alone
    rows = trip_plans.enriched(spark, data_dir)
    layers.write_silver(rows.select(*layers.silver_column_order(rows.columns)), lake)
    return lake


def write_silver_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched trips partitioned by pickup year and month; rows per stored partition."""
    lake = _lake_with_silver(spark, data_dir)
    return (
        layers.read_silver(spark, lake)
        .groupBy(*layers.PARTITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(*layers.PARTITION_COLUMNS)
    )


def gold_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the five marts from a stored clean table; the monthly mart read back."""
    lake = _lake_with_silver(spark, data_dir)
    layers.gold_job(spark, lake)
    return layers.read_mart(spark, lake, "monthly").orderBy(*layers.PARTITION_COLUMNS)


def analysis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports over freshly stored marts, exported as one JSON document; the monthly report."""
    lake = _lake_with_silver(spark, data_dir)
    layers.gold_job(spark, lake)
    report = reporting.analysis_report(spark, lake, f"{lake.root}/reports/analysis")
    return report.monthly


def consolidated_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated statistics document, saved as JSON and read back (one nested row)."""
    path = work_location(spark, "consolidated_report")
    return reporting.consolidated_report(trip_plans.clean(spark, data_dir), path)
