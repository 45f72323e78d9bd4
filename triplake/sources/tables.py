"""Tables of the lake: reading inputs, writing layers, inventories and checks.

Layers find each other by table name in the session catalog; every table is
stored at an explicit folder, so the data stays where the job put it and
another session can attach it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BRONZE_PREFIX = "bronze_taxi_data"
SILVER_TABLE = "silver_taxi_trips_clean"
QUALITY_TABLE = "silver_quality_reports"
QUARANTINE_TABLE = "silver_rejected_trips"
CLEANING_STATS_TABLE = "silver_cleaning_stats"
CUBE_TABLE = "gold_trip_cube"

# Gold table of each mart.
GOLD_TABLES = {
    "monthly": "gold_monthly_aggregations",
    "hourly": "gold_hourly_aggregations_may",
    "vendor": "gold_vendor_analysis",
    "day_type": "gold_weekend_analysis",
    "kpis": "gold_business_kpis",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet dataset ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def write_table(
    df: DataFrame,
    database: str,
    table: str,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Store ``df`` as a Parquet table at ``path``; overwrite replaces it in full."""
    writer = df.write.mode(mode).format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified(database, table))


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def tables_with_prefix(spark: SparkSession, database: str, prefix: str) -> list[str]:
    """Names of the tables of ``database`` starting with ``prefix``, sorted."""
    if not spark.catalog.databaseExists(database):
        return []
    return sorted(t.name for t in spark.catalog.listTables(database) if t.name.startswith(prefix))


def union_tables(spark: SparkSession, database: str, prefix: str = BRONZE_PREFIX) -> DataFrame:
    """All rows of every table whose name starts with ``prefix``, united by column name.

    Names match regardless of case, numeric types widen, and a column
    missing from a table is NULL there. Raises ``ValueError`` naming the
    prefix when no table matches.
    """
    names = tables_with_prefix(spark, database, prefix)
    if not names:
        raise ValueError(f"no table starting with '{prefix}' in database '{database}'")
    united = None
    for name in names:
        part = spark.table(qualified(database, name))
        united = part if united is None else united.unionByName(part, allowMissingColumns=True)
    return united


def _table_count(spark: SparkSession, database: str, name: str) -> DataFrame:
    table = spark.table(qualified(database, name))
    return table.agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit(name).alias("table_name"),
        "record_count",
        F.lit(len(table.columns)).cast("int").alias("column_count"),
    )


def table_inventory(spark: SparkSession, database: str, prefix: str = BRONZE_PREFIX) -> DataFrame:
    """Rows and columns of every table starting with ``prefix``; empty tables appear with 0 rows.

    Each count reads only Parquet footers, and all counts run as one job.
    """
    names = tables_with_prefix(spark, database, prefix)
    if not names:
        return spark.createDataFrame([], "table_name string, record_count bigint, column_count int")
    frames = [_table_count(spark, database, n) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _status_row(spark: SparkSession, layer: str, status: str, tables: int = 0, rows: int = 0) -> DataFrame:
    return spark.range(1).select(
        F.lit(layer).alias("layer"),
        F.lit(status).alias("status"),
        F.lit(tables).cast("int").alias("table_count"),
        F.lit(rows).cast("long").alias("total_records"),
    )


def _layer_summary(spark: SparkSession, database: str, layer: str, names: list[str], expected: int | None) -> DataFrame:
    counts = None
    for n in names:
        part = _table_count(spark, database, n)
        counts = part if counts is None else counts.unionByName(part)
    agg = counts.agg(
        F.count(F.lit(1)).cast("int").alias("table_count"),
        F.sum("record_count").alias("total_records"),
        F.min("record_count").alias("fewest"),
    )
    if expected is None:
        status = F.when(F.col("total_records") > 0, "valid").otherwise("empty")
    else:
        status = F.when((F.col("table_count") == expected) & (F.col("fewest") > 0), "valid").otherwise("incomplete")
    return agg.select(F.lit(layer).alias("layer"), status.alias("status"), "table_count", "total_records")


def plain_path(path: str) -> str:
    """A folder's address without the local scheme and trailing slash, for comparison."""
    return ("/" + path[5:].lstrip("/") if path.startswith("file:") else path).rstrip("/")


def table_location(spark: SparkSession, database: str, name: str) -> str:
    """Folder in which a catalog table is stored."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, name)}").filter("col_name = 'Location'")
    return plain_path(described.first()["data_type"])


def _counted(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """A layer's one summary row, computed now so that an unreadable file shows here."""
    return spark.createDataFrame([summary.first()], summary.schema)


def layer_status(
    spark: SparkSession,
    database: str,
    bronze_prefix: str = BRONZE_PREFIX,
    silver_table: str = SILVER_TABLE,
    gold_tables: dict[str, str] | None = None,
    layers: tuple[str, ...] = ("bronze", "silver", "gold"),
) -> DataFrame:
    """Status, tables found and rows of the bronze, silver and gold layers (or of ``layers``).

    Bronze is 'valid' when its tables hold rows, else 'empty'; silver adds
    'not_found'; gold is 'valid' only when all marts exist and hold rows,
    else 'incomplete'. A failure while checking a layer gives 'error'.
    """
    gold = list((gold_tables or GOLD_TABLES).values())
    frames = []
    if "bronze" in layers:
        try:
            names = tables_with_prefix(spark, database, bronze_prefix)
            frames.append(
                _counted(spark, _layer_summary(spark, database, "bronze", names, None)) if names else _status_row(spark, "bronze", "empty")
            )
        except Exception:  # a broken catalog entry must not hide the other layers
            frames.append(_status_row(spark, "bronze", "error"))
    if "silver" in layers:
        try:
            if table_exists(spark, database, silver_table):
                frames.append(_counted(spark, _layer_summary(spark, database, "silver", [silver_table], None)))
            else:
                frames.append(_status_row(spark, "silver", "not_found"))
        except Exception:
            frames.append(_status_row(spark, "silver", "error"))
    if "gold" in layers:
        try:
            found = [t for t in gold if table_exists(spark, database, t)]
            if found:
                frames.append(_counted(spark, _layer_summary(spark, database, "gold", found, len(gold))))
            else:
                frames.append(_status_row(spark, "gold", "incomplete"))
        except Exception:
            frames.append(_status_row(spark, "gold", "error"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
