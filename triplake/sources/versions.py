"""Versions of a lake's tables, so that a broken write changes nothing and a change can be undone.

Every write goes to a new folder. Publishing a version first adds it to the
lake's version log and then points the catalog table, or the changed partitions of
it, to the new folders. Until then readers see the old rows. One publication
can cover several tables and is one appended file of the log. Folders of older
versions stay; remove them when nobody needs to go back to them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.sources.tables import qualified, table_exists

LOG_SCHEMA = "at long, run_id long, name string, partition string, location string, columns string, partition_by string, settings string"


@dataclass(frozen=True)
class Version:
    """Stored rows of a table that readers do not see yet.

    ``columns`` is a DDL list with the partition columns last. ``partitions``
    maps 'pickup_year=2023, pickup_month=5' to the partition's folder, or to None when
    it has no rows left. If ``whole`` is false, all other partitions stay as they are.
    """

    name: str
    location: str
    columns: str
    partition_by: str = ""
    partitions: dict[str, str | None] = field(default_factory=dict)
    whole: bool = True
    settings: str = ""  # what the rows were made with


def column_list(df: DataFrame, partition_by: list[str] | tuple[str, ...] = ()) -> str:
    kinds = dict(df.dtypes)
    return ", ".join(f"`{c}` {kinds[c]}" for c in [*(c for c in df.columns if c not in partition_by), *partition_by])


def new_folder(path: str) -> str:
    return f"{path}/{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, path: str, settings: str = "") -> Version:
    """Store ``df`` in a new folder below ``path`` as the next version of table ``name``."""
    folder = new_folder(path)
    df.write.parquet(folder)
    return Version(name, folder, column_list(df), settings=settings)


def partition_folders(stored: DataFrame, folder: str, keys: list[str]) -> dict[str, tuple[str, int]]:
    """Folder and number of rows of every partition below ``folder``; one row per partition reaches the driver."""
    return {", ".join(f"{k}={r[k]}" for k in keys): ("/".join([folder, *(f"{k}={r[k]}" for k in keys)]), r["count"])
            for r in stored.groupBy(*keys).count().collect()}


def publish(spark: SparkSession, database: str, log: str, versions: list[Version], run_id: int | None = None) -> None:
    """Make versions the current ones, for this session's catalog and for those that attach the lake later."""
    at = time.time_ns()
    rows = []
    for v in versions:
        about = (v.columns, v.partition_by, v.settings)
        rows += [(at, run_id, v.name, None, v.location, *about)] if v.whole else []
        rows += [(at, run_id, v.name, partition, folder, *about) for partition, folder in v.partitions.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    for v in versions:
        show(spark, database, v)


def quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def show(spark: SparkSession, database: str, version: Version) -> None:
    """Point the catalog table, created if needed, to a version."""
    name = qualified(database, version.name)
    known = dict(spark.table(name).dtypes) if table_exists(spark, database, version.name) else None
    if not version.whole:
        added = [c for c in version.columns.split(", `") if c.lstrip("`").split("`")[0] not in known]
        if added:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join('`' + c.lstrip('`') for c in added)})")
        present = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        for partition, folder in version.partitions.items():
            if folder is None:
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition})")
            elif partition.replace(", ", "/") in present:
                spark.sql(f"ALTER TABLE {name} PARTITION ({partition}) SET LOCATION {quoted(folder)}")
            else:
                spark.sql(f"ALTER TABLE {name} ADD PARTITION ({partition}) LOCATION {quoted(folder)}")
    elif known and not version.partition_by and column_list(spark.table(name)) == version.columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(version.location)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # the rows stay in their folders
        split = f"PARTITIONED BY ({version.partition_by})" if version.partition_by else "OPTIONS (recursiveFileLookup 'true')"
        spark.sql(f"CREATE TABLE {name} ({version.columns}) USING parquet {split} LOCATION {quoted(version.location)}")
        filled = " ".join(f"PARTITION ({p}) LOCATION {quoted(folder)}" for p, folder in version.partitions.items() if folder)
        if filled:
            spark.sql(f"ALTER TABLE {name} ADD {filled}")
    spark.catalog.refreshTable(name)


@dataclass(frozen=True)
class Current:
    """The version in force of a table, when it was last changed, and everything its rows were made with."""

    version: Version
    at: int
    settings: set[str]


def current(spark: SparkSession, log: str, before_run: int | None = None) -> dict[str, Current]:
    """Versions in force by table name, or those in force before a run; empty without a log.

    Reads one row per table and partition, the latest ones, to the driver.
    """
    try:
        published = spark.read.schema(LOG_SCHEMA).parquet(log)
        if before_run is not None:
            first = published.filter(F.col("run_id") == before_run).agg(F.min("at")).first()[0]
            if first is None:
                raise ValueError(f"run {before_run} published nothing")
            published = published.filter(F.col("at") < first)
        rows = published.groupBy("name", "partition").agg(F.max(F.struct("at", "location", "columns", "partition_by", "settings")).alias("last")).collect()
    except AnalysisException:  # nothing published yet
        return {}
    found = {}
    for name in {r["name"] for r in rows}:
        table = [(r.partition, r["last"]) for r in rows if r["name"] == name]
        start = next(last for partition, last in table if partition is None)
        parts = {partition: last for partition, last in table if partition and last["at"] >= start["at"]}
        latest = max((start, *parts.values()), key=lambda last: last["at"])
        version = Version(name, start.location, latest["columns"], start.partition_by, {p: last.location for p, last in parts.items() if last.location}, settings=start.settings)
        found[name] = Current(version, latest["at"], {start.settings, *(last.settings for last in parts.values())})
    return found


def undo(spark: SparkSession, database: str, log: str, run_id: int) -> list[str]:
    """Bring back the tables as they were before a run, as a new publication; returns the tables changed.

    Later changes of the same tables go, too. Raises ``ValueError`` if the run
    published nothing or one of its tables had no earlier version.
    """
    earlier = current(spark, log, before_run=run_id)
    changed = [r["name"] for r in spark.read.schema(LOG_SCHEMA).parquet(log).filter(F.col("run_id") == run_id).select("name").distinct().collect()]
    missing = sorted(set(changed) - set(earlier))
    if missing:
        raise ValueError(f"no earlier version of {', '.join(missing)}")
    publish(spark, database, log, [replace(earlier[name].version, whole=True) for name in sorted(changed)])
    return sorted(changed)
