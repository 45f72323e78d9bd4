"""The layer jobs: raw (bronze), clean (silver) and aggregate (gold).

* ``bronze_job`` reads each requested monthly file with its own schema,
  stamps lineage and stores one table and folder per month, replacing only
  the months it loads.
* ``silver_job`` unites the bronze months by name, applies the contract and
  the cleaning rules, enriches the rows and stores one table partitioned by
  pickup year and month, and the dropped rows, if wanted, in the same pass. The
  recorded counts and the quality profile come from the stored rows.
* ``gold_job`` pre-aggregates the clean table into the small trip cube in
  one scan, stores it by source file, and writes the five marts from it.
* ``run_layers`` runs the layers in order with a run log, validation after
  each, a stop at the first failure, and optional resume.
* ``load_month`` loads a new or corrected file into all layers. Only the pickup
  partitions that the file touches are rewritten, the marts read no other
  file's trips, and all tables change together at the end or not at all.

Every table is written to a new folder and then switched to it (see
``triplake.sources.versions``), so readers never meet half a table.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import cleaning, marts, quality, reports
from triplake.operators.runlog import LAYERS, RunLog
from triplake.sources import tables, versions
from triplake.sources.trip_files import (
    DEFAULT_MONTHS,
    DEFAULT_YEAR,
    bronze_table_name,
    period_file_name,
    scan_periods,
    stamp_lineage,
)

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ["pickup_year", "pickup_month"]

# One appended row per silver run: rows before and after cleaning.
CLEANING_STATS_SCHEMA = (
    "run_id bigint, report_timestamp string, records_before bigint, records_after bigint, "
    "records_removed bigint, removal_percentage double"
)
SILVER_LINEAGE = ["ingestion_timestamp", "ingestion_year", "ingestion_month"]


@dataclass(frozen=True)
class Lake:
    """Where the layers live: one shared root folder and one catalog database."""

    root: str
    database: str = "triplake"

    def bronze_path(self, year: int, month: int) -> str:
        return f"{self.root}/bronze/year={year:04d}/month={month:02d}"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver/{tables.SILVER_TABLE}"

    @property
    def quality_path(self) -> str:
        return f"{self.root}/silver/{tables.QUALITY_TABLE}"

    def gold_path(self, mart: str) -> str:
        return f"{self.root}/gold/{tables.GOLD_TABLES[mart]}"

    @property
    def cleaning_stats_path(self) -> str:
        return f"{self.root}/silver/{tables.CLEANING_STATS_TABLE}"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/logs/run_steps"

    @property
    def cube_path(self) -> str:
        return f"{self.root}/gold/{tables.CUBE_TABLE}"

    @property
    def version_log_path(self) -> str:
        return f"{self.root}/logs/versions"


def run_concurrently(tasks: list, max_workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads; their results, or the first failure raised.

    Each task is its own Spark job (one month's bronze write, one mart's
    write); submitting them together lets the scheduler fill idle executors
    with the next job instead of waiting for the slowest task of each.
    """
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]


def publish(spark: SparkSession, lake: Lake, staged: list[versions.Version], run_id: int | None = None) -> None:
    """Switch the lake's tables to their new versions."""
    tables.ensure_database(spark, lake.database)
    versions.publish(spark, lake.database, lake.version_log_path, staged, run_id)


def silver_column_order(columns: list[str]) -> list[str]:
    """Clean-table column order: trip columns, minutes, calendar parts, then bronze lineage."""
    derived = [cleaning.DURATION_COLUMN, *cleaning.ENRICH_COLUMNS]
    body = [c for c in columns if c not in derived and c not in SILVER_LINEAGE]
    return body + [c for c in derived if c in columns] + [c for c in SILVER_LINEAGE if c in columns]


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """The clean table with its columns in their natural order (partition columns in place)."""
    table = spark.table(tables.qualified(lake.database, tables.SILVER_TABLE))
    return table.select(*silver_column_order(table.columns))


# Bronze.

@dataclass
class BronzeResult:
    inventory: DataFrame
    loaded: list[tuple[int, int]]
    skipped: list[tuple[int, int]]


def bronze_job(
    spark: SparkSession,
    lake: Lake,
    source_uri: str,
    year: int = DEFAULT_YEAR,
    months: tuple[int, ...] | list[int] = DEFAULT_MONTHS,
    run_time: _dt.datetime | None = None,
) -> BronzeResult:
    """Load the requested months into bronze and return the inventory of all bronze tables.

    Missing months are skipped and reported; no month at all raises. Each
    month overwrites only its own table and folder, so a reload never
    doubles rows and leaves the other months alone.
    """
    scan = scan_periods(spark, source_uri, year, months)
    stamp = run_time or _dt.datetime.now()
    staged = run_concurrently([
        (lambda y=y, m=m, frame=frame: versions.stage(
            stamp_lineage(frame, period_file_name(y, m), stamp), bronze_table_name(y, m), lake.bronze_path(y, m), source_uri))
        for (y, m), frame in scan.frames.items()
    ])
    publish(spark, lake, staged)
    if scan.skipped:
        log.warning("bronze skipped months without a file: %s", scan.skipped)
    inventory = tables.table_inventory(spark, lake.database, tables.BRONZE_PREFIX)
    return BronzeResult(inventory, scan.loaded, scan.skipped)


# Silver.

@dataclass
class SilverResult:
    table: DataFrame
    records_before: int
    records_after: int
    report: DataFrame

    @property
    def records_removed(self) -> int:
        return self.records_before - self.records_after


def refine(bronze: DataFrame, rules: cleaning.QualityRules = cleaning.DEFAULT_RULES, run_time: _dt.datetime | None = None) -> DataFrame:
    """Contract, cleaning and enrichment of bronze rows, in clean-table column order."""
    enriched = cleaning.enrich_trips(cleaning.clean_trips(bronze, rules), run_time)
    return enriched.select(*silver_column_order(enriched.columns))


def _partition_folders(stored: DataFrame, folder: str) -> tuple[dict[str, str], int]:
    found = versions.partition_folders(stored, folder, PARTITION_COLUMNS)
    return {partition: path for partition, (path, _) in found.items()}, sum(n for _, n in found.values())


def write_silver(rows: DataFrame, lake: Lake, rebalance: bool = True, settings: str = "") -> tuple[int, int]:
    """Replace the clean table with ``rows``, partitioned by pickup year and month; returns stored and dropped rows.

    If ``rows`` has a ``rejection_rule``, those with a rule go to the quarantine
    table instead, written in the same pass.

    With ``rebalance`` (the default) the rows are shuffled by the partition
    columns first: each partition gets few, large files, and adaptive
    execution splits a partition that holds a large share of the rows
    across several tasks. Without it nothing is shuffled and every input
    task writes its rows straight into their partitions; because bronze
    keeps one folder per source month and nearly all of a month's pickups
    fall in that month, a task then writes one large file and a few small
    ones for late or stray pickups. That trades more small files for
    skipping the one shuffle of the whole clean data set.
    """
    spark, keys = rows.sparkSession, PARTITION_COLUMNS
    rule = cleaning.REJECTION_COLUMN
    divided = rule in rows.columns
    if divided:
        rows, keys = rows.withColumn("kept", F.col(rule).isNull()), ["kept", *keys]
    folder = versions.new_folder(lake.silver_path)
    (rows.hint("rebalance", *keys) if rebalance else rows).write.partitionBy(*keys).parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder)
    clean = stored.drop("kept", rule)
    by = ", ".join(PARTITION_COLUMNS)
    partitions, n = _partition_folders(stored.filter("kept") if divided else stored, f"{folder}/kept=true" if divided else folder)
    staged = [versions.Version(tables.SILVER_TABLE, folder, versions.column_list(clean, PARTITION_COLUMNS), by, partitions, settings=settings)]
    dropped = 0
    if divided:
        added = [cleaning.DURATION_COLUMN, *cleaning.ENRICH_COLUMNS, "kept"]
        staged.append(versions.Version(tables.QUARANTINE_TABLE, f"{folder}/kept=false", versions.column_list(stored.drop(*added)), settings=settings))
        dropped = stored.filter("not kept").count()
    publish(spark, lake, staged)
    return n, dropped


def silver_settings(rules: cleaning.QualityRules, quarantine: bool) -> str:
    return f"{rules}, quarantine={quarantine}"


def silver_job(
    spark: SparkSession,
    lake: Lake,
    rules: cleaning.QualityRules = cleaning.DEFAULT_RULES,
    run_id: int | None = None,
    run_time: _dt.datetime | None = None,
    rebalance: bool = True,
    quarantine: bool = False,
) -> SilverResult:
    """Build the clean table from all bronze months and append the run's quality report.

    Fails naming any missing contract column. The table is replaced in
    full (see ``write_silver``). The rows before and after cleaning are
    appended to the cleaning-stats history. With ``quarantine`` the rows cleaning drops
    are also stored, labelled with their first failed rule, in the
    ``quarantine`` table. Counts and report are taken from the stored rows, so
    tasks that ran twice do not change them.
    """
    when = run_time or _dt.datetime.now()
    bronze = tables.union_tables(spark, lake.database, tables.BRONZE_PREFIX)
    checked = cleaning.split_by_rule(bronze, rules) if quarantine else cleaning.clean_trips(bronze, rules)
    rows = cleaning.enrich_trips(checked, when)
    after_n, dropped = write_silver(rows.select(*silver_column_order(rows.columns)), lake, rebalance, silver_settings(rules, quarantine))
    before_n = after_n + dropped if quarantine else bronze.count()
    table = read_silver(spark, lake)
    report = quality.quality_report(table, run_id, when)
    report = spark.createDataFrame([report.first()], quality.QUALITY_REPORT_SCHEMA)
    stats_row = (run_id, when.isoformat(), before_n, after_n, before_n - after_n,
                 100.0 * (before_n - after_n) / before_n if before_n else 0.0)
    stats = spark.createDataFrame([stats_row], CLEANING_STATS_SCHEMA)
    run_concurrently([
        lambda: tables.write_table(report.coalesce(1), lake.database, tables.QUALITY_TABLE, lake.quality_path, mode="append"),
        lambda: tables.write_table(
            stats.coalesce(1), lake.database, tables.CLEANING_STATS_TABLE, lake.cleaning_stats_path, mode="append"
        ),
    ])
    log.info("silver kept %d of %d rows", after_n, before_n)
    return SilverResult(table, before_n, after_n, report)


# Gold.

@dataclass
class GoldResult:
    marts: dict[str, DataFrame]
    monthly_answer: DataFrame
    hourly_answer: DataFrame
    summary: DataFrame


def gold_settings(target_month: int, target_year: int | None = None) -> str:
    return f"target_month={target_month}, target_year={target_year}"


def _stage_gold(cube: DataFrame, lake: Lake, target_month: int, run_time: _dt.datetime | None, target_year: int | None = None) -> list[versions.Version]:
    """Store the trip cube and, from its stored rows, the five marts."""
    settings = gold_settings(target_month, target_year)
    staged = versions.stage(cube, tables.CUBE_TABLE, lake.cube_path, settings)
    stored = cube.sparkSession.read.schema(cube.schema).parquet(staged.location)
    built = marts.build_marts(stored, target_month, run_time or _dt.datetime.now(), target_year)
    return [staged, *run_concurrently([
        (lambda name=name, frame=frame: versions.stage(frame.coalesce(1), tables.GOLD_TABLES[name], lake.gold_path(name), settings))
        for name, frame in built.items()
    ])]


def gold_job(
    spark: SparkSession,
    lake: Lake,
    target_month: int = 5,
    run_time: _dt.datetime | None = None,
    target_year: int | None = None,
) -> GoldResult:
    """Write the five marts from one scan of the clean table and answer the business questions.

    The trip cube of every source file is stored first (one scan of the clean
    table), so the five mart writes read a few thousand rows instead of the
    clean table, and a month loaded later adds its own cube only.
    """
    silver = spark.table(tables.qualified(lake.database, tables.SILVER_TABLE))
    publish(spark, lake, _stage_gold(marts.trip_cube(silver, "source_file"), lake, target_month, run_time, target_year))
    stored = {name: spark.table(tables.qualified(lake.database, t)) for name, t in tables.GOLD_TABLES.items()}
    return GoldResult(
        marts=stored,
        monthly_answer=reports.answer_monthly_fare(stored["monthly"]),
        hourly_answer=reports.answer_hourly_passengers(stored["hourly"]),
        summary=reports.business_summary(stored["kpis"]),
    )


def attach_lake(spark: SparkSession, lake: Lake) -> list[str]:
    """Register a lake's stored tables in this session's catalog; returns the tables attached.

    For sessions whose catalog does not persist between processes. The
    version log names the current folders of all layers; the histories are
    attached where their folders hold data.
    """
    tables.ensure_database(spark, lake.database)
    present = [t.name for t in spark.catalog.listTables(lake.database) if not t.isTemporary]
    for name in present:
        stored = tables.table_location(spark, lake.database, name)
        if not stored.startswith(tables.plain_path(lake.root) + "/"):
            raise ValueError(f"{lake.database}.{name} is stored in {stored}, not in this lake; give the lake a database of its own")
    attached = []
    for name, found in versions.current(spark, lake.version_log_path).items():
        if name not in present:
            versions.show(spark, lake.database, found.version)
            attached.append(name)
    for name, path in ((tables.QUALITY_TABLE, lake.quality_path), (tables.CLEANING_STATS_TABLE, lake.cleaning_stats_path)):
        if name in present:
            continue
        try:
            spark.catalog.createTable(f"{lake.database}.{name}", path=path, source="parquet")
        except AnalysisException:  # nothing stored at that folder
            continue
        attached.append(name)
    return attached


def read_mart(spark: SparkSession, lake: Lake, mart: str) -> DataFrame:
    return spark.table(tables.qualified(lake.database, tables.GOLD_TABLES[mart]))


# Whole runs.

@dataclass
class RunResult:
    run_id: int
    completed: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    failed_layer: str | None = None
    error: str | None = None
    status: DataFrame | None = None

    @property
    def succeeded(self) -> bool:
        return self.failed_layer is None


def layers_done_by_last_run(spark: SparkSession, lake: Lake) -> list[str]:
    """Layers to skip when resuming: the leading layers whose latest logged outcome is 'completed'.

    Applies only when the most recent run failed or broke off within a step, so a resumed
    run that fails again still skips what earlier runs finished. A layer is
    skipped only if it finished after the one before it. Only one
    row per layer (its latest event) and the latest run's failure flag reach
    the driver.
    """
    runlog = RunLog(spark, lake.run_log_path)
    try:
        steps = runlog.read().withColumn("event_time", F.col("timestamp").try_cast("timestamp_ntz"))
        order = F.struct(F.col("event_time"), F.when(F.col("status") == "started", 0).otherwise(1))
        latest_run = steps.agg(F.max_by("run_id", order).alias("run_id"))
        broken = F.bool_or(F.col("status") == "failed") | (F.max_by("status", order) == "started")
        failed = bool(steps.join(latest_run, "run_id").agg(broken).first()[0])
        latest = {r.layer: r for r in steps.groupBy("layer").agg(F.max_by("status", order).alias("status"), F.max("event_time").alias("time")).collect()}
    except AnalysisException:  # no log yet: nothing to resume
        return []
    if not failed:
        return []
    done: list[str] = []
    for layer in LAYERS:
        step = latest.get(layer)
        if step is None or step.status != "completed" or (done and step.time < latest[done[-1]].time):
            break
        done.append(layer)
    return done


def run_layers(
    spark: SparkSession,
    lake: Lake,
    source_uri: str,
    year: int = DEFAULT_YEAR,
    months: tuple[int, ...] | list[int] = DEFAULT_MONTHS,
    run_bronze: bool = True,
    run_silver: bool = True,
    run_gold: bool = True,
    validate: bool = True,
    strict: bool = False,
    resume: bool = False,
    rules: cleaning.QualityRules = cleaning.DEFAULT_RULES,
    target_month: int = 5,
    run_id: int | None = None,
    run_time: _dt.datetime | None = None,
    silver_rebalance: bool = True,
    quarantine: bool = False,
) -> RunResult:
    """Run bronze, silver and gold in order, logging every step.

    Each layer logs 'started' and then 'completed' or 'failed' with its
    duration, each saved at once, so a run that breaks off can be resumed. The
    run stops at the first failed layer. With ``validate`` the layer status is checked after each
    layer (advisory unless ``strict``). With ``resume`` the layers completed
    by a previous failed run are skipped, up to the first one that had other
    settings (source, cleaning rules, target month). Every write replaces its table, so
    a rerun never duplicates data. ``silver_rebalance`` chooses the clean
    table's write layout (see ``write_silver``) and ``quarantine`` keeps the
    dropped rows (see ``silver_job``).
    """
    runlog = RunLog(spark, lake.run_log_path, run_id)
    result = RunResult(run_id=runlog.run_id)
    done = layers_done_by_last_run(spark, lake) if resume else []
    if done and not all(tables.table_exists(spark, lake.database, bronze_table_name(y, m)) for y, m in scan_periods(spark, source_uri, year, months).frames):
        done = []  # a requested month was never loaded
    if done:
        made = versions.current(spark, lake.version_log_path)
        wanted = {
            "bronze": ([bronze_table_name(year, m) for m in months], source_uri),
            "silver": ([tables.SILVER_TABLE], silver_settings(rules, quarantine)),
            "gold": (list(tables.GOLD_TABLES.values()), gold_settings(target_month)),
        }
        same = [all(made[n].settings == {settings} for n in names if n in made) for names, settings in map(wanted.get, done)]
        done = done[:(*same, False).index(False)]  # what was made with other settings is made again
    enabled = {"bronze": run_bronze, "silver": run_silver, "gold": run_gold}
    jobs = {
        "bronze": lambda: bronze_job(spark, lake, source_uri, year, months, run_time),
        "silver": lambda: silver_job(spark, lake, rules, runlog.run_id, run_time, silver_rebalance, quarantine),
        "gold": lambda: gold_job(spark, lake, target_month, run_time),
    }
    for layer in LAYERS:
        if not enabled[layer] or layer in done:
            result.skipped.append(layer)
            continue
        try:
            with runlog.step(layer):
                jobs[layer]()
                if validate:
                    row = tables.layer_status(spark, lake.database, layers=(layer,)).first()
                    if row is not None and row.status != "valid":
                        message = f"{layer} layer is {row.status} after loading"
                        if strict:
                            raise RuntimeError(message)
                        log.warning(message)
        except Exception as exc:
            result.failed_layer, result.error = layer, f"{type(exc).__name__}: {exc}"
            log.error("run %s stopped at %s: %s", runlog.run_id, layer, exc)
            break
        result.completed.append(layer)
    result.status = tables.layer_status(spark, lake.database)
    return result


# Loading one month.

def _check_fit(silver: DataFrame, fresh: DataFrame) -> None:
    """Raise if a column of ``fresh`` needs another type than the clean table has; missing and new columns are fine."""
    stored = dict(silver.dtypes)
    united = silver.unionByName(fresh, allowMissingColumns=True).dtypes
    # Spark would read text as numbers only while the rows are written
    drifted = [c for c, kind in [*united, *(f for f in fresh.dtypes if f[1] == "string")] if stored.get(c, kind) != kind]
    if drifted:
        raise ValueError(f"the clean table does not fit columns {drifted} of the new file; run the silver job in full")


def _stage_bronze_month(spark: SparkSession, lake: Lake, source_uri: str, year: int, month: int, rules: cleaning.QualityRules, when: _dt.datetime) -> versions.Version:
    """Store a month's file once it is known to have the contract columns and to fit the clean table."""
    frame = scan_periods(spark, source_uri, year, [month]).frames[(year, month)]
    stamped = stamp_lineage(frame, period_file_name(year, month), when)
    _check_fit(spark.table(tables.qualified(lake.database, tables.SILVER_TABLE)), refine(stamped, rules, when))
    return versions.stage(stamped, bronze_table_name(year, month), lake.bronze_path(year, month), source_uri)


def _stage_silver_month(
    spark: SparkSession, lake: Lake, bronze: versions.Version, file_name: str, rules: cleaning.QualityRules, when: _dt.datetime
) -> tuple[versions.Version, DataFrame]:
    """Store the pickup partitions that hold old or new rows of the file; also returns the file's stored new rows.

    Rows of a file may sit in several partitions (late and stray pickups).
    There the rows of other files are copied as they are; all other partitions stay untouched.
    """
    silver = spark.table(tables.qualified(lake.database, tables.SILVER_TABLE))
    fresh = refine(spark.read.parquet(bronze.location), rules, when)
    from_file = F.col("source_file").eqNullSafe(F.lit(file_name))
    touched = (
        silver.filter(from_file).select(*PARTITION_COLUMNS)
        .unionByName(fresh.select(*PARTITION_COLUMNS))
        .distinct()
        .collect()  # one row per calendar month touched by one file: bounded and small
    )
    in_touched = F.lit(False)
    for r in touched:
        in_touched |= (F.col("pickup_year") == r.pickup_year) & (F.col("pickup_month") == r.pickup_month)
    rows = silver.filter(in_touched & ~from_file).unionByName(fresh, allowMissingColumns=True)
    folder = versions.new_folder(lake.silver_path)
    rows.write.partitionBy(*PARTITION_COLUMNS).parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder)
    filled, _ = _partition_folders(stored, folder)
    emptied = {", ".join(f"{c}={r[c]}" for c in PARTITION_COLUMNS): None for r in touched}
    version = versions.Version(
        tables.SILVER_TABLE, folder, versions.column_list(rows, PARTITION_COLUMNS), ", ".join(PARTITION_COLUMNS), emptied | filled, whole=False,
        settings=silver_settings(rules, False))
    return version, stored.filter(from_file)


def reload_silver_month(
    spark: SparkSession,
    lake: Lake,
    source_uri: str,
    year: int = DEFAULT_YEAR,
    month: int = 2,
    rules: cleaning.QualityRules = cleaning.DEFAULT_RULES,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Replace one file's rows in the raw and clean tables and return the clean table; the marts stay (see ``load_month``)."""
    when = run_time or _dt.datetime.now()
    bronze = _stage_bronze_month(spark, lake, source_uri, year, month, rules, when)
    silver, _ = _stage_silver_month(spark, lake, bronze, period_file_name(year, month), rules, when)
    publish(spark, lake, [bronze, silver])
    return read_silver(spark, lake)


def _cube_of_other_files(spark: SparkSession, lake: Lake, file_name: str) -> DataFrame:
    """The stored trip cube without one file, or a new one if the clean table has changed since."""
    others = ~F.col("source_file").eqNullSafe(F.lit(file_name))
    made = versions.current(spark, lake.version_log_path)
    if tables.CUBE_TABLE in made and made[tables.CUBE_TABLE].at >= made[tables.SILVER_TABLE].at:
        return spark.table(tables.qualified(lake.database, tables.CUBE_TABLE)).filter(others)
    return marts.trip_cube(spark.table(tables.qualified(lake.database, tables.SILVER_TABLE)).filter(others), "source_file")


def load_month(
    spark: SparkSession,
    lake: Lake,
    source_uri: str,
    year: int = DEFAULT_YEAR,
    month: int = 2,
    rules: cleaning.QualityRules = cleaning.DEFAULT_RULES,
    target_month: int = 5,
    run_time: _dt.datetime | None = None,
) -> int:
    """Load a new or corrected month's file into a filled lake and refresh the marts; returns the run's id.

    All tables are stored aside and switched together at the end, so a run
    that fails changes nothing, and ``undo_run`` brings the earlier rows back.
    Each layer is logged. The clean table gains columns that only the new file
    has, and columns that the file lacks are NULL in its rows. A missing contract column or
    a changed type raises before anything is written. Loading a file twice
    changes nothing. The marts are built from the stored trip cube of the other
    files and the new rows alone.
    """
    when, file_name = run_time or _dt.datetime.now(), period_file_name(year, month)
    runlog = RunLog(spark, lake.run_log_path)
    with runlog.step("bronze"):
        bronze = _stage_bronze_month(spark, lake, source_uri, year, month, rules, when)
    with runlog.step("silver"):
        silver, fresh = _stage_silver_month(spark, lake, bronze, file_name, rules, when)
    with runlog.step("gold"):
        cube = _cube_of_other_files(spark, lake, file_name).unionByName(marts.trip_cube(fresh, "source_file"))
        publish(spark, lake, [bronze, silver, *_stage_gold(cube, lake, target_month, when)], runlog.run_id)
    return runlog.run_id


def undo_run(spark: SparkSession, lake: Lake, run_id: int) -> list[str]:
    """Bring back all tables that a ``load_month`` run changed as they were before it; returns their names."""
    return versions.undo(spark, lake.database, lake.version_log_path, run_id)
