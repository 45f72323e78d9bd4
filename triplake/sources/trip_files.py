"""Monthly trip source files: naming, scanning and lineage stamps.

Each monthly file is read on its own with the schema stored in it, then the
months are united by column name. A single multi-file read would fail when
a column changes type between months (a double in one file, a bigint in
another); reading per period and using ``unionByName`` widens the types and
matches names regardless of case.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.expressions import period_from_file_name

log = logging.getLogger(__name__)

DEFAULT_YEAR = 2023
DEFAULT_MONTHS = (1, 2, 3, 4, 5)

LINEAGE_COLUMNS = ["ingestion_timestamp", "source_file", "ingestion_year", "ingestion_month"]


def period_file_name(year: int, month: int) -> str:
    """Name of the source file of one month: 'yellow_tripdata_2023-01.parquet'."""
    return f"yellow_tripdata_{year:04d}-{month:02d}.parquet"


def bronze_table_name(year: int, month: int) -> str:
    """Name of the bronze table of one month: 'bronze_taxi_data_2023_01'."""
    return f"bronze_taxi_data_{year:04d}_{month:02d}"


@dataclass
class PeriodScan:
    """The months found and missed by a scan, with one frame per loaded month."""

    frames: dict[tuple[int, int], DataFrame] = field(default_factory=dict)
    skipped: list[tuple[int, int]] = field(default_factory=list)

    @property
    def loaded(self) -> list[tuple[int, int]]:
        return list(self.frames)


class NoSourceFilesError(FileNotFoundError):
    """Raised when none of the requested monthly files can be read."""


def read_period_file(spark: SparkSession, source_uri: str, year: int, month: int) -> DataFrame:
    """Read one month's file with its own stored schema (raises if it is missing)."""
    return spark.read.parquet(f"{source_uri.rstrip('/')}/{period_file_name(year, month)}")


def scan_periods(
    spark: SparkSession, source_uri: str, year: int = DEFAULT_YEAR, months: tuple[int, ...] | list[int] = DEFAULT_MONTHS
) -> PeriodScan:
    """Open every requested monthly file that exists; report the ones missing.

    Raises ``NoSourceFilesError`` when no requested file can be read.
    """
    scan = PeriodScan()
    for month in months:
        try:
            scan.frames[(year, month)] = read_period_file(spark, source_uri, year, month)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc).lower():
                raise
            log.warning("no source file for %04d-%02d; month skipped", year, month)
            scan.skipped.append((year, month))
    if not scan.frames:
        raise NoSourceFilesError(
            f"no source file found under {source_uri} for {year} months {list(months)}"
        )
    return scan


def scan_period_files(
    spark: SparkSession, source_uri: str, year: int = DEFAULT_YEAR, months: tuple[int, ...] | list[int] = DEFAULT_MONTHS
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """All rows of the requested monthly files plus ``source_file``, and the months skipped.

    Values and types are as stored; months are united by column name, so a
    column missing from one month is NULL there.
    """
    scan = scan_periods(spark, source_uri, year, months)
    united = None
    for (y, m), frame in scan.frames.items():
        part = frame.withColumn("source_file", F.lit(period_file_name(y, m)))
        united = part if united is None else united.unionByName(part, allowMissingColumns=True)
    return united, scan.skipped


def stamp_lineage(df: DataFrame, file_name: str | None = None, run_time: _dt.datetime | None = None) -> DataFrame:
    """Add ingestion time, source file and the file's year and month to every row.

    ``file_name`` names the source file of all rows; when it is omitted the
    rows' own ``source_file`` column is used. The year and month come from
    the file name, not from the trip's pickup. The four lineage columns go
    last, in a fixed order.
    """
    stamp = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    source = F.lit(file_name) if file_name is not None else F.col("source_file")
    year, month = period_from_file_name(source)
    body = [c for c in df.columns if c not in LINEAGE_COLUMNS]
    return df.select(
        *body,
        stamp.alias("ingestion_timestamp"),
        source.alias("source_file"),
        year.alias("ingestion_year"),
        month.alias("ingestion_month"),
    )


def stamped_periods(
    spark: SparkSession,
    source_uri: str,
    year: int = DEFAULT_YEAR,
    months: tuple[int, ...] | list[int] = DEFAULT_MONTHS,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Rows of the requested monthly files, each stamped with its own file's lineage."""
    scan = scan_periods(spark, source_uri, year, months)
    stamp = run_time or _dt.datetime.now()
    united = None
    for (y, m), frame in scan.frames.items():
        part = stamp_lineage(frame, period_file_name(y, m), stamp)
        united = part if united is None else united.unionByName(part, allowMissingColumns=True)
    return united
