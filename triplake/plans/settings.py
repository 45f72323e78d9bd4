"""Whole runs described by one settings document.

The document is JSON; every entry is optional and defaults to what
``run_layers`` does:

    {"year": 2023, "months": [1, 2, 3],
     "layers": {"bronze": true, "silver": true, "gold": true},
     "validate": true, "quarantine": true, "target_month": 5,
     "limits": {"passenger_count": {"min": 1, "max": 6},
                "total_amount": {"min": 0, "max": 500},
                "trip_duration_minutes": {"min": 1, "max": 240}}}
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators.cleaning import QualityRules
from triplake.operators.runlog import LAYERS
from triplake.plans.layers import Lake, RunResult, read_silver, run_layers
from triplake.sources import tables

#: Fields of ``QualityRules`` by the column that they limit.
LIMITS = {"passenger_count": "passenger", "total_amount": "amount", "trip_duration_minutes": "duration"}
PLAIN = {"year": int, "months": list, "validate": bool, "strict": bool, "quarantine": bool, "target_month": int}


def _check(found: dict, known: list[str], where: str) -> None:
    unknown = sorted(set(found) - set(known))
    if unknown:
        raise ValueError(f"unknown settings in {where}: {', '.join(unknown)}")


def run_arguments(document: dict) -> dict:
    """Arguments of ``run_layers`` for a settings document; unknown names and wrong kinds of values raise ``ValueError``."""
    _check(document, [*PLAIN, "layers", "limits"], "the document")
    layers, limits = document.get("layers", {}), document.get("limits", {})
    _check(layers, LAYERS, "layers")
    _check(limits, list(LIMITS), "limits")
    arguments = {name: document[name] for name in PLAIN if name in document}
    wrong = [name for name, value in arguments.items() if type(value) is not PLAIN[name]]
    wrong += [name for name, value in layers.items() if type(value) is not bool]
    bounds = {}
    for column, ends in limits.items():
        _check(ends, ["min", "max"], f"limits of {column}")
        for end, value in ends.items():
            bounds[f"{LIMITS[column]}_{end}"] = value
            wrong += [f"{column} {end}"] if type(value) not in (int, float) else []
    if wrong:
        raise ValueError(f"wrong kind of value for {', '.join(wrong)}")
    return arguments | {f"run_{layer}": on for layer, on in layers.items()} | {"rules": QualityRules(**bounds)}


def run_configured(spark: SparkSession, lake: Lake, source_uri: str, settings_uri: str, resume: bool = False) -> RunResult:
    """Run the layers as the settings document at ``settings_uri`` says."""
    text = spark.read.text(settings_uri, wholetext=True).first()
    return run_layers(spark, lake, source_uri, resume=resume, **run_arguments(json.loads(text.value)))


def rows_by_outcome(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per source file: rows in the raw tables, in the clean table and in quarantine."""
    raw = tables.union_tables(spark, lake.database)
    outcomes = [(raw, "loaded_rows"), (read_silver(spark, lake), "kept_rows")]
    if tables.table_exists(spark, lake.database, tables.QUARANTINE_TABLE):
        outcomes.append((spark.table(tables.qualified(lake.database, tables.QUARANTINE_TABLE)), "quarantined_rows"))
    counts = None
    for rows, name in outcomes:
        part = rows.groupBy("source_file").agg(F.count("*").alias("n")).withColumn("outcome", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    names = ["loaded_rows", "kept_rows", "quarantined_rows"]
    return counts.groupBy("source_file").agg(*(F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("n"))), F.lit(0)).alias(name) for name in names))
