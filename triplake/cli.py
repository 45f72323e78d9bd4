"""Command line for the layer jobs, meant for ``spark-submit``.

    spark-submit --py-files triplake.zip triplake/__main__.py run --source s3a://bucket/landing --lake s3a://bucket/lake --months 1-5
    python -m triplake run --source ... --lake ... --skip bronze --resume --report s3a://bucket/reports/run
    python -m triplake load --source ... --lake ... --year 2023 --month 2
    python -m triplake undo --lake ... --run-id 1234

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings passed to ``spark-submit`` apply.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import fields

from pyspark.sql import SparkSession

from triplake.operators.cleaning import QualityRules
from triplake.plans.layers import Lake, attach_lake, load_month, run_layers, undo_run
from triplake.plans.reporting import analysis_report
from triplake.plans.settings import run_configured


def _months(text: str) -> list[int]:
    months: list[int] = []
    for part in text.split(","):
        if "-" in part:
            lo, hi = part.split("-")
            months.extend(range(int(lo), int(hi) + 1))
        else:
            months.append(int(part))
    return months


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="triplake")
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("run", "load"):
        cmd = commands.add_parser(name)
        cmd.add_argument("--source", required=True, help="folder holding yellow_tripdata_YYYY-MM.parquet files")
        cmd.add_argument("--lake", required=True, help="shared root folder of the lake")
        cmd.add_argument("--database", default="triplake")
        cmd.add_argument("--year", type=int, default=2023)
        cmd.add_argument("--target-month", type=int, default=5, help="month of the hourly mart")
        for rule in fields(QualityRules):
            cmd.add_argument(f"--{rule.name.replace('_', '-')}", type=type(rule.default), default=rule.default, help="inclusive bound of a cleaning rule")
    run = commands.choices["run"]
    run.add_argument("--months", type=_months, default=[1, 2, 3, 4, 5], help="for example 1-5 or 1,3,4")
    run.add_argument("--skip", default="", help="comma-separated layers to switch off")
    run.add_argument("--resume", action="store_true", help="skip layers a failed previous run finished")
    run.add_argument("--strict", action="store_true", help="fail a layer whose validation is not 'valid'")
    run.add_argument("--no-validate", action="store_true", help="do not check each layer after loading it")
    run.add_argument("--quarantine", action="store_true", help="keep the rows that cleaning drops in a table")
    run.add_argument("--settings", help="JSON document that sets everything else but source, lake and resume")
    run.add_argument("--report", help="folder for the analysis report document after a successful run")
    commands.choices["load"].add_argument("--month", type=int, required=True)
    undo = commands.add_parser("undo")
    undo.add_argument("--lake", required=True, help="shared root folder of the lake")
    undo.add_argument("--database", default="triplake")
    undo.add_argument("--run-id", type=int, required=True, help="load run whose changes are taken back")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"triplake-{args.command}").getOrCreate()
    lake = Lake(args.lake, args.database)
    attach_lake(spark, lake)
    if args.command == "undo":
        print(f"brought back: {', '.join(undo_run(spark, lake, args.run_id))}")
        return 0
    rules = QualityRules(**{rule.name: getattr(args, rule.name) for rule in fields(QualityRules)})
    if args.command == "load":
        run_id = load_month(spark, lake, args.source, args.year, args.month, rules, args.target_month)
        print(f"loaded by run {run_id}")
        return 0
    skip = {s.strip() for s in args.skip.split(",") if s.strip()}
    result = run_configured(spark, lake, args.source, args.settings, args.resume) if args.settings else run_layers(
        spark, lake, args.source, args.year, args.months,
        run_bronze="bronze" not in skip, run_silver="silver" not in skip, run_gold="gold" not in skip,
        validate=not args.no_validate, strict=args.strict, resume=args.resume, rules=rules,
        target_month=args.target_month, quarantine=args.quarantine,
    )
    result.status.show(truncate=False)
    if not result.succeeded:
        print(f"run {result.run_id} failed in {result.failed_layer}: {result.error}", file=sys.stderr)
        return 1
    if args.report:
        analysis_report(spark, lake, args.report)
    return 0
