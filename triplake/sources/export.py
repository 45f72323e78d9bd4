"""Nested report documents: assembling small report tables into one JSON record.

Each section is a small report (a few to a few dozen rows). The sections are
stacked into one frame of JSON-encoded rows, reduced by a single global
aggregate into one row, and decoded back into typed, nested columns, so the
document is built without any join and without collecting rows to the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def assemble_document(
    sections: dict[str, DataFrame], single: set[str] | None = None, extra: dict[str, Column] | None = None
) -> DataFrame:
    """One row with a column per section holding that section's rows in order.

    A section named in ``single`` is one row and becomes a struct; the
    others become arrays of structs in the order their frames are sorted
    in. ``extra`` adds scalar columns (such as the report time).
    """
    single = single or set()
    stacked = None
    for name, frame in sections.items():
        part = frame.select(
            F.lit(name).alias("section"),
            F.monotonically_increasing_id().alias("position"),
            F.to_json(F.struct(*[F.col(c) for c in frame.columns])).alias("row"),
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    per_section = stacked.groupBy("section").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "row"))), lambda x: x["row"]
        ).alias("rows")
    )
    one_row = per_section.agg(
        *[F.first(F.when(F.col("section") == name, F.col("rows")), ignorenulls=True).alias(name) for name in sections]
    )
    columns = []
    for name, frame in sections.items():
        row_type = T.StructType(frame.schema.fields)
        decoded = F.transform(F.coalesce(F.col(name), F.array().cast("array<string>")), lambda s: F.from_json(s, row_type))
        columns.append((F.try_element_at(decoded, F.lit(1)) if name in single else decoded).alias(name))
    for name, value in (extra or {}).items():
        columns.append(value.alias(name))
    return one_row.select(*columns)


def write_document(document: DataFrame, path: str) -> DataFrame:
    """Save a one-row document as a single JSON file folder, replacing it, and read it back."""
    document.coalesce(1).write.mode("overwrite").json(path)
    return document.sparkSession.read.schema(document.schema).json(path)
