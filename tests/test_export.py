"""Report documents: sections keep their order and types; empty sections stay present."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from triplake.sources.export import assemble_document, write_document


def test_sections_nest_in_order(spark, scratch):
    months = spark.createDataFrame([(m, f"m{m}", m * 1.5) for m in (3, 1, 2)], "month int, name string, value double").orderBy("month")
    hours = spark.createDataFrame([], "hour int, label string")
    summary = months.agg(F.count(F.lit(1)).alias("months"), F.max("value").alias("top"))
    doc = assemble_document(
        {"months": months, "hours": hours, "summary": summary},
        single={"summary"},
        extra={"made_at": F.lit(dt.datetime(2024, 1, 2, 3, 4, 5))},
    )
    row = doc.collect()[0]
    assert [m.month for m in row.months] == [1, 2, 3] and row.months[1].name == "m2"
    assert row.hours == [] and row.summary.months == 3 and row.summary.top == 4.5
    assert dict(doc.dtypes)["months"] == "array<struct<month:int,name:string,value:double>>"
    saved = write_document(doc, f"{scratch}/doc")
    assert saved.collect()[0].months == row.months
    files = [f for f in os.listdir(f"{scratch}/doc") if f.endswith(".json")]
    assert len(files) == 1
    with open(f"{scratch}/doc/{files[0]}") as fh:
        assert json.loads(fh.readline())["summary"]["months"] == 3
