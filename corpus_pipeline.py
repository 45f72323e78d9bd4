"""From raw documents to a tokenised training mix.

Each stage takes the documents that the previous one kept. ``run`` stores every
stage's result before the next one starts, so a lost executor or a failed
stage repeats no finished work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.llm.line_dedup import drop_repeated_lines
from triplake.llm.near_duplicates import keep_one_of_each
from triplake.llm.pieces import tokenize
from triplake.llm.quality_rules import keep_good_documents
from triplake.llm.source_mix import draw_mix
from triplake.session import materialize

STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("source mix", draw_mix),
    ("tokenisation", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns one row of token ids per drawn document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
