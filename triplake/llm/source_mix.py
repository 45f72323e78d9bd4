"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight; the
smallest keys of a source form a weighted sample without replacement. Whole
passes over a source come first, and the sample fills what is left of its
word budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.words import document_key, words
from triplake.session import materialize

WEIGHTS = (3, 1, 2)  # share weights dealt to the sources in name order, repeating
ROWS_PER_BIN = 100_000  # rows of one source that are sorted together


def source_targets(sized: DataFrame, share: float = 1.5, weights: tuple[int, ...] = WEIGHTS, cap: float = 2.0) -> DataFrame:
    """Word budget per source: ``share`` of all words by weight, none above ``cap`` times its own size.

    The excess of capped sources goes to the others by weight. With the
    sources in order of cap over weight, the common level is the highest one
    reached when the capped sources before a row are paid first. The windows
    run over one row per source.
    """
    everywhere = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_id")
    total = Window.partitionBy()
    per = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    per = per.withColumn("source_id", F.row_number().over(everywhere))
    per = per.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") - 1) % len(weights) + 1))
    per = per.withColumns({"most": cap * F.col("source_size"), "room": cap * F.col("source_size") / F.col("w")})
    before = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("w").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    per = per.withColumn("level", (share * F.sum("source_size").over(total) - before) / rest)
    per = per.withColumn("target", F.least("most", F.max("level").over(total) * F.col("w")))
    return per.select("source", "source_id", "source_size", "target", F.ceil(F.col("rows") / ROWS_PER_BIN).alias("bins"))


def sampling_key(weight: Column, seed: int, *identity: Column) -> Column:
    """Exponential variate over the weight, the same for the same row in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.greatest(weight, F.lit(1e-6))


def mix_sources(sized: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """Words taken from each document: ``size`` times the passes that include it.

    ``sized`` needs ``doc_id``, ``source`` (null is a source of its own),
    ``size`` and ``weight``; it is read twice, so store it first. Other columns
    are dropped. Each source ends within half a document of its target. Equal
    keys (repeated rows) are ordered by id and size, and rows that still tie
    are interchangeable. The running sum is built from sums of key ranges, so
    a source holding most rows is spread over many tasks.
    """
    targets = source_targets(sized, **shares)
    rows = sized.select("doc_id", "source", "size", sampling_key(F.col("weight"), seed, F.col("doc_id")).alias("key"))
    rows = rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * F.col("bins")))
    rows = materialize(rows, "mix-rows")
    bins = rows.groupBy("source_id", "bin").agg(F.sum("size").alias("bin_size"))
    ahead = Window.partitionBy("source_id").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select("source_id", "bin", F.coalesce(F.sum("bin_size").over(ahead), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("source_id", "bin").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(bins, ["source_id", "bin"]).withColumn("reached", F.col("ahead") + F.sum("size").over(inside))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("passes", passes)
    left = F.col("target") - F.col("passes") * F.col("source_size")
    extra = (F.col("reached") - F.col("size") / 2 <= left) & (left > 0)
    return rows.withColumn("passes", (F.col("passes") + extra.cast("int")).cast("int")).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("passes")).cast("long").alias("taken"), "passes")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Word count and quality weight (share of different words) per document; a null text has size 0."""
    sized = docs.select("doc_id", "source", words(F.col("text")).alias("w"))
    return sized.select("doc_id", "source", F.size("w").cast("long").alias("size"),
                        F.when(F.size("w") > 0, F.size(F.array_distinct("w")) / F.size("w")).otherwise(1.0).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(materialize(document_sizes(docs), "sizes"))


def draw_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns unchanged.

    Documents without a word carry nothing to train on and are left out.
    Rows that share a ``doc_id`` are taken by that id's smallest pass count.
    """
    sizes = materialize(document_sizes(docs.withColumn("doc_id", document_key())), "sizes")
    passes = mix_sources(sizes).filter("taken > 0").groupBy(F.col("doc_id").alias("_key")).agg(F.min("passes").alias("_passes"))
    drawn = docs.withColumn("_key", document_key()).join(passes, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_passes")))
    return drawn.select(*docs.columns)
