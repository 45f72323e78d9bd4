"""Cut rows into shards of equal bytes by histogram sort.

Exact byte counts below candidate key boundaries are taken across all
partitions. Only the key ranges that hold a wanted cut are counted again, in
finer steps, until each cut is close enough. The rows then move once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.session import materialize

KEY_BITS, STEP_BITS = 63, 9
ROWS_PER_CELL = 1_000_000  # rows that are numbered together


def find_splitters(keyed: DataFrame, shards: int, tolerance: float = 1e-3) -> list[int]:
    """The ``shards - 1`` ascending key boundaries that cut ``keyed`` (``key``, ``size``) into equal bytes.

    Keys are longs from 0 to 2**63 - 1. A boundary is settled once it lies
    within ``tolerance`` of a shard's bytes, or once one row or one key is
    all that is left to divide. Each pass returns at most 512 counts per open cut.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    wanted = [total * j / shards for j in range(1, shards)]
    if not total:
        return [0] * len(wanted)
    cuts: list[int | None] = [None] * len(wanted)
    ranges = {0: 0}  # open ranges of the key at the current width: prefix to the bytes below it
    width = KEY_BITS
    while None in cuts:
        step = min(STEP_BITS, width)
        fine = F.shiftright("key", width - step)
        rows = keyed if width == KEY_BITS else keyed.filter(F.shiftright("key", width).isin(list(ranges)))
        counts = rows.groupBy(fine.alias("bin")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
        width -= step
        by_range: dict[int, list] = {}
        for r in sorted(counts):
            by_range.setdefault(r.bin >> step, []).append(r)
        opened = {}
        for prefix, below in ranges.items():
            for r in by_range[prefix]:
                for j, want in enumerate(wanted):
                    if cuts[j] is None and below <= want <= below + r.bytes:
                        off = min(want - below, below + r.bytes - want)
                        if width == 0 or r.rows == 1 or off <= tolerance * total / shards:
                            cuts[j] = (r.bin + (want - below > below + r.bytes - want)) << width
                        else:
                            opened[r.bin] = below
                below += r.bytes
        ranges = opened
    return [min(c, (1 << KEY_BITS) - 1) for c in cuts]


def shard_by_bytes(rows: DataFrame, shards: int, tolerance: float = 1e-3) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 inside the shard) to every row.

    ``rows`` needs ``key`` (long, not negative), ``size`` and ``doc_id`` and is
    read several times, so store it first. All other columns pass through.
    Identical keys stay in one shard. Slots follow the key inside cells of
    about a million rows, so no task ever sorts a whole large shard.
    """
    cuts = find_splitters(rows.select("key", "size"), shards, tolerance)
    cells = math.ceil(rows.count() / shards / ROWS_PER_CELL) or 1
    placed = rows.withColumns({
        "shard": F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cut: cut <= F.col("key"))),
        "cell": F.pmod(F.xxhash64("doc_id"), F.lit(cells)).cast("int"),
    })
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "cell").orderBy("key", "doc_id")
    return placed.join(starts, ["shard", "cell"]).withColumn(
        "slot", (F.col("start") + F.row_number().over(inside) - 1).cast("long")).drop("cell", "start")


def document_keys(docs: DataFrame) -> DataFrame:
    """Id, size, checksum and sort key of every document.

    The key orders by text hash and then by id hash: equal texts lie side by
    side, and a text with very many copies can still be cut. A null text
    counts as empty; every row costs 16 bytes beside its text.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), 32) + F.shiftrightunsigned(F.xxhash64("doc_id"), 32)).alias("key"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes."""
    keyed = materialize(document_keys(spark.read.parquet(f"{data_dir}/documents.parquet")), "shard-keys")
    return shard_by_bytes(keyed, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
