"""Connected groups of similar items, found through shared buckets without listing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.session import materialize

BLOCK = 2000  # members of one bucket that are compared in one task
PACK = 50_000  # members of small buckets that share one task

SLOTS = 1 << 24  # bits of the map that a join is narrowed by: 512 rows of 4 KB at most

#: Scores row by row how close two equally long stacks of signatures (bytes) are; minus infinity rules a pair out.
Closeness = Callable[[np.ndarray, np.ndarray], np.ndarray]


def marked(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``_possible``: false only if ``column`` is surely not in ``wanted`` (its only column); no shuffle of ``rows``.

    The wanted values set bits of a map of fixed size, which is broadcast. Different values can share a bit.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS)) + 1
    bits = wanted.select(slot(F.col(wanted.columns[0])).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    at = F.bitmap_bit_position(slot(F.col(column)))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(slot(F.col(column))) == F.col("_page"), "left")
    is_set = F.col(column).isNotNull() & (F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1)
    return found.withColumn("_possible", F.coalesce(is_set, F.lit(False))).drop("_page", "_bits")


def possible(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` less most of those whose ``column`` is not in ``wanted``; a join must follow to drop the others."""
    return marked(rows, column, wanted).filter("_possible").drop("_possible")


def without(rows: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is not in ``gone`` (stored, its only column); only rows that may be in it are shuffled."""
    rows = marked(rows, column, gone)
    return rows.filter("not _possible").union(rows.filter("_possible").join(gone, column, "left_anti").select(*rows.columns)).drop("_possible")


def _toward_smallest(pairs: DataFrame) -> DataFrame:
    """Every ``far`` end of a ``near`` node with the node's smallest neighbour, itself included."""
    least = pairs.groupBy("near").agg(F.min("far").alias("least"))
    return pairs.join(least, "near").withColumn("least", F.least("near", "least"))


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``root``) for every ``id`` that a link joins to a smaller one.

    ``links`` has columns ``a`` and ``b``; repeated, reversed and self links are
    fine. Alternates hanging larger and smaller neighbours on each node's
    smallest one, which ends in one star per component after few passes, and
    stores every pass so that a lost executor repeats none.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("far"), F.least("a", "b").alias("near")).distinct()
    edges, state = materialize(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("far", "near").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("far").alias("id"), F.col("near").alias("root"))
        state = now
        both = edges.select("near", "far").union(edges.select(F.col("far").alias("near"), F.col("near").alias("far")))
        large = _toward_smallest(both).filter("far > near").select("far", F.col("least").alias("near")).distinct()
        flipped = large.select(F.col("far").alias("near"), F.col("near").alias("far"))
        small = _toward_smallest(flipped)
        small = small.select("far", F.col("least").alias("near")).union(small.select(F.col("near").alias("far"), F.col("least").alias("near")))
        edges = materialize(small.filter("far != near").distinct(), "links")


def signature_matrix(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)


def _keep_close(pairs: DataFrame, items: DataFrame, closeness: Closeness) -> DataFrame:
    """The pairs ``a``, ``b`` that their signatures do not rule out."""
    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield part.loc[closeness(signature_matrix(part["sa"]), signature_matrix(part["sb"])) > -np.inf, ["a", "b"]]

    signed = pairs.join(items.select(F.col("id").alias("a"), F.col("signature").alias("sa")), "a")
    signed = signed.join(items.select(F.col("id").alias("b"), F.col("signature").alias("sb")), "b")
    return signed.mapInPandas(compare, pairs.select("a", "b").schema)


def in_cells(rows: DataFrame, key: str) -> DataFrame:
    """Copies of ``rows`` in a ``cell`` for every two of the ``blocks`` that a value of ``key`` is split into.

    Two rows with the same key always meet in a cell, and no cell holds more than two blocks.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    return spread.withColumn("cell", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))).drop("own", "other", "blocks")


def _across_components(members: DataFrame, closeness: Closeness, most: int | None) -> DataFrame:
    """Pairs that share a bucket but no component yet: all of them, or for each member the ``most`` closest."""
    spread = in_cells(members.withColumn("blocks", F.ceil(F.col("n") / BLOCK)), "bucket")
    packs = max(1, spread.count() // PACK)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("cell", kind="stable")
        cells, roots, ids, signatures = part["cell"].to_numpy(), part["root"].to_numpy(), part["id"].to_numpy(), signature_matrix(part["signature"])
        ends = np.append(np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(cells))
        left, right, start = [], [], 0
        for end in ends:
            for i in range(start, end):
                other = np.arange(start if most else i + 1, end)
                other = other[roots[other] != roots[i]]
                if len(other):
                    score = closeness(signatures[i:i + 1], signatures[other])
                    best = np.argsort(-score, kind="stable")[:most] if most else slice(None)
                    other = other[best][score[best] > -np.inf]
                    left.extend([ids[i]] * len(other))
                    right.extend(ids[other])
            start = end
        pairs = pd.DataFrame({"a": left, "b": right})
        return pairs.assign(a=pairs.min(axis=1), b=pairs.max(axis=1)).drop_duplicates() if left else pairs

    kind = dict(members.dtypes)["id"]
    pack = F.pmod("cell", F.lit(packs)).alias("pack")
    return spread.select("cell", "id", "root", "signature", pack).groupBy("pack").applyInPandas(compare, f"a {kind}, b {kind}").distinct()


def _chained(members: DataFrame, close: DataFrame) -> DataFrame:
    """One row for each id in ``close`` pairs, with a ``chain`` that is equal for all that buckets lead to from one another."""
    ids = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    members = members.join(ids, "id", "left_semi")
    heads = members.groupBy("bucket").agg(F.min("id").alias("b"))
    chains = connected(members.select("bucket", F.col("id").alias("a")).join(heads, "bucket").select("a", "b"))
    return members.select("id", "root", "signature").dropDuplicates(["id"]).join(chains.withColumnRenamed("root", "chain"), "id", "left").withColumn(
        "chain", F.coalesce("chain", "id"))


def similar_groups(items: DataFrame, closeness: Closeness, confirm: Callable[[DataFrame], DataFrame],
                   link: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Group similar items: ``root`` is the smallest id that links reach from ``id``; items without links are left out.

    ``items`` (stored, unique ``id``) has a binary ``signature`` and an array
    ``buckets``; only items that share a bucket are compared. ``closeness``
    sorts pairs out by signature and ``confirm`` returns the truly similar ones
    of the pairs ``a``, ``b``.

    First every member is compared with one hub per bucket, the member that
    shares the most buckets with others. That joins the copies of one original
    in a number of comparisons that grows with the group, not its square. Members still
    in different components are then compared with their two closest
    partners, and at last with all that are left. ``link`` does this last step
    without a list of pairs: from rows ``id``, ``root``, ``signature`` and
    ``chain`` it returns links ``a``, ``b`` that join the components of a chain.
    """
    placed = items.select("id", F.explode("buckets").alias("bucket"))
    shared = materialize(placed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "shared-buckets")
    members = materialize(possible(placed, "bucket", shared.select("bucket")).join(shared, "bucket"), "buckets")
    ids = members.select("id").distinct()
    items = materialize(possible(items.select("id", "signature"), "id", ids).join(ids, "id", "left_semi"), "items")
    central = members.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = members.join(central, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id"))["id"].alias("hub"))
    pairs = members.join(hubs, "bucket").filter("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    tried = materialize(_keep_close(pairs, items, closeness), "pairs")
    found = connected(materialize(confirm(tried), "similar"))
    for most in (2, None):
        rooted = members.join(found, "id", "left").withColumn("root", F.coalesce("root", "id"))
        split = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
        rest = materialize(rooted.join(split.select("bucket"), "bucket").join(items, "id"), "open-buckets")
        if link and most is None:
            more = link(_chained(rest, close))
        else:
            close = materialize(_across_components(rest, closeness, most), "pairs")
            if close.isEmpty():
                break
            pairs = materialize(close.join(tried, ["a", "b"], "left_anti"), "pairs")
            tried, more = tried.union(pairs), confirm(pairs)
        more = materialize(more, "similar")
        found = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")).union(more.select("a", "b")))
    return found
