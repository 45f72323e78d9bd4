"""Trie of conversations: which ones start alike, and how many words their common beginnings would save.

Every distinct sequence of first turns is a node. Conversations are reduced to
paths, one 20-byte token per turn, and equal paths to one row. The paths are
dealt out in sorted ranges. Each task turns blocks of its range into padded
matrices of turn numbers, marks where nodes start and adds up every depth. All figures of
a node are sums over its paths, so nodes that a border cuts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.words import NOT_SPACE
from triplake.session import materialize

TOKEN = np.dtype([("turn", "S16"), ("words", ">u4")])
CELLS = 4_000_000  # turns in one padded matrix
NEARBY = 1 << 16  # neighbouring conversation ids that are listed together
SALTS = 32  # copies of a node that has children in many tasks

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PARTIAL = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, parent_conv_id long, node binary, parent binary"
COLUMNS = [c.split()[0] for c in PARTIAL.split(", ")]
BORDER = ["shard", "first", "last"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``path``, the tokens of its turns in a row (a digest of role and text, and the number of words)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    token = F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(NOT_SPACE + "+"))), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", token.alias("token")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = F.transform(F.sort_array(F.collect_list("said")), lambda s: s["token"])
    return rows.filter("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(said, "")).alias("path"))


def _digest_ids(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per path with the digest of its comma-joined ids, read in order and never held as a whole."""
    path = state = None
    least = count = 0
    for part in parts:
        done = []
        for own, ids, first, n in zip(part["path"], part["ids"], part["first"], part["n"], strict=True):
            if own == path:
                state.update(b"," + ids.encode())
                count += n
                continue
            if state:
                done.append((path, least, count, state.hexdigest()))
            path, state, least, count = own, hashlib.sha256(ids.encode()), first, n
        yield pd.DataFrame(done, columns=["path", "conv_id", "n", "ends"])
    if state:
        yield pd.DataFrame([(path, least, count, state.hexdigest())], columns=["path", "conv_id", "n", "ends"])


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Every different ``path`` with its smallest ``conv_id``, number of conversations and digest of their ids (``ends``)."""
    near = paths.groupBy("path", F.expr(f"conv_id div {NEARBY}").alias("place")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    listed = near.select("path", "place", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"), F.col("ids")[0].alias("first"), F.size("ids").alias("n"))
    return listed.repartition("path").sortWithinPartitions("path", "first").mapInPandas(_digest_ids, "path binary, conv_id long, n long, ends string")


def _node_names(path: bytes) -> list[bytes]:
    """Digests that name all nodes on a path, from the root on."""
    digest = hashlib.blake2b(digest_size=16)
    names = [digest.digest()]
    for at in range(0, len(path), TOKEN.itemsize):
        digest.update(path[at:at + TOKEN.itemsize])
        names.append(digest.digest())
    return names


def block_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of some paths with the sums that these paths add to them.

    A row with ``n`` 0 is a neighbour that shows where nodes go on and adds
    nothing. Nodes on the first or last path can have more paths elsewhere and
    carry their name (``node``), and their children the name of their ``parent``.
    """
    lengths = rows["path"].str.len().to_numpy() // TOKEN.itemsize
    tokens = np.frombuffer(b"".join(rows["path"]), TOKEN)
    filled = np.arange(lengths.max()) < lengths[:, None]
    turns, words = np.zeros(filled.shape, np.int64), np.zeros(filled.shape, np.int64)
    turns[filled] = np.unique(tokens["turn"], return_inverse=True)[1] + 1
    words[filled] = tokens["words"]
    order = np.lexsort(turns.T[::-1]) if filled.shape[1] else np.arange(len(rows))
    rows, lengths, turns, words = rows.iloc[order], lengths[order], turns[order], words[order]
    n, ids, ends = rows["n"].to_numpy(), rows["conv_id"].to_numpy(), rows["ends"].to_numpy()
    real, last = n > 0, len(rows) - 1
    # from the first change in its row on, every column counts as changed
    changed = np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1)
    shared = np.append(-1, (~changed).sum(axis=1))  # turns that a path has in common with the one before
    leaf = real & np.append(shared[1:] < lengths[:-1], True)
    rest = words.sum(axis=1)  # words from a depth on
    fresh = real * (rest - np.where(np.arange(filled.shape[1]) < shared[:, None], words, 0).sum(axis=1))  # words of nodes that start here
    names = _node_names(rows["path"].iloc[0]), _node_names(rows["path"].iloc[-1])
    at, above, edge, found = np.arange(len(rows)), np.zeros(len(rows), np.int64), np.full(len(rows), -1), []
    for depth in range(filled.shape[1] + 1):
        at = at[lengths[at] >= depth]
        if depth > 1:
            rest = rest - words[:, depth - 2]
        starts = np.flatnonzero(shared[at] < depth)
        first = at[starts]
        node, parent, side = np.full(len(starts), None, object), np.full(len(starts), None, object), np.full(len(starts), -1)
        for path, row, group in ((0, 0, 0), (1, last, -1)):
            if at[group] == row:
                node[group], side[group] = names[path][depth], path
            parent[edge[first] == path] = names[path][depth - 1] if depth and len(names[path]) >= depth else None
        least = np.minimum.reduceat(ids[at], starts)
        sums = (n[at], real[at] & (shared[at] <= depth) & (lengths[at] > depth), leaf[at], n[at] * rest[at] - np.minimum(rest[at], fresh[at]))
        found.append((least, np.full(len(starts), depth), *(np.add.reduceat(v, starts, dtype=np.int64) for v in sums),
                      np.where(lengths[first] == depth, ends[first], None), above[first], node, parent))
        sizes = np.diff(np.append(starts, len(at)))
        above[at], edge[at] = np.repeat(least, sizes), np.repeat(side, sizes)
    made = pd.DataFrame(dict(zip(COLUMNS, map(np.concatenate, zip(*found, strict=True)), strict=True)))
    return made[made["n_convs"] > 0]


def _blocks(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        if len(part):
            size = max(1, CELLS // (1 + part["path"].str.len().max() // TOKEN.itemsize))
            yield from (part.iloc[at:at + size] for at in range(0, len(part), size))


def _range_nodes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of a task's sorted paths, then one row that names the task with its first and last path."""
    before = block = first = None
    for after in chain(_blocks(parts), [None]):
        if block is not None:
            sides = [None if before is None else before.iloc[-1:].assign(n=0), block, None if after is None else after.iloc[:1].assign(n=0)]
            yield block_nodes(pd.concat([s for s in sides if s is not None], ignore_index=True)).assign(**dict.fromkeys(BORDER))
        else:
            first = after
        before, block = block, after
    if first is not None:
        border = (TaskContext.get().partitionId(), first["path"].iloc[0], before["path"].iloc[-1])
        yield pd.DataFrame([dict.fromkeys(COLUMNS) | dict(zip(BORDER, border, strict=True))])


def _corrections(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What two tasks counted twice, for every node that the last path of one and the first of the next share."""
    for part in parts:
        found = []
        for last, first in zip(part["before"], part["first"], strict=True):
            a, b = np.frombuffer(last, TOKEN), np.frombuffer(first, TOKEN)
            both = min(len(a), len(b))
            shared = int(np.append(a[:both]["turn"] == b[:both]["turn"], False).argmin())
            words = np.append(a["words"][:shared].astype(np.int64)[::-1].cumsum()[::-1], 0)
            for depth, name in enumerate(_node_names(last[:shared * TOKEN.itemsize])):
                found.append((name, 0, -int(depth < shared), -int(shared == len(a)), words[max(depth - 1, 0)]))
        yield pd.DataFrame(found, columns=["node", *SUMS])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (``depth`` 0) on.

    ``turns`` has ``conv_id``, ``turn`` (the order; null first, ties by content),
    ``role`` and ``text`` (null counts as empty); turns are equal if role and
    text are. ``conversations`` may name (``conv_id``) some that have no turns. Rows without ``conv_id``
    and other columns are left out; without any conversation there is no row.

    Per node: ``conv_id``, its smallest member; ``parent_conv_id`` of its parent (root: null);
    ``n_convs`` members; ``n_children``; ``n_leaves``, childless nodes from it on;
    ``saved_tokens``, the words that storing each node's last text once saves from it on; ``ends_sha256``, the digest
    of the ascending, comma-joined ids of those that end there.
    A conversation is held as 20 bytes per turn, in one row.
    """
    paths = materialize(distinct_paths(conversation_paths(turns, conversations)), "paths")
    found = paths.repartitionByRange("path").sortWithinPartitions("path").mapInPandas(_range_nodes, PARTIAL + ", shard long, first binary, last binary")
    found = materialize(found, "trie-nodes")
    # one row per task
    borders = found.filter("shard is not null").select("first", F.lag("last").over(Window.orderBy("shard")).alias("before")).filter("before is not null")
    twice = borders.mapInPandas(_corrections, "node binary, " + ", ".join(f"{c} long" for c in SUMS))
    nodes = found.filter("shard is null").drop(*BORDER)
    cut = nodes.filter("node is not null").unionByName(twice, allowMissingColumns=True).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in SUMS), F.max("ends").alias("ends"), F.max("parent").alias("parent"))
    cut = materialize(cut, "cut-nodes")
    parents = cut.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    whole = nodes.filter("node is null")
    below = whole.filter("parent is not null").drop("node", "parent_conv_id").unionByName(cut.drop("node")).withColumn("salt", F.pmod("conv_id", F.lit(SALTS)).cast("int"))
    below = below.join(parents, ["parent", "salt"], "left").withColumnRenamed("above", "parent_conv_id")
    return whole.filter("parent is null").unionByName(below, allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
