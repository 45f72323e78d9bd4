"""Stretches of text that repeat a period of words at least four times, such as stuck generators leave behind.

A run is a stretch with smallest period ``q`` (words ``q`` apart are equal) that
no neighbouring word extends. All runs of a text start from Lyndon roots: for each of two
opposite word orders, the longest Lyndon word at every position is a candidate
period, extended in both directions by longest common extensions. Those come
from suffix trees of the text and of its reversal, built by Ukkonen's algorithm,
through the lowest common ancestor of two leaves in an Euler tour.

Most texts have no run, so only stretches in which every three words in a row
occur three times reach the trees; a wanted run can hold no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMES = 4  # periods that a run must hold
SHORTEST = 6  # words that a run must hold
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of all stretches that can hold runs, from the words' hashes.

    A run holds each three words in a row at least ``TIMES - 1`` times, so others
    split the text. The parts are searched again until nothing more splits.
    """
    triples = hashes[:-2] * MIX[0] + hashes[1:-1] * MIX[1] + hashes[2:] * MIX[2]
    found, open_parts = [], [(0, len(triples))]
    while open_parts:
        start, end = open_parts.pop()
        part = triples[start:end]
        ordered = np.sort(part)
        often = ordered[TIMES - 2:][ordered[TIMES - 2:] == ordered[:len(ordered) - TIMES + 2]]
        if not len(often):
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], np.isin(part, often), [False]]))) + start
        parts = [(s, e) for s, e in edges.reshape(-1, 2).tolist() if e - s + 2 >= SHORTEST]
        if parts == [(start, end)]:
            found.append((start, end + 2))
        else:
            open_parts.extend(parts)
    return found


def suffix_tree(text: list[int], size: int) -> tuple[dict[int, int], list[int]]:
    """Ukkonen's suffix tree of ``text``, whose last symbol, 0, occurs nowhere else; symbols are below ``size``.

    Nodes below ``len(text)`` are leaves, named by where their suffix starts;
    ``len(text)`` is the root. Returns each edge's child by ``node * size + first
    symbol`` and the text length that leads to each inner node, from the root on.
    """
    n = len(text)
    child: dict[int, int] = {}
    begin, end, link, depth = [0] * n, [n] * n, [n] * (n + 1), [0]
    begin.append(0)
    end.append(0)
    node, edge, length, waiting = n, 0, 0, 0
    for i, symbol in enumerate(text):
        waiting += 1
        made = 0  # inner node that still lacks its suffix link
        while waiting:
            if not length:
                edge = i
            key = node * size + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = leaf = i - waiting + 1
                begin[leaf] = i
                if made:
                    link[made] = node
                    made = 0
            else:
                first = begin[below]
                whole = end[below] - first
                if length >= whole:
                    edge += whole
                    length -= whole
                    node = below
                    continue
                if text[first + length] == symbol:
                    length += 1
                    if made:
                        link[made] = node
                    break
                split, leaf = len(begin), i - waiting + 1
                begin.append(first)
                end.append(first + length)
                link.append(n)
                depth.append(waiting - 1)
                begin[below], begin[leaf] = first + length, i
                child[key] = split
                child[split * size + text[first + length]] = below
                child[split * size + symbol] = leaf
                if made:
                    link[made] = split
                made = split
            waiting -= 1
            if node != n:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return child, depth


def _tour(parents: np.ndarray, symbols: np.ndarray, children: np.ndarray, depth: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves in the order of an Euler tour that follows ``symbols``, and the depth of the lowest node between neighbours."""
    order = np.lexsort((-symbols, parents))  # a stack takes the last child first
    children, parents = children[order], parents[order]
    borders = np.searchsorted(parents, np.arange(n, n + len(depth) + 1)).tolist()
    above = np.zeros(n + len(depth), np.int64)
    above[children] = depth[parents - n]
    children, above = children.tolist(), above.tolist()
    stack, leaves, lowest = [n], [], []
    while stack:
        node = stack.pop()
        if node < n:
            leaves.append(node)
            if stack:
                lowest.append(above[stack[-1]])
        else:
            stack += children[borders[node - n]:borders[node - n + 1]]
    return np.array(leaves), np.array(lowest, np.int32)


class Extensions:
    """Longest common extensions of a text's suffixes, each answered by one look at two overlapping ranges of the tour."""

    def __init__(self, text: np.ndarray):
        self.n = len(text) + 1
        size = int(text.max()) + 1
        child, depth = suffix_tree([*text.tolist(), 0], size)
        edges = np.fromiter(child.keys(), np.int64, len(child))
        self._edges = edges // size, edges % size, np.fromiter(child.values(), np.int64, len(child)), np.array(depth)
        leaves, lowest = self._leaves(1)
        self.rank = np.empty(self.n, np.int64)
        self.rank[leaves] = np.arange(self.n)
        self.levels = [lowest]
        while 2 << len(self.levels) - 1 <= len(lowest):
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def _leaves(self, direction: int) -> tuple[np.ndarray, np.ndarray]:
        parents, symbols, children, depth = self._edges
        return _tour(parents, direction * symbols if direction > 0 else np.where(symbols, -symbols, -(1 << 62)), children, depth, self.n)

    def opposite_rank(self) -> np.ndarray:
        """Ranks of the suffixes if larger words come first; the end of the text stays smallest."""
        rank = np.empty(self.n, np.int64)
        rank[self._leaves(-1)[0]] = np.arange(self.n)
        return rank

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` (different positions up to the text's length) are equal."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][low[at]], self.levels[k][high[at] - (1 << int(k))])
        return found


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For every suffix, where the next smaller one starts: the end of the longest Lyndon word at its start."""
    rank = rank.tolist()
    found, stack = [0] * (len(rank) - 1), [len(rank) - 1]
    for i in range(len(rank) - 2, -1, -1):
        own = rank[i]
        while rank[stack[-1]] > own:
            stack.pop()
        found[i] = stack[-1]
        stack.append(i)
    return np.array(found)


def runs_of(symbols: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs long enough, by start, then period; symbols count from 1."""
    n = len(symbols)
    ahead, back = Extensions(symbols), Extensions(symbols[::-1])
    found = []
    for rank in (ahead.rank, ahead.opposite_rank()):
        start = np.arange(n)
        root_end = _next_smaller(rank)
        period = root_end - start
        before = back(n - start, n - root_end)
        length = before + period + ahead(start, root_end)
        keep = length >= np.maximum(SHORTEST, TIMES * period)
        found.append(np.stack([start - before, length, period], axis=1)[keep])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def text_runs(words: list[bytes]) -> np.ndarray:
    """Runs of a whole text, as ``runs_of`` returns them."""
    found = [np.zeros((0, 3), np.int64)]
    if len(words) >= SHORTEST:
        for start, end in _stretches(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)):
            numbers: dict[bytes, int] = {}
            symbols = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words[start:end]])
            found.append(runs_of(symbols) + [start, 0, 0])
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for at in range(0, len(part), 500):
            rows = part.iloc[at:at + 500]
            words = [t.encode().split() if t else [] for t in rows["text"]]
            runs = [text_runs(w) for w in words]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "starts": [r[:, 0] for r in runs], "lengths": [r[:, 1] for r in runs],
                "periods": [r[:, 2] for r in runs], "collapsed": [_collapsed(w, r).decode() for w, r in zip(words, runs, strict=True)]})


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs`` (``doc_id``, ``text``) and its text with each run cut to one period.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` and
    ``period``, by start, then period; words are separated by ASCII white
    space. ``collapsed`` joins the kept words by one blank. A null or empty
    text has no run and collapses to an empty one. Every text is read whole, by
    one task and without a shuffle; a stretch that repeats takes about half a
    kilobyte of memory per word. Other columns are left out.
    """
    kind = dict(docs.dtypes)["doc_id"]
    found = docs.select("doc_id", "text").mapInPandas(
        _find, f"doc_id {kind}, starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return found.select("doc_id", runs.cast("array<struct<start: long, length: long, period: long>>").alias("runs"), "collapsed")


def run_summary(docs: DataFrame) -> DataFrame:
    """Number of runs, longest run and digests of all runs and of the collapsed text, one row per row of ``docs``.

    Of equally long runs the one with the smallest start, then period, counts
    as longest; without runs its four columns are null.
    """
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
