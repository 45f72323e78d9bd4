"""Approximate nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors get one more component that makes them equally long, so that the
largest inner product is the smallest distance. Gaussian projections cut into
equal cells give each vector a bucket per table. A query visits the buckets in
the order in which they are likely to hold neighbours until it has seen
a set share of the vectors, and every vector it meets is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.session import materialize

TABLES, PROJECTIONS, CELL = 2, 8, 2.0
VISITED = 0.6  # share of all vectors that a query meets in each table
LOW, SIDES = -3, 6  # cells per projection; the outer ones are open, so a table has at most 6**8 buckets
ROWS, QUERIES = 8_000, 20_000  # vectors and queries that are compared in one task


class Hashing:
    """Random projections of vectors with ``size`` components, none longer than ``longest``."""

    def __init__(self, size: int, longest: float, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.axes = rng.normal(size=(TABLES, size + 1, PROJECTIONS))
        self.offsets = rng.uniform(0, CELL, (TABLES, PROJECTIONS))

    def project(self, vectors: np.ndarray, table: int) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
        return np.hstack([scaled, rest]) @ self.axes[table] + self.offsets[table]

    def project_queries(self, queries: np.ndarray, table: int) -> np.ndarray:
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return unit @ self.axes[table][:-1] + self.offsets[table]

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        cells = np.clip(np.floor(self.project(vectors, table) / CELL) - LOW, 0, SIDES - 1).astype(np.int64)
        return cells @ SIDES ** np.arange(PROJECTIONS)


class Directory:
    """Occupied buckets of one table with their sizes and the group of rows that each is compared in."""

    def __init__(self, buckets: np.ndarray, sizes: np.ndarray):
        order = np.argsort(buckets)
        self.buckets, self.sizes = buckets[order], sizes[order]
        self.parts = -(-self.sizes // ROWS)  # a bucket of very many vectors is cut
        self.group = np.cumsum(np.minimum(self.sizes, ROWS)) // ROWS
        self.corners = (self.buckets[:, None] // SIDES ** np.arange(PROJECTIONS) % SIDES + LOW) * CELL

    def visit(self, place: np.ndarray, least: int) -> np.ndarray:
        """Positions of the buckets a query at ``place`` visits, most promising first.

        Neighbours lie around the query, so a cell promises more the nearer
        its border is, and its middle where the border does not tell.
        """
        off = np.maximum(0, np.maximum(self.corners - place, place - self.corners - CELL))
        order = np.argsort((off**2).sum(axis=1) + 0.05 * ((self.corners + CELL / 2 - place) ** 2).sum(axis=1), kind="stable")
        seen = np.cumsum(self.sizes[order])
        return order[:np.searchsorted(seen, max(VISITED * seen[-1], least)) + 1]


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` best rows for each query among the buckets it visits here."""
    rows = rows.sort_values("vec_id")
    vectors, ids, buckets = np.stack(rows["vector"]), rows["vec_id"].to_numpy(), rows["bucket"].to_numpy()
    found = []
    for at in range(0, len(queries), 256):
        part = queries.iloc[at:at + 256]
        asked, own = np.stack(part["vector"]), part["vec_id"].to_numpy()
        scores = asked @ vectors.T
        for i, visited in enumerate(part["visited"]):
            scores[i, ~np.isin(buckets, visited)] = -np.inf
        scores[own[:, None] == ids] = -np.inf
        level = np.partition(scores, -top, axis=1)[:, -top] if len(ids) > top else np.full(len(part), -np.inf)
        q, v = np.nonzero((scores >= level[:, None] - 1e-9 * np.abs(level[:, None], where=np.isfinite(level[:, None]), out=np.zeros((len(part), 1)))) & np.isfinite(scores))
        exact = np.einsum("ij,ij->i", asked[q], vectors[v])
        order = np.lexsort([v, -exact, q])
        q, v, exact = q[order], v[order], exact[order]
        keep = np.arange(len(q)) - np.searchsorted(q, q) < top
        found.append(pd.DataFrame({"query_id": own[q[keep]], "vec_id": ids[v[keep]], "score": exact[keep]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` nearest of ``vectors`` for each of ``queries`` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both have a unique ``vec_id`` and an ``embedding`` of one length. Equal
    scores rank by ``vec_id``, and a query never finds its own id. Null, zero and
    non-finite vectors are left out. A query always meets at least ``top``
    other vectors if there are so many.
    """
    clean = lambda df: df.filter(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    vectors, queries = materialize(clean(vectors), "vectors"), clean(queries)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size, longest = vectors.agg(F.max(F.size("vector")), F.sqrt(F.max(squares))).first()
    hashing = Hashing(size or 1, longest or 1.0)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                stacked = np.stack(part["vector"])
                for t in range(TABLES):
                    bucket, n = np.unique(hashing.buckets(stacked, t), return_counts=True)
                    yield pd.DataFrame({"table": t, "bucket": bucket, "n": n})

    occupied = vectors.mapInPandas(count, "table int, bucket long, n long").groupBy("table", "bucket").agg(F.sum("n").alias("n")).toPandas()
    tables = [Directory(*occupied.loc[occupied["table"] == t, ["bucket", "n"]].to_numpy(np.int64).T) for t in range(TABLES)]
    blocks = max(1, -(-queries.count() // QUERIES))

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                stacked = np.stack(part["vector"])
                for t, directory in enumerate(tables):
                    bucket = hashing.buckets(stacked, t)
                    at = np.searchsorted(directory.buckets, bucket)
                    cut = part["vec_id"].to_numpy() % directory.parts[at]
                    for block in range(blocks):
                        yield pd.DataFrame({"table": t, "group": directory.group[at], "cut": cut, "block": block,
                                            "vec_id": part["vec_id"], "bucket": bucket, "vector": part["vector"]})

    def probe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for t, directory in enumerate(tables):
                places = hashing.project_queries(np.stack(part["vector"]), t) if len(part) else []
                for vec_id, vector, at in zip(part["vec_id"], part["vector"], places, strict=True):
                    visited = directory.visit(at, top + 1)
                    for group in np.unique(directory.group[visited]):
                        here = visited[directory.group[visited] == group]
                        for cut in range(directory.parts[here].max()):
                            rows.append((t, group, cut, vec_id % blocks, vec_id, directory.buckets[here], vector))
            yield pd.DataFrame(rows, columns=["table", "group", "cut", "block", "vec_id", "visited", "vector"])

    key = ["table", "group", "cut", "block"]
    kinds = "table int, group long, cut long, block long, vec_id long"
    placed = vectors.mapInPandas(place, f"{kinds}, bucket long, vector array<double>")
    asked = queries.mapInPandas(probe, f"{kinds}, visited array<long>, vector array<double>")
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    found = asked.groupBy(key).cogroup(placed.groupBy(key)).applyInPandas(
        lambda q, v: _best(q, v, top) if len(q) and len(v) else empty, "query_id long, vec_id long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings for every twentieth id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
