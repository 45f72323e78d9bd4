"""Near-duplicate documents by HyperMinHash.

Each document is sketched in 128 buckets. A bucket keeps the smallest hash of
the document's word shingles as a leading-zero count and ten mantissa bits, 16 bits in
all. Every bucket sees all shingles under a hash of its own, so short
documents leave none empty. Four registers make a band; documents that share
a band are compared by estimated similarity and then on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.groups import in_cells, possible, signature_matrix, similar_groups, without
from triplake.llm.words import byte_words
from triplake.session import materialize, text_batches

SHINGLE = 5
SIMILAR = 75  # percent of the union that the intersection must reach
REGISTERS, BAND, MANTISSA = 128, 4, 10
TOGETHER = 4_000_000  # characters of similar texts in one block that a task compares
CHUNK = 1 << 15  # shingles hashed at a time, to stay in the processor's cache
TEXTS = 100  # texts whose single words are in memory at a time
_random = np.random.default_rng(20)
FLIP = _random.integers(0, 1 << 63, REGISTERS, np.uint64)
SPREAD = _random.integers(0, 1 << 63, REGISTERS, np.uint64) | np.uint64(1)
ORDER = _random.integers(0, 1 << 63, SHINGLE, np.uint64) | np.uint64(1)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a document's shingles from its word hashes; a shorter text is one shingle."""
    if not len(words):
        return words
    if len(words) < SHINGLE:
        words = np.concatenate([words, np.zeros(SHINGLE - len(words), np.uint64)])
    n = len(words) - SHINGLE + 1
    mixed = sum(words[i:i + n] * ORDER[i] for i in range(SHINGLE))
    mixed ^= mixed >> np.uint64(32)
    mixed *= ORDER[0]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def shingle_sets(texts: pd.Series) -> list[np.ndarray]:
    """The shingle set of every text; empty for a null text or one without words."""
    sets = []
    for at in range(0, len(texts), TEXTS):
        words = [byte_words(t) for t in texts.iloc[at:at + TEXTS]]
        ends = np.cumsum([len(w) for w in words])
        flat = np.fromiter((w for ws in words for w in ws), object, ends[-1])
        hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
        sets += [shingle_set(h) for h in np.split(hashes, ends[:-1])]
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers (16 bits each), one row per non-empty shingle set."""
    least = np.full((len(sets), REGISTERS), np.iinfo(np.uint64).max)
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets)])
    for at in range(0, len(flat), CHUNK):
        part = flat[at:at + CHUNK]
        first, last = np.searchsorted(starts, [at, at + len(part)], "right") - 1
        last += starts[last] < at + len(part)
        cuts = np.maximum(starts[first:last] - at, 0)
        for k in range(REGISTERS):
            low = np.minimum.reduceat((part ^ FLIP[k]) * SPREAD[k], cuts)
            np.minimum(least[first:last, k], low, out=least[first:last, k])
    mantissa, exponent = np.frexp((least >> np.uint64(2)).astype(np.float64))
    return (exponent.astype(np.uint16) << MANTISSA) | ((mantissa * 2 - 1).clip(0) * (1 << MANTISSA)).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from equal registers, less those expected to agree by chance.

    Unrelated sets of similar size agree in a register with a probability of
    about 0.18 / 2**10: the mean width of a mantissa step times the chance that
    both minima fall into it.
    """
    chance = 0.18 / (1 << MANTISSA)
    return ((a.view(np.uint16) == b.view(np.uint16)).mean(axis=1) - chance) / (1 - chance)


def closeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity, ruled out from five standard errors (0.04 each) below the wanted one, so no link is lost."""
    estimate = estimated_similarity(a, b)
    return np.where(estimate >= SIMILAR / 100 - 0.2, estimate, -np.inf)


def _sketch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for at in range(0, len(part), 500):
            rows = part.iloc[at:at + 500]
            sets = shingle_sets(rows["text"])
            full = [s for s in sets if len(s)]
            made = iter(registers(full)) if full else iter(())
            signatures = [next(made).tobytes() if len(s) else None for s in sets]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "signature": signatures})


def _confirm(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for at in range(0, len(part), 500):
            rows = part.iloc[at:at + 500]
            sets = zip(shingle_sets(rows["ta"]), shingle_sets(rows["tb"]), strict=True)
            sizes = np.array([(len(np.intersect1d(a, b, True)), len(a) + len(b)) for a, b in sets])
            yield rows.loc[100 * sizes[:, 0] >= SIMILAR * (sizes[:, 1] - sizes[:, 0]), ["a", "b"]]


def _link_components(part: pd.DataFrame) -> pd.DataFrame:
    """Links ``a``, ``b`` of similar texts that join the components (``root``) in ``part``, one per two components that meet."""
    ids, roots, signatures = part["id"].to_numpy(), part["root"].to_numpy().copy(), signature_matrix(part["signature"])
    sets = shingle_sets(part["text"])
    sizes = np.array([len(s) for s in sets])
    different, places = np.unique(np.concatenate(sets), return_inverse=True)
    places, links = np.split(places, np.cumsum(sizes)[:-1]), []
    own = np.zeros(len(different), bool)
    for i in range(len(ids)):
        other = i + 1 + np.flatnonzero(roots[i + 1:] != roots[i])
        other = other[closeness(signatures[i:i + 1], signatures[other]) > -np.inf]
        if len(other):
            own[places[i]] = True
            starts = np.cumsum(sizes[other]) - sizes[other]
            common = np.add.reduceat(own[np.concatenate([places[j] for j in other])], starts, dtype=np.int64)
            own[places[i]] = False
            for j in other[100 * common >= SIMILAR * (sizes[i] + sizes[other] - common)]:
                if roots[j] != roots[i]:
                    links.append((ids[i], ids[j]))
                    roots[roots == roots[j]] = roots[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


@text_batches
def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of near-duplicates for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets of five-word shingles (A to Z
    lower-cased) share at least 75% of their union. ``component_id`` is the
    smallest id that links reach, so a document without words or links has its
    own. Equal sets are handled as one until the end. Ids must tell texts apart; fully
    repeated rows are fine.
    """
    docs = docs.select("doc_id", "text")
    sketched = materialize(docs.mapInPandas(_sketch, "doc_id long, n_shingles long, digest binary, signature binary"), "sketches")
    first = sketched.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.min("signature").alias("signature"))
    first = materialize(first, "distinct-sketches")
    width = 2 * BAND
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(REGISTERS // BAND)))

    def confirm(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = materialize(possible(docs, "doc_id", wanted).join(wanted, "doc_id").dropDuplicates(["doc_id"]), "texts")
        for x in ("a", "b"):
            pairs = pairs.join(texts.toDF(x, f"t{x}"), x)
        return pairs.mapInPandas(_confirm, "a long, b long")

    def link(chained: DataFrame) -> DataFrame:
        chained = materialize(chained, "chains")
        texts = possible(docs.withColumnRenamed("doc_id", "id"), "id", chained.select("id")).join(chained, "id").dropDuplicates(["id"])
        texts = materialize(texts, "texts")
        blocks = texts.groupBy("chain").agg(F.ceil(F.sum(F.char_length("text")) / TOGETHER).alias("blocks"))
        return in_cells(texts.join(blocks, "chain"), "chain").groupBy("cell").applyInPandas(_link_components, "a long, b long")

    groups = similar_groups(first.select("id", "signature", bands.alias("buckets")), closeness, confirm, link)
    # only copies and linked documents belong to another one
    moved = first.join(groups, "id", "left").filter("copies > 1 or root is not null").select("digest", F.coalesce("root", "id").alias("root"))
    return sketched.select("doc_id", "n_shingles", "digest").join(moved, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document and whether the document is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every near-duplicate component, columns unchanged: the one with the smallest id, a null id last.

    Rows are told apart by a stored key, so repeated rows leave one and null ids are compared like others.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-rows")
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    placed = materialize(rows.select("_row", "doc_id").join(found, "_row"), "components")
    kept = placed.groupBy("component_id").agg(F.min(place)["_row"].alias("kept"), F.count("*").alias("n")).filter("n > 1")
    gone = materialize(placed.join(kept, "component_id").filter("_row != kept").select("_row"), "near-copies")
    return without(rows, "_row", gone).select(*docs.columns)
