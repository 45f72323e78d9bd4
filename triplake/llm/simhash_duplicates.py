"""Near-duplicate documents by SimHash and anchor points.

A document's 64-bit fingerprint follows its three-word shingles, so similar texts
differ in few bits. To find fingerprints that differ in at most two bits without
comparing all, the codewords of a covering code serve as anchors: the binary
Golay code, in which every 23-bit value is within three bits of exactly one
codeword. An anchor is a pair of codewords for the lowest 23 bits and the next
23. Each fingerprint is copied to every anchor within the covering radius plus
two, about 61 of 16.8 million. It therefore meets every fingerprint that differs
in at most two bits at the other one's own anchor, and comparing per anchor is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.groups import connected
from triplake.llm.words import byte_words
from triplake.session import materialize

SHINGLE, SEED = 3, 42
NEAR = 2  # differing bits up to which fingerprints are linked
LENGTH, CHECKS, RADIUS = 23, 11, 3  # of the Golay code: bits, check bits, covering radius
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
CHUNK = 1 << 16  # shingles counted at a time
DENSE = 4096  # fingerprints at one anchor from which neighbours are looked up instead of compared


def _fingerprint(words: list[bytes]) -> np.uint64:
    """Bits set in more than half of the shingles' hashes; 0 without words."""
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE)), strict=False)) if len(words) >= SHINGLE else iter([b" ".join(words)] if words else [])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at:at + CHUNK].view(np.uint8)).view(np.uint64).reshape(-1, 8)
        # eight counters of one byte share a 64-bit lane, so runs end after 255 hashes
        runs = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        ones += runs.view(np.uint8).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes)).view(np.uint64)[0]


def _sketch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        prints = np.array([_fingerprint(byte_words(t)) for t in part["text"]], np.uint64)
        yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "fingerprint": prints.view(np.int64)})


@cache
def _patterns() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit patterns of up to ``RADIUS + NEAR`` ones by the remainder they leave, fewest bits beyond the radius first.

    Returns the remainders of the upper bits alone, the patterns, and for each
    remainder where its patterns with 0, 1 and 2 bits beyond the radius start and end.
    """
    upper = np.arange(1 << (LENGTH - CHECKS)) << CHECKS
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        upper ^= np.where(upper >> bit & 1, GENERATOR << (bit - CHECKS), 0)
    every = np.arange(1 << LENGTH)
    patterns = every[np.bitwise_count(every) <= RADIUS + NEAR]
    left = (patterns & ((1 << CHECKS) - 1)) ^ upper[patterns >> CHECKS]
    place = left * (NEAR + 1) + np.maximum(np.bitwise_count(patterns).astype(np.int64) - RADIUS, 0)
    order = np.argsort(place, kind="stable")
    borders = np.searchsorted(place[order], np.arange((NEAR + 1) << CHECKS))
    borders = np.append(borders, len(patterns))
    return upper, patterns[order], borders


def _codewords(values: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Codewords that ``values`` reach with ``least`` to ``most`` changed bits beyond the radius: row of the value, codeword."""
    upper, patterns, borders = _patterns()
    left = ((values & ((1 << CHECKS) - 1)) ^ upper[values >> CHECKS]) * (NEAR + 1)
    start, end = borders[left + least], borders[left + most + 1]
    rows = np.repeat(np.arange(len(values)), end - start)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(end - start) - end, end - start)
    return rows, values[rows] ^ patterns[at]


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors near enough: row of the fingerprint, anchor, and whether it is the fingerprint's own (within the radius)."""
    low = (fingerprints & np.uint64((1 << LENGTH) - 1)).astype(np.int64)
    high = (fingerprints >> np.uint64(LENGTH) & np.uint64((1 << LENGTH) - 1)).astype(np.int64)
    rows, found, own = [], [], []
    for changed in range(NEAR + 1):
        first, one = _codewords(low, changed, changed)
        for rest in range(NEAR + 1 - changed):
            second, two = _codewords(high[first], rest, rest)
            rows.append(first[second])
            found.append(one[second] << LENGTH | two)
            own.append(np.full(len(second), changed + rest == 0))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(own)


def _replicate(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        prints, ids = part["fingerprint"].to_numpy(np.int64), part["id"].to_numpy()
        rows, anchor, own = anchors(prints.view(np.uint64))
        yield pd.DataFrame({"anchor": anchor, "fingerprint": prints[rows], "id": ids[rows], "own": own})


@cache
def _flips() -> np.ndarray:
    """All 64-bit patterns with at most two ones."""
    one = np.uint64(1) << np.arange(64, dtype=np.uint64)
    a, b = np.triu_indices(64, 1)
    return np.concatenate([np.zeros(1, np.uint64), one, one[a] | one[b]])


def _neighbours(prints: np.ndarray, at: int) -> np.ndarray:
    """Places in the sorted ``prints`` that differ from place ``at`` in at most two bits, itself included."""
    if len(prints) <= DENSE:
        return np.flatnonzero(np.bitwise_count(prints ^ prints[at]) <= NEAR)
    wanted = prints[at] ^ _flips()
    found = np.searchsorted(prints, wanted).clip(max=len(prints) - 1)
    return found[prints[found] == wanted]


def join_near(prints: np.ndarray, ids: np.ndarray, own: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one anchor which a chain of near ones connects: one fewer than each group has members.

    Each fingerprint has at most 2,080 others within two bits, so the work per fingerprint stays bounded in large groups.
    """
    order = np.argsort(prints)
    prints, ids, parent, links = prints[order], ids[order], np.arange(len(prints)), []
    for at in np.flatnonzero(own[order]):
        near = _neighbours(prints, at)
        root = parent[near]
        while (parent[root] != root).any():
            root = parent[root]
        parent[near] = root
        roots = np.unique(root)
        parent[roots] = roots[0]
        links.extend((ids[roots[0]], ids[other]) for other in roots[1:])
    return links


def _compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of all anchors of a task; its rows are sorted by anchor, and one that batches cut is carried over."""
    held = None
    for part in parts:
        held = part if held is None else pd.concat([held, part], ignore_index=True)
        ends = np.flatnonzero(np.diff(held["anchor"].to_numpy())) + 1
        if len(ends):
            yield _links(held.iloc[:ends[-1]])
            held = held.iloc[ends[-1]:]
    if held is not None:
        yield _links(held)


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    anchor, own = rows["anchor"].to_numpy(), rows["own"].to_numpy()
    prints, ids = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["id"].to_numpy()
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(rows) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(rows))
    several = (ends - starts > 1) & (np.logical_or.reduceat(own, starts) if len(rows) else True)
    links = [link for s, e in zip(starts[several], ends[several], strict=True) for link in join_near(prints[s:e], ids[s:e], own[s:e])]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def simhash_components(docs: DataFrame) -> DataFrame:
    """Fingerprint and component of near-duplicates for every row of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space, with A to Z lower-cased. A text of one or
    two words is one shingle; one without words (or null) has fingerprint zero
    and is linked like any other. ``component_id`` is the smallest ``doc_id``
    that links between fingerprints of at most two differing bits reach. Equal
    fingerprints are handled as one, so copies cost nothing. A row without ``doc_id`` joins the component
    of its fingerprint, if that has one, and links nothing itself. Other columns are left out.
    """
    sketched = materialize(docs.select("doc_id", "text").mapInPandas(_sketch, "doc_id long, fingerprint long"), "fingerprints")
    distinct = sketched.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    distinct = materialize(distinct, "distinct-fingerprints")
    placed = distinct.mapInPandas(_replicate, "anchor long, fingerprint long, id long, own boolean")
    links = placed.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compare, "a long, b long")
    groups = connected(materialize(links, "links"))
    # only copies and linked fingerprints belong to another document
    moved = distinct.join(groups, "id", "left").filter("n > 1 or root is not null").select("fingerprint", F.coalesce("root", "id").alias("root"))
    return sketched.join(moved, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.coalesce("root", "doc_id").alias("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
