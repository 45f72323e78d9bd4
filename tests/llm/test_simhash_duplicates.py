import random

import numpy as np
import xxhash

from tests.llm.plain import LOWER, components, words
from triplake.llm import simhash_duplicates as s


def fingerprint(text):
    ws = words((text or "").translate(LOWER))
    shingles = [ws[i:i + 3] for i in range(len(ws) - 2)] if len(ws) >= 3 else [ws] if ws else []
    hashes = [xxhash.xxh64_intdigest(" ".join(w).encode(), 42) for w in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near(prints):
    ids = list(prints)
    return [(a, b) for n, a in enumerate(ids) for b in ids[n + 1:] if (prints[a] ^ prints[b]).bit_count() <= 2]


def check(spark, docs):
    rows = docs.collect()
    prints = {r.doc_id: fingerprint(r.text) for r in rows}
    root = components(prints, near(prints))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in s.simhash_components(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    return root


def test_components_equal_all_pairs(spark, data_root, make_documents):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "one two", "É a b", "é a b", "x " * 700]
    for _ in range(8):  # made-up words; one changed word in a long text moves few bits
        original = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 400, 900]))]
        for _ in range(12):
            copy = list(original)
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    docs = make_documents(texts)
    root = check(spark, docs)
    assert sum(root[i] != i for i in root) > 20
    check(spark, docs.limit(0))
    check(spark, spark.read.parquet(f"{data_root}/odd/documents.parquet"))


def test_rows_without_id_take_the_component_of_their_fingerprint(spark):
    docs = spark.createDataFrame([(None, "a b c", 1), (3, "a b c", 2), (None, "d e f", 3), (3, "a b c", 2)], "doc_id long, text string, fingerprint int")
    got = s.simhash_components(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]


def test_fingerprints_two_bits_apart_meet_at_the_own_anchor_of_each():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 64, 3000, np.uint64)
    b = a ^ (np.uint64(1) << rng.integers(0, 64, 3000, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 3000, np.uint64))
    (rows_a, at_a, own_a), (rows_b, at_b, _) = s.anchors(a), s.anchors(b)
    assert (np.bincount(rows_a[own_a], minlength=3000) == 1).all()  # the code is perfect
    every = set(zip(rows_b.tolist(), at_b.tolist(), strict=True))
    assert len(every) == len(rows_b)
    assert every.issuperset(zip(rows_a[own_a].tolist(), at_a[own_a].tolist(), strict=True))


def test_large_groups_are_joined_by_look_ups_as_by_comparison(monkeypatch):
    rng = np.random.default_rng(2)
    prints = np.unique(rng.integers(0, 1 << 64, 4, np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 60, (4, 50, 3), np.uint64)).sum(axis=2, dtype=np.uint64))
    ids, own = np.arange(len(prints)), np.ones(len(prints), bool)
    found = []
    for dense in (10_000, 1):
        monkeypatch.setattr(s, "DENSE", dense)
        found.append(components(ids.tolist(), s.join_near(prints, ids, own)))
    wanted = components(ids.tolist(), near(dict(enumerate(prints.tolist()))))
    assert found == [wanted, wanted] and 1 < len(set(wanted.values())) < len(ids)
