import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.plain import words
from triplake.llm import conversation_trie as c


def expected(said):
    """Nodes of a plain trie over ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for i, turns in said.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    below = {node: [n for n in members if n[:len(node)] == node] for node in members}
    rows = set()
    for node, ids in members.items():
        children = [n for n in below[node] if len(n) == len(node) + 1]
        leaves = [n for n in below[node] if not any(len(m) > len(n) for m in below[n])]
        saved = sum((len(members[n]) - 1) * len(words(n[-1][1])) for n in below[node] if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(said[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_nodes_equal_a_plain_trie(spark, monkeypatch):
    rng = random.Random(9)  # all turns are made up for the test
    monkeypatch.setattr(c, "NEARBY", 16)
    said = {i * 7: [(rng.choice(["user", ""]), rng.choice(["yes", "no no", "", "a b c"])) for _ in range(rng.randrange(6))] for i in range(250)}
    said |= {i: [("user", "same words"), ("assistant", "again")] for i in range(5000, 5100)}
    said[9000] = [("user", f"turn {i}") for i in range(150)]
    rows = [(i, d, r or None, t or None, "x") for i, turns in said.items() for d, (r, t) in enumerate(turns)]
    rows = [(i, None if d == 0 and i % 2 else d, *rest) for i, d, *rest in rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    everyone = spark.createDataFrame([(i,) for i in said], "conv_id long")
    wanted = expected(said)
    for shards, cells in ((1, 4_000_000), (7, 300), (40, 1)):
        monkeypatch.setattr(c, "CELLS", cells)
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            got = c.conversation_trie(turns, everyone).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", 8)
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_without_turns_or_ids(spark):
    turns = spark.createDataFrame([(None, 1, "user", "hi")], "conv_id long, turn long, role string, text string")
    assert c.conversation_trie(turns).count() == 0
    empty = c.conversation_trie(turns, spark.range(3, 5).withColumnRenamed("id", "conv_id")).collect()
    assert [tuple(r)[:7] for r in empty] == [(3, 0, None, 2, 0, 1, 0)]
    assert empty[0].ends_sha256 == hashlib.sha256(b"3,4").hexdigest()
    one = c.conversation_trie(turns.withColumn("conv_id", F.lit(1).cast("long"))).collect()
    assert sorted((r.depth, r.n_convs, r.n_children, r.n_leaves) for r in one) == [(0, 1, 1, 1), (1, 1, 0, 1)]
