import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.llm.plain import components, shingles
from triplake import session
from triplake.llm import groups, line_dedup, near_duplicates as n, source_mix


def expected(rows):
    sets = {r.doc_id: shingles(r.text) for r in rows}
    ids = [i for i in sets if sets[i]]
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = components(sets, links)
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_components_equal_all_pairs(spark, data_root, make_documents, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK", 20)
    monkeypatch.setattr(n, "TOGETHER", 20_000)
    rng = random.Random(3)
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", "É a b c d", "é a b c d"]
    for base in range(12):
        original = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 40, 150, 600]))]
        texts += [edited(original, rng.randrange(1 + len(original) // 25), rng) for _ in range(15)]
    made = make_documents(texts)
    for docs in (made, made.limit(0), spark.read.parquet(f"{data_root}/odd/documents.parquet")):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in n.near_duplicates(docs).collect()}
        assert got == expected(docs.collect())


def test_one_task_links_the_components_of_a_large_group():
    rng = random.Random(8)
    original = [f"w{i}" for i in range(120)]
    texts = [edited(original, rng.randrange(8), rng) for _ in range(120)]
    signatures = [r.tobytes() for r in n.registers(n.shingle_sets(pd.Series(texts)))]
    rows = pd.DataFrame({"id": range(120), "root": range(120), "signature": signatures, "text": texts})
    links = n._link_components(rows)
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    every = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = components(sets, every)
    assert components(sets, [tuple(x) for x in links.to_numpy().tolist()]) == root
    assert len(links) == 120 - len(set(root.values())) and 1 < len(set(root.values())) < 120


def test_estimate_is_close_to_the_true_similarity():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 63, 1500, np.uint64)
    made = n.registers([np.unique(pool[:1200]), np.unique(pool[300:]), np.unique(pool[:3])]).view(np.uint8)
    assert abs(n.estimated_similarity(made[:1], made[1:2])[0] - 0.6) < 0.15
    assert n.estimated_similarity(made[1:2], made[2:])[0] < 0.05


def test_tasks_take_few_texts_at_a_time(spark, make_documents, monkeypatch):
    sketch, most, before = n._sketch, session.TEXTS_IN_BATCH, spark.conf.get(session.BATCH_ROWS)

    def watched(parts):
        for part in parts:
            assert len(part) <= most
            yield from sketch([part])

    monkeypatch.setattr(n, "_sketch", watched)
    docs = make_documents([f"text {i}" for i in range(2 * most + 1)]).coalesce(1)
    assert n.near_duplicates(docs).count() == 2 * most + 1
    assert spark.conf.get(session.BATCH_ROWS) == before


def test_rows_are_left_out_without_moving_the_others(spark):
    rows = spark.range(3000).selectExpr("if(id % 10 = 0, null, id) id", "id own")
    gone = spark.range(0, 3000, 7)
    left = groups.without(rows, "id", gone)
    assert left.columns == ["id", "own"]
    assert sorted(r.own for r in left.collect()) == [i for i in range(3000) if i % 10 == 0 or i % 7]
    assert groups.marked(rows, "id", gone).filter("_possible").count() < 500


def test_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("id a", "id + 1 b")
    assert {r.root for r in groups.connected(links).collect()} == {0}


def test_stages_keep_documents_without_id_and_one_of_repeated_rows(spark, make_documents):
    # made up for the test
    shared = "this passage stands in many documents of the corpus"
    texts = [f"{shared} {'abcdef'[i]}{i} " + " ".join(f"own{i}word{j}" for j in range(20)) for i in range(4)]
    docs = make_documents([texts[0], texts[1], texts[2], texts[3], texts[0]])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 2, F.col("doc_id")))
    docs = docs.union(docs.filter("doc_id = 1"))
    kept = n.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("0", texts[0]), ("1", texts[1]), *sorted(("None", t) for t in texts[2:])]
    alone = make_documents([f"{shared}\nfirst", f"{shared}\nsecond", f"{shared}\nthird"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert sum(shared in r.text for r in line_dedup.drop_repeated_lines(spark, alone, "").collect()) == 1
    assert {r.doc_id for r in source_mix.draw_mix(spark, alone, "").collect()} == {None}
