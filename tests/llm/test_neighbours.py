import numpy as np

from triplake.llm import neighbours as n


def exact(rows, top=20):
    rows = [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[i]
        order = [j for j in np.lexsort([ids, -np.round(scores, 12)]) if j != i][:top]
        out[ids[i]] = [(ids[j], scores[j]) for j in order]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_against_brute_force(spark, data_root):
    for folder in ("sf0.1", "odd"):
        want = exact(spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect())
        got = found(n.embedding_neighbours(spark, f"{data_root}/{folder}"))
        assert got.keys() == want.keys()
        assert sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) >= 0.9 * sum(map(len, want.values()))
        assert all(len(got[q]) == len(want[q]) for q in want)


def test_few_odd_and_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(n, "ROWS", 50)
    nan = float("nan")
    rows = [(i, [1.0, 2.0]) for i in range(1, 400)] + [(0, [3.0, 0.5]), (400, None), (420, [0.0, 0.0]), (440, [nan, 1.0]), (460, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = found(n.nearest(vectors, vectors.filter("vec_id % 20 = 0")))
    assert set(got) == set(range(0, 400, 20))
    assert [i for i, _ in got[20]] == [i for i in range(1, 22) if i != 20]
    few = vectors.filter("vec_id < 3")
    assert [i for i, _ in found(n.nearest(few, few.filter("vec_id = 0")))[0]] == [1, 2]
    assert n.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
