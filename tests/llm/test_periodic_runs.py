import hashlib
import random

import numpy as np

from tests.llm.plain import words
from triplake.llm import periodic_runs as p


def all_runs(ws):
    """Runs by trying every start and period."""
    found, n = [], len(ws)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and ws[end] == ws[end + q]:
                end += 1
            length = end - i + q
            if length >= max(6, 4 * q) and not any(q % r == 0 and all(ws[k] == ws[k + r] for k in range(i, i + length - r)) for r in range(1, q)):
                found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def smallest_periods(ws, runs):
    return [r for r in runs if not any(all(ws[k] == ws[k + s] for k in range(r[0], r[0] + r[1] - s)) for s in range(1, r[2]))]


def test_runs_equal_all_starts_and_periods():
    rng = random.Random(6)
    for n in range(900):
        ws = [str(rng.randrange(rng.choice([1, 2, 3, 9]))).encode() for _ in range(rng.randrange(60))]
        if n % 2:
            part = ws[:rng.randrange(1, 9)]
            ws[3:3] = (part * 9)[:rng.randrange(40)]
        got = [tuple(r) for r in p.text_runs(ws).tolist()]
        assert got == smallest_periods(ws, all_runs(ws)), ws


def test_extensions_equal_plain_comparison():
    rng = np.random.default_rng(3)
    text = rng.integers(1, 3, 300)
    a, b = rng.integers(0, 301, (2, 2000))
    a, b = a[a != b], b[a != b]
    plain = [next((k for k in range(301) if max(i, j) + k >= 300 or text[i + k] != text[j + k]), 0) for i, j in zip(a, b, strict=True)]
    assert p.Extensions(text)(a, b).tolist() == plain


def test_summary_of_odd_texts(spark):
    # texts made up for the test
    texts = [None, "", " \n", "a b c", "go " * 9, "start x y x y x y x y x end", "a a a a a a b b b b b b", "é  é  é  é  é  é "]
    texts.append("w " + " ".join(f"{i % 700}" for i in range(20_000)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, "go " * 9])], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in p.run_summary(docs).collect()}
    assert len(got) == len(texts) + 1 and p.run_summary(docs.limit(0)).count() == 0
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "a b c"), 4: ([(0, 9, 1)], "go"), 5: ([(1, 9, 2)], "start x y end"),
                6: ([(0, 6, 1), (6, 6, 1)], "a b"), 7: ([(0, 6, 1)], "é "), 8: ([(1, 20_000, 700)], "w " + " ".join(map(str, range(700)))), 9: ([(0, 9, 1)], "go")}
    for i, (runs, collapsed) in expected.items():
        r = got[i]
        assert (r.n_runs, r.runs_sha256, r.collapsed_sha256) == (len(runs), sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(collapsed)), i
        best = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=None)
        assert (r.start, r.length, r.period, r.exponent_milli) == ((*best, 1000 * best[1] // best[2]) if best else (None,) * 4)
    assert len(words(texts[8])) == 20_001
