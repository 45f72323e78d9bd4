import random

import numpy as np
from pyspark.sql import functions as F

from triplake.llm import line_dedup as d

# lines made up for the test
LONG = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))
MOVED = LONG.replace("wordaa wordba", "wordba wordaa")
SHARED = "this passage stands in many documents of the corpus"


def test_repeats_and_small_changes_keep_their_first_line(spark, make_documents):
    texts = [f"{SHARED}\nfirst own line of this one text", f"second own line of the other text\n{SHARED.upper()}!", f"{SHARED}\nShort line\n{SHARED}",
             "Short line", None, "", LONG, f"{MOVED}\nand a last line of its own"]
    got = {r.doc_id: (r.text, r.removed_lines) for r in d.remove_repeated_lines(make_documents(texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("second own line of the other text", 1), 2: ("Short line", 2), 3: ("Short line", 0), 4: (None, 0), 5: ("", 0),
                   6: (LONG, 0), 7: ("and a last line of its own", 1)}


def test_most_long_lines_with_one_other_word_are_found(make_documents):
    texts = [" ".join(f"word{chr(97 + n)}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(250)) for n in range(26)]
    changed = [t.replace(t.split()[n * 7], "another") for n, t in enumerate(texts)]
    removed = [r.doc_id for r in d.remove_repeated_lines(make_documents(texts + changed)).filter("removed_lines > 0").collect()]
    assert len(removed) > 26 * 0.7 and min(removed) >= 26


def test_lines_of_usual_length_with_one_other_word_are_found(make_documents):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.choice([2, 3, 5, 7, 9])))
    lines = [[word() for _ in range(n)] for n in range(12, 61) for _ in range(6)]
    changed = []
    for line in lines:
        i = rng.randrange(len(line))
        changed.append([*line[:i], "".join(rng.sample(line[i], len(line[i]))) + "s", *line[i + 1:]])
    docs = make_documents([" ".join(line) for line in lines + changed])
    removed = [r.doc_id for r in d.remove_repeated_lines(docs).filter("removed_lines > 0").collect()]
    assert len(removed) > 0.95 * len(lines) and min(removed) >= len(lines)


def test_exact_repeats_are_all_found_and_only_similar_lines_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    long_lines = lambda rows: [b" ".join(w).decode("utf-8", "replace") for r in rows for w in d.normal_lines(r.text or "") if d.characters(w) >= d.MIN_CHARS]
    kept, every = long_lines(d.remove_repeated_lines(docs).collect()), set(long_lines(docs.collect()))
    assert len(kept) == len(set(kept)) and set(kept) < every
    gone = spark.createDataFrame([(x,) for x in every - set(kept)], "a string").repartition(8)
    longer = "greatest(char_length(a), char_length(b))"
    near = gone.join(spark.createDataFrame([(x,) for x in every], "b string"), F.expr(f"a != b and abs(char_length(a) - char_length(b)) <= {longer} / 10"))
    assert near.filter(f"levenshtein(a, b, int({longer} / 10)) >= 0").select("a").distinct().count() == len(every) - len(kept)


def test_short_lines_and_lines_without_blanks_are_found(make_documents):
    # made up for the test
    unbroken = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(60))
    changed = unbroken[:30] + "\u4e8c" + unbroken[31:]
    docs = make_documents([f"All rights reserved\n{unbroken}\nfirst", f"second\n{unbroken}\nAll rights reserved.", f"{changed}\nthird"])
    assert [r.text for r in d.remove_repeated_lines(docs).orderBy("doc_id").collect()][1:] == ["second", "third"]


def test_lines_with_other_figures_stay(make_documents):
    # made up for the test
    rows = ["Population of the town in 1950 and 2000: 18,204 and 35,977", "Population of the town in 1871 and 1935: 46,390 and 72,518"]
    docs = make_documents([*rows, f"{rows[1]}\nend"])
    assert [r.text for r in d.remove_repeated_lines(docs).orderBy("doc_id").collect()] == [*rows, "end"]


def test_stage_drops_emptied_documents(spark, make_documents):
    docs = make_documents([SHARED, SHARED, "", f"{SHARED}\nown"])
    docs = docs.withColumns({c: F.lit("own") for c in ("removed_lines", "lines", "row", "key")})
    left = d.drop_repeated_lines(spark, docs, "")
    assert {tuple(r)[5:] for r in left.collect()} == {("own",) * 4}
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in left.collect()} == {(0, SHARED, len(SHARED)), (2, "", 0), (3, "own", 3)}
    assert d.drop_repeated_lines(spark, docs.limit(0), "").count() == 0


def test_edit_limit_equals_the_full_distance_table():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(4)
    for _ in range(3000):
        a = "".join(rng.choices("ab ", k=rng.randrange(15)))
        cut, end = sorted(rng.choices(range(len(a) + 1), k=2))
        b = a[:cut] + "".join(rng.choices("ab ", k=rng.randrange(3))) + a[end if rng.random() < 0.3 else cut:]
        most = rng.randrange(5)
        assert d.within_edits(a, b, most) == (distance(a, b) <= most), (a, b, most)


def test_near_rows_are_found_in_groups_of_any_size(monkeypatch):
    bits = np.random.default_rng(1).integers(0, 1 << 63, (40, 2), np.uint64)
    bits[7] = bits[3]
    keys = np.repeat([1, 2, 3], [10, 28, 2])
    assert np.flatnonzero(d.with_near_one(keys, bits)).tolist() == [3, 7]
    monkeypatch.setattr(d, "MEMBERS", 12)  # the group of 28 is larger and stays whole
    assert np.flatnonzero(d.with_near_one(keys, bits)).tolist() == [3, 7, *range(10, 38)]


def test_only_possible_repeats_are_compared_by_text(make_documents, monkeypatch):
    # made up for the test: lines without a near one must not be read again
    rng = random.Random(3)
    own = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=90)) for _ in range(60)]
    read, texts = [], d._line_texts
    monkeypatch.setattr(d, "_line_texts", lambda docs, lines: read.append(lines.count()) or texts(docs, lines))
    left = d.remove_repeated_lines(make_documents([*own, LONG, MOVED])).filter("removed_lines > 0").collect()
    assert [r.doc_id for r in left] == [61] and read == [2]


def test_documents_without_repeats_are_not_moved(spark, make_documents):
    # made up for the test
    rng = random.Random(9)
    own = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=90)) for _ in range(59)]
    docs = make_documents([SHARED, *own, SHARED])
    docs = spark.createDataFrame(docs.orderBy(F.desc("doc_id")).collect(), docs.schema)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        rows = d.remove_repeated_lines(docs).collect()
    finally:
        spark.conf.set(key, before)
    assert [r.doc_id for r in rows if r.removed_lines] == [60]
    assert [r.doc_id for r in rows if not r.removed_lines] == list(range(59, -1, -1))
