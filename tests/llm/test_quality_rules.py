import re

from pyspark.sql import functions as F

from tests.llm.plain import repeated_words, words
from triplake.llm import quality_rules as q

# texts made up for the test
SAID = "one two three four five six seven eight nine ten "
ODD = [None, "", " \n\t ", "a", SAID * 3, SAID + "and " + SAID, "x " * 40, "same line\nsame line\n\n \nsame line\r\nlast",
       "nbsp\u00a0joined\u2003here # $ % é", " ".join(f"w{i}" for i in range(20_000)) + " " + SAID * 2, "A B C " * 9]


def expected(text):
    text, ws = text or "", words(text)
    lines = [x for x in text.split("\n") if words(x)]
    return (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated_words(ws))


def test_measures_equal_a_plain_count(spark, data_root, make_documents):
    for docs in (make_documents(ODD), spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")):
        rows = q.quality_ledger(docs).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text)
            assert bool(r.failures & q.BITS["too_short"]) == (r.n_words < 20)
            assert bool(r.failures & q.BITS["repeated_windows"]) == (100 * r.n_repeat_words > 30 * r.n_words)


def test_ablation_agrees_with_the_ledger(make_documents):
    ledger = q.quality_ledger(make_documents(ODD))
    failed = [r.failures for r in ledger.collect()]
    for r in q.ablation(ledger, q.DEFAULT).collect():
        bit = q.BITS[r.rule]
        assert r.failed == sum(f & bit > 0 for f in failed)
        assert r.kept_without == sum(f & ~bit == 0 for f in failed)
    assert {r.kept_without for r in q.ablation(ledger.limit(0), q.BASE).collect()} == {0}


def test_default_policy_separates_labelled_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = q.quality_verdicts(spark, f"{data_root}/sf0.01").join(labels, "doc_id").filter("n_words >= 20")
    good, junk = (judged.filter(F.col("quality") == v).agg(F.avg(F.col("kept").cast("int"))).first()[0] for v in (1, 0))
    assert good > 0.97 and junk < 0.1


def test_stage_keeps_columns_and_empty_tables(spark, make_documents):
    docs = make_documents([*ODD, " ".join(f"word{i}" for i in range(50))]).withColumn("n_words", F.lit("kept as it is"))
    kept = q.keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns and {r.n_words for r in kept.collect()} == {"kept as it is"}
    assert q.keep_good_documents(spark, docs.limit(0), "").count() == 0
