import pytest
from pyspark.sql import functions as F

from triplake.llm import source_mix as m


def plain_targets(sizes, share=1.5, weights=(3, 1, 2)):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return out


def test_mix_meets_targets(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = m.source_mix(spark, f"{data_root}/{folder}").collect()
        assert len(rows) == spark.read.parquet(f"{data_root}/{folder}/documents.parquet").count()
        sizes, taken, largest = {}, {}, {}
        for r in rows:
            sizes[r.source] = sizes.get(r.source, 0) + r.size
            taken[r.source] = taken.get(r.source, 0) + r.taken
            largest[r.source] = max(largest.get(r.source, 0), r.size)
            assert r.taken in (0, r.size, 2 * r.size)
        want = plain_targets(sizes)
        for r in rows:
            assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        for s in sizes:
            assert abs(taken[s] - want[s]) <= largest[s] / 2 + 1


def test_result_does_not_depend_on_bins_or_partitions(spark, data_root, monkeypatch):
    sized = m.document_sizes(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    first = {r.doc_id: r.taken for r in m.mix_sources(sized).collect()}
    monkeypatch.setattr(m, "ROWS_PER_BIN", 7)
    assert {r.doc_id: r.taken for r in m.mix_sources(sized.repartition(5)).collect()} == first


def test_higher_quality_is_drawn_more_often(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(10).cast("long").alias("size"),
                                    F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("weight"))
    mixed = m.mix_sources(rows, share=0.3).groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.sum("taken").alias("n")).collect()
    drawn = {r.odd: r.n for r in mixed}
    assert sum(drawn.values()) == 12_000 and drawn[0] > 2 * drawn[1]


def test_stage_repeats_whole_documents(spark, make_documents):
    docs = make_documents([None, "", "a b c", "d e", "f g h i", "j"])
    drawn = m.draw_mix(spark, docs, "")
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} <= {2, 3, 4, 5}
    assert m.draw_mix(spark, docs.limit(0), "").count() == 0
