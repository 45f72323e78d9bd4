import zlib

from pyspark.sql import functions as F

from triplake.llm import histogram_shards as h


def check(rows, shards):
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    assert set(by_shard) <= set(range(shards))
    for part in by_shard.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    return {s: sum(r.size for r in part) for s, part in by_shard.items()}


def test_documents_fill_shards_evenly(spark, data_root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = h.document_shards(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(texts)
    for r in rows:
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
    filled, largest = check(rows, 40), max(r.size for r in rows)
    ideal = sum(filled.values()) / 40
    assert all(abs(b - ideal) <= largest + 0.001 * ideal for b in filled.values())


def test_one_text_with_most_rows_is_cut(spark, monkeypatch):
    monkeypatch.setattr(h, "ROWS_PER_CELL", 100)
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    filled = check(h.shard_by_bytes(h.document_keys(docs), 8).collect(), 8)
    assert len(filled) == 8 and max(filled.values()) < 1.02 * min(filled.values())


def test_odd_tables(spark, data_root, make_documents):
    assert h.shard_by_bytes(h.document_keys(make_documents([None]).limit(0)), 4).count() == 0
    same = make_documents([None, "", "x"]).withColumn("doc_id", F.lit(1).cast("long"))
    assert h.shard_by_bytes(h.document_keys(same), 4).count() == 3
    check(h.document_shards(spark, f"{data_root}/odd").collect(), 40)
