"""Models that learn from the corpus: held-out accuracy, and exact counts against plain Python."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.plain import LOWER, words
from triplake.llm import language_id, recurrent, text_scores


def test_scores_beat_word_counts_on_held_out_texts(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = text_scores.document_scores(spark, f"{data_root}/sf0.01").collect()
    tokens = {i: [*words((t or "").translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(w for r in rows if not r.held_out for w in tokens[r.doc_id])
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_more_texts_improve_held_out_scores(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text").repartition(8, "doc_id")
    held = text_scores.held_out(F.col("doc_id"))
    score, base = text_scores.score_texts(docs.filter(held), docs.filter(~held)).agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.931 * base


def test_rare_words_by_join_equal_shipped_words(spark, make_documents, monkeypatch):
    docs = make_documents([None, "", "a b c a", "b c d " * 30, "e f", "Ä g"])
    monkeypatch.setattr(text_scores, "fit", lambda _docs, vocabulary: recurrent.initial_weights(vocabulary.symbol_counts))
    every = {r.doc_id: r for r in text_scores.score_texts(docs, docs.filter("doc_id < 4")).collect()}
    assert every[0].n_tokens == 1 and every[0].score == every[1].score
    assert every[4].n_known == 1 and all(math.isfinite(r.score) and r.score < 0 for r in every.values())
    nothing = text_scores.score_texts(docs, docs.limit(0)).collect()
    assert all(r.base_score == 0 and r.train_tokens == 0 for r in nothing)


def test_probabilities_of_all_symbols_add_up_to_one():
    rng = np.random.default_rng(2)
    symbols = recurrent.frequent_words(0) + recurrent.ENDINGS
    w = recurrent.initial_weights(rng.integers(1, 90, symbols))
    w = recurrent.train(w, [rng.integers(0, symbols, 60).astype(np.int32) for _ in range(8)])
    start = rng.integers(0, symbols, 40).astype(np.int32)
    before = recurrent.log_likelihoods(w, [start])[0]
    after = recurrent.log_likelihoods(w, [np.append(start, s).astype(np.int32) for s in range(symbols)])
    assert np.exp(after - before).sum() == pytest.approx(1, abs=1e-3)


def test_language_of_held_out_documents(spark, data_root, make_documents):
    rows = language_id.document_languages(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id").filter("held_out and lang is not null").collect()
    judged = [r for r in rows if r.lang_pred != "und"]
    assert sum(r.lang_pred == r.lang for r in judged) > 0.97 * len(judged)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark, make_documents):
    docs = make_documents([None, "", "12 | ½² Ⅳ ①", "word", "x" * 300_000])
    unlearnt = language_id.fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language_id.identify(docs, unlearnt).collect()} == {"und"}
    learnt = language_id.fit_languages(docs)
    assert [r.lang_pred for r in language_id.identify(docs, learnt).orderBy("doc_id").collect()] == ["und", "und", "und", "en", "en"]
    assert language_id.identify(docs.limit(0), learnt).count() == 0
