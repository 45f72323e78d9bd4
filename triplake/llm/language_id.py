"""Language identification from averaged embeddings of hashed character groups.

Every two and three neighbouring characters of a text are hashed to an
embedding; a linear softmax over their average names the language. The model
is trained by stochastic gradient descent on a bounded sample, and part of
the sample sets the probability scale and the level below which a
prediction should be rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS, WIDTH = 1 << 13, 16
SAMPLE = 3000  # labelled documents that train the model, about as many of each language, whatever the size of the corpus
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")  # and numerals such as ½, which are told apart afterwards


def group_counts(text: str) -> np.ndarray:
    """How often each hashed group of two or three characters occurs in the whole text."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    two = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] * np.uint32(0xC2B2AE3D) + c[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.bincount(two >> shift, minlength=BUCKETS) + np.bincount(three >> shift, minlength=BUCKETS)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Embeddings and softmax folded into one score per character group and language."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, scale: float, accept: float):
        self.languages, self.weights, self.bias, self.scale, self.accept = languages, weights, bias, scale, accept

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` with 0 for a text without a letter."""
        if not text or not self.languages or not any(m[0].isalpha() for m in LETTER.finditer(text)):
            return UNKNOWN, 0.0
        counts = group_counts(text)
        p = _softmax(self.scale * (counts @ self.weights / counts.sum() + self.bias))
        return self.languages[int(p.argmax())], float(p.max())


def train(counts: np.ndarray, labels: np.ndarray, passes: int = 12, rate: float = 4.0, seed: int = 1) -> LanguageModel:
    """Fit on four fifths of the rows; the rest calibrates the scale and the rejection level.

    The rejection level is the lowest probability from which at least 99% of
    the calibration rows are right.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    rng = np.random.default_rng(seed)
    x = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    y = np.searchsorted(languages, labels)
    order = rng.permutation(len(x))
    held, fit = order[:len(x) // 5], order[len(x) // 5:]
    embed = rng.normal(0, 0.3, (BUCKETS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for n in range(passes):
        rng.shuffle(fit)
        for at in range(0, len(fit), 32):
            rows = fit[at:at + 32]
            mean = x[rows] @ embed
            error = _softmax(mean @ out + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            step = rate * (1 - n / passes) / len(rows)
            back = error @ out.T
            out -= step * mean.T @ error
            bias -= step * 0.1 * error.sum(axis=0)
            embed -= 20 * step * x[rows].T @ back
    weights, scale, accept = embed @ out, 1.0, 0.0
    if len(held):
        scores, truth = x[held] @ weights + bias, y[held]
        loss = lambda s: -np.log(_softmax(s * scores)[np.arange(len(held)), truth] + 1e-12).mean()
        scale = float(min(2.0 ** np.arange(-3, 5, 0.5), key=loss))
        p = _softmax(scale * scores)
        best = np.argsort(-p.max(axis=1))
        right = np.cumsum(p.argmax(axis=1)[best] == truth[best]) / np.arange(1, len(best) + 1)
        enough = np.flatnonzero(right >= 0.99)
        accept = float(p.max(axis=1)[best][enough[-1]]) if len(enough) else 1.0
    return LanguageModel(languages, weights, bias, scale, accept)


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on about ``sample`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``), as many of each language as it has.

    The ids' hashes choose the rows while the table is read, so only their counts move.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for text, lang in zip(part["text"], part["lang"], strict=True):
                counts = group_counts(text)
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": [lang], "used": [used.astype(np.int32)], "n": [counts[used].astype(np.int32)]})

    labelled = labelled.dropna(subset=["text", "lang"])
    sizes = labelled.groupBy("lang").count().collect()  # one row per language
    shares = {r.lang: sample / len(sizes) / r["count"] for r in sizes}
    share = F.create_map(*(F.lit(x) for entry in shares.items() for x in entry))[F.col("lang")] if shares else F.lit(0.0)
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share * (1 << 40))
    rows = chosen.select("text", "lang").mapInPandas(count, "lang string, used array<int>, n array<int>").toPandas()
    counts = np.zeros((len(rows), BUCKETS), np.float32)
    for i, (used, n) in enumerate(zip(rows["used"], rows["n"], strict=True)):
        counts[i, used] = n
    return train(counts, rows["lang"].to_numpy(dtype=object))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``; only the text is looked at."""
    def predict(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [model.predict(t) for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found],
                                "accepted": [f[0] != UNKNOWN and f[1] >= model.accept for f in found]})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """Documents that never train the model: a quarter by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
