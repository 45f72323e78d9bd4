"""Score whole documents with a recurrent language model and with plain word counts.

Words are counted over all training documents. The counts give the unigram
score, the model's vocabulary and the share of each rare word in its class.
The recurrent weights are trained on all these documents, where the texts lie,
each document once. The tasks' weights are averaged after every third of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import recurrent as net
from triplake.llm.words import byte_words
from triplake.session import materialize

END = b" "  # closes every text; no word contains a blank
SHIPPED = 200_000  # most frequent words sent to every task; rarer ones are looked up by a join
TASK_TOKENS = 1_000_000  # a task trains on at least as many, so that its weights are worth averaging
HELD_TOKENS = 2_000_000  # tokens that a task holds in memory
ROUNDS = 3  # averages of the weights while training, each after an equal share of the texts


def ending(word: bytes) -> int:
    """Class of a word outside the frequent ones, by its last two bytes."""
    return int.from_bytes(word[-2:], "big") * 2654435761 % (1 << 32) * net.ENDINGS >> 32


def _count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        counts: Counter[bytes] = Counter()
        for text in part["text"]:
            counts.update(byte_words(text))
        counts[END] += len(part)
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values()), "ending": [ending(w) for w in counts]})


class Vocabulary:
    """The shipped words with their counts, and the size of every class of rarer words."""

    def __init__(self, words: list[bytes], counts: list[int], endings: dict[int, tuple[int, int]]):
        self.index = {w: i for i, w in enumerate(words)}
        self.tokens = sum(n for n, _ in endings.values())
        self.frequent = net.frequent_words(sum(kinds for _, kinds in endings.values()))
        n = np.array(counts, np.float64)
        self.counts = np.append(n, 0)
        self.log_counts = np.append(np.log10(n + 1), 0)
        groups = np.array([ending(w) for w in words], int)
        self.symbols = np.append(np.where(np.arange(len(words)) < self.frequent, np.arange(len(words)), self.frequent + groups), 0).astype(np.int32)
        tokens, kinds = (np.array([endings.get(g, (0, 0))[i] for g in range(net.ENDINGS)], float) for i in (0, 1))
        first = slice(0, self.frequent)
        tokens -= np.bincount(groups[first], n[first], net.ENDINGS)
        kinds -= np.bincount(groups[first], minlength=net.ENDINGS)
        self.symbol_counts = np.concatenate([np.pad(n[first], (0, self.frequent - len(n[first]))), tokens])
        self.log_sizes = np.concatenate([np.zeros(self.frequent), np.log10(tokens + kinds + 1)])

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Places in the vocabulary (-1: not shipped), symbols, and the words that were not shipped."""
        words = [*byte_words(text), END]
        places = np.fromiter((self.index.get(w, -1) for w in words), np.int32, len(words))
        symbols = self.symbols[places]
        other = np.flatnonzero(places < 0)
        rare = [words[i] for i in other]
        symbols[other] = [self.frequent + ending(w) for w in rare]
        return places, symbols, rare


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``ending`` and count ``n`` over all texts, each text's end included."""
    return docs.select("text").mapInPandas(_count, "word binary, n long, ending int").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame, most: int = SHIPPED) -> tuple[Vocabulary, int, int]:
    """The at most ``most`` words above one count, with the numbers of all tokens and of all different ones."""
    endings = {r.ending: (r.n, r.words) for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    levels = counts.groupBy("n").count().orderBy(F.desc("n")).limit(most + 1).collect()  # no more levels than words can be shipped
    level, shipped = math.inf, 0
    for n, words in levels:
        if shipped + words > most:
            break
        level, shipped = n, shipped + words
    rows = counts.filter(F.col("n") >= level).select("word", "n").toPandas() if shipped else pd.DataFrame({"word": [], "n": []})
    rows["word"] = rows["word"].map(bytes)
    rows = rows.sort_values(["n", "word"], ascending=[False, True])
    total, different = (sum(e[i] for e in endings.values()) for i in (0, 1))
    return Vocabulary(list(rows["word"]), list(rows["n"]), endings), total, different


def fit(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """Recurrent weights from all ``docs``: each task trains on its own texts, then the weights are averaged by tokens.

    Every round takes an equal share of the texts, by their hash, and starts from the last average.
    """
    spark = docs.sparkSession
    weights = net.initial_weights(vocabulary.symbol_counts)
    words = spark.sparkContext.broadcast(vocabulary)
    for turn in range(rounds):
        start = spark.sparkContext.broadcast(weights)

        def learn(parts: Iterator[pd.DataFrame], start=start) -> Iterator[pd.DataFrame]:
            learnt, texts, held, tokens = start.value, [], 0, 0
            for text in (t for part in parts for t in part["text"]):
                texts.append(words.value.read(text)[1])
                held, tokens = held + len(texts[-1]), tokens + len(texts[-1])
                if held >= HELD_TOKENS:
                    learnt, texts, held = net.train(learnt, texts), [], 0
            if tokens:
                yield pd.DataFrame({"tokens": [float(tokens)], "weights": [net.flatten(net.train(learnt, texts))]})

        share = docs.select("text").coalesce(vocabulary.tokens // TASK_TOKENS + 1).filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        learnt = share.mapInPandas(learn, "tokens double, weights array<float>").select("tokens", array_to_vector("weights").alias("weights"))
        mean = [Summarizer.mean(F.col("weights"), F.col("tokens")).alias("weights"), F.sum("tokens").alias("tokens")]
        last = learnt.groupBy(F.spark_partition_id() % 64).agg(*mean).agg(*mean).first()  # in two steps, so that no task adds up all
        if last.tokens:
            weights = net.unflatten(last.weights.toArray(), weights)
    return weights


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every whole text by the recurrent model (``score``) and by word counts (``base_score``).

    Both frames have ``doc_id`` and ``text``; a null text is an empty one, which
    still has its end to predict. ``n_known`` counts the tokens seen in training
    and ``train_tokens`` all tokens there. Without training texts every token
    is equally unknown. ``doc_id`` must be unique.
    """
    counts = materialize(count_words(training), "word-counts")
    vocabulary, total, different = read_vocabulary(counts)
    weights = fit(training, vocabulary)
    words = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = words.value
        for part in parts:
            texts, rows = [], []
            for text in part["text"]:
                places, symbols, rare = v.read(text)
                texts.append(symbols)
                rows.append((len(places), int((places >= 0).sum()), v.log_counts[places].sum(),
                             v.log_counts[places[symbols >= v.frequent]].sum() - v.log_sizes[symbols].sum(), rare))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "inside", "rare"])
            out.insert(0, "doc_id", part["doc_id"].to_numpy())
            out["inside"] += net.log_likelihoods(weights, texts) / math.log(10)
            yield out

    scored = materialize(docs.select("doc_id", "text").mapInPandas(
        score, "doc_id long, n_tokens long, n_known long, base double, inside double, rare array<binary>"), "scores")
    rare = scored.select("doc_id", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("doc_id").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * math.log10(total + different + 1)).alias("base_score"), (F.col("inside") + logs).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Documents that never train the model: a seventh by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by models that learn from those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, docs.filter(~held_out(F.col("doc_id")))).withColumn("held_out", held_out(F.col("doc_id")))
