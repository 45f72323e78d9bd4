"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a new policy, an older policy version or an
ablation is a bit test over the ledger and never reads a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.words import NOT_SPACE, words

WINDOW = 8  # words in a window that counts as repeated text

#: Rule name to failure condition over the measurements; the position in this mapping is the rule's bit.
RULES = {
    "too_short": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
}
BITS = {name: 1 << i for i, name in enumerate(RULES)}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document passes if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[r] for r in self.rules)


BASE = Policy("base", 1, ("too_short", "repeated_windows"))
DEFAULT = Policy("default", 1, tuple(RULES))


def _repeat_positions(windows: Column) -> Column:
    """Ascending start positions of the windows whose hash occurs at least twice."""
    return F.sort_array(F.transform(
        F.filter(windows, lambda x, i: (x["h"] == F.get(windows, i - 1)["h"]) | (x["h"] == F.get(windows, i + 1)["h"])),
        lambda x: x["i"],
    ))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Add each rule's measurement and the bitmask ``failures`` to every row of ``docs``.

    Works on the whole ``text``; a null or empty text measures zero everywhere
    and fails ``too_short``. Rows are never merged, so repeated rows and keys
    stay. Columns named like a measurement or ``failures`` are replaced; names
    starting with ``_q_`` are reserved while the ledger is built.
    """
    text = F.coalesce("text", F.lit(""))
    w, hashes, ordered, starts = (F.col(f"_q_{c}") for c in ("words", "hashes", "ordered", "starts"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    df = docs.withColumns({"_q_words": words(F.col("text")), "_q_lines": lines})
    df = df.withColumn("_q_hashes", F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))))
    # only texts with a repeated window pay for the sort
    df = df.withColumn("_q_ordered", F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(
        F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("_q_starts", _repeat_positions(ordered))
    covered = F.aggregate(
        F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    df = df.withColumns({
        "n_words": F.size(w).cast("long"),
        "word_chars": F.char_length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("_q_lines").cast("long"),
        "n_dup_lines": (F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }).drop("_q_words", "_q_lines", "_q_hashes", "_q_ordered", "_q_starts")
    bits = [F.when(F.expr(rule), F.lit(BITS[name])).otherwise(F.lit(0)) for name, rule in RULES.items()]
    # a generated column: filters on it stay above the measurements instead of repeating them
    return df.drop("failures").select("*", F.explode(F.array(sum(bits[1:], bits[0]).cast("long"))).alias("failures"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents it fails, documents only it rejects, and documents kept without it.

    One aggregate over the failure bits; an empty ledger gives zeros.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    counts = ledger.agg(F.count_if(failed == 0).alias("kept"), *(
        c for r in policy.rules for c in (
            F.count_if(failed.bitwiseAND(F.lit(BITS[r])) != 0).alias(f"failed_{r}"),
            F.count_if(failed == BITS[r]).alias(f"only_{r}"))))
    per_rule = [F.struct(F.lit(r).alias("rule"), F.col(f"failed_{r}").alias("failed"), F.col(f"only_{r}").alias("failed_only_this"),
                         (F.col("kept") + F.col(f"only_{r}")).alias("kept_without")) for r in policy.rules]
    return counts.select(F.inline(F.array(*per_rule))).withColumns(
        {"policy": F.lit(policy.name), "version": F.lit(policy.version)})


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the default policy's verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return quality_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(DEFAULT).alias("kept"), "failures", "n_lines", "n_capitals")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the default policy, columns unchanged."""
    return quality_ledger(docs.withColumn("_q_row", F.struct(*docs.columns))).filter(passes(DEFAULT)).select("_q_row.*")
