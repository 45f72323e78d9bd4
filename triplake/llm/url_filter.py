"""Filter page addresses by host and path rules through hashed expressions.

A url expands into every host suffix joined with every path prefix that a
rule could have. Short hash prefixes find the candidates in an equi-join, the
full digest confirms them, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.words import ascii_lower

PREFIX_DIGITS = 8  # hexadecimal digits of the digest used as join key

#: Host, path and verdict of the standard rules.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule for each distinct ``host`` and ``path`` that any rule fits.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the path starts with the rule's. The longest rule wins,
    then the longer host, then ``block``. Only the distinct lengths of rule
    paths reach the driver.
    """
    lengths = sorted(r[0] for r in rules.select(F.char_length("path")).distinct().collect() if r[0] is not None)
    expression = F.concat("host", "path")
    listed = rules.dropna(subset=["host", "path"]).select(
        F.sha2(expression, 256).alias("digest"), expression.alias("rule"), F.char_length("host").alias("host_length"), "verdict")
    listed = listed.withColumn("short", F.left("digest", F.lit(PREFIX_DIGITS)))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths_here = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.char_length("path"))
    pairs = addresses.select("host", "path").distinct().withColumn("suffix", F.explode(suffixes))
    pairs = pairs.withColumn("length", F.explode(lengths_here))
    pairs = pairs.select("host", "path", F.sha2(F.concat("suffix", F.substring(F.col("path"), F.lit(1), F.col("length"))), 256).alias("full"))
    found = pairs.join(listed, F.left("full", F.lit(PREFIX_DIGITS)) == F.col("short")).filter("full = digest")
    best = F.max(F.struct(F.char_length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict"))
    return found.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    A null url or one without ``://`` has an empty host and path. Pages that no
    rule fits get a null rule and the ``default`` verdict. Rows are never merged.
    """
    placed = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    return placed.join(match_rules(placed, rules), ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default)))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's url by the standard rules."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
