"""The word rule shared by the text operators, as Spark columns and as Python bytes, and the key of documents.

A word is a run of characters other than the six ASCII white-space characters
(blank, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Array of the text's words in order; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so other alphabets keep their letters."""
    return F.translate(text, UPPER, LOWER)


def document_key() -> Column:
    """The ``doc_id``, or a checksum of the text for a document without one, so that joins do not lose it."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def byte_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text with A to Z lower-cased; bytes split on exactly the six white-space characters."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []
