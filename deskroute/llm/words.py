"""Splitting whole texts into words, the same way for every operator that works on words.

A word is a run of digits, ASCII letters and characters beyond ASCII, after A-Z are lower-cased.
In UTF-8 every byte of a character beyond ASCII is 0x80 or more, so words can be cut from bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
FOLD = bytes(b if b in WORD_BYTES else 0x20 for b in bytes(range(256)).lower())

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split() if text else []


def words_column(text: Column) -> Column:
    """The same words as an array column; an empty array for null."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(folded, GAP), "")
