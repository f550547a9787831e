"""Scalar column helpers shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case(c: Column | str) -> Column:
    """Lower-cased text: the comparison key that ignores letter case."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def normalize_key(c: Column | str) -> Column:
    """Lower-cased text without leading and trailing U+0020 spaces (tabs stay)."""
    return F.trim(fold_case(c))


def collated_equals(a: Column | str, b: Column | str) -> Column:
    """Case-insensitive equality that keeps spaces significant; null compares as null."""
    return fold_case(a) == fold_case(b)


def round_robin_slot(rank: Column | str, n: Column | str) -> Column:
    """1-based rotation slot of a 1-based rank over n members: (rank - 1) mod n + 1."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n) if isinstance(n, str) else n
    return F.pmod(rank - F.lit(1), n) + F.lit(1)


def batch_number(key: Column | str, size: int) -> Column:
    """Batch of a 1-based key: keys 1..size are batch 0, size+1..2*size batch 1; keys below 1 none."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(key >= 1, F.floor((key - F.lit(1)) / F.lit(size)).cast("bigint"))


def stamp_time(as_of: _dt.datetime | None = None) -> Column:
    """One timestamp for a whole run: the given time, or the driver's clock when the run starts."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    return F.lit(as_of).cast("timestamp")
