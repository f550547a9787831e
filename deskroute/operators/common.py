"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast after a size check; bigger sides are shuffled.
BROADCAST_ROW_LIMIT = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether `df` has at most `max_rows` rows, found by one counting job."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast when it has at most `max_rows` rows, else leave it to a shuffle join.

    The check runs one counting job. Use it for dimensions whose size is not promised; sides with
    a bound by construction (four queue documents, a capped pass) are broadcast directly.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


# A key with more rows than this on the left is spread over SALTS tasks.
HOT_ROWS = 1_000_000
SALTS = 64


def join_hot(left: DataFrame, right: DataFrame, key: str, spread: str, how: str = "inner",
             counted: DataFrame | None = None) -> DataFrame:
    """Join two tables on `key`, where single keys may hold a large share of the rows on the left.

    The rows of such a key are dealt to SALTS parts by a hash of the column `spread`, and its rows on the right
    are repeated for each part. Rows without a key, which match nothing, are dealt in the same way. Keys are counted in
    `counted`, a table that the left one comes from, where the left one itself is costly to work out twice. Hot keys are sent to all tasks: they are at most one in HOT_ROWS rows.
    """
    hot = F.broadcast((left if counted is None else counted).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > HOT_ROWS)
                      .select(key, F.lit(True).alias("_hot")))
    salt = F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(spread), F.lit(SALTS))).otherwise(F.lit(0))
    every = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = left.join(hot, key, "left").withColumn("_salt", salt.cast("int")).drop("_hot")
    repeated = right.join(hot, key, "left").withColumn("_salt", F.explode(every)).drop("_hot")
    return dealt.join(repeated, [key, "_salt"], how).drop("_salt")
