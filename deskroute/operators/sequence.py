"""Exact running counts, running maxima and dense ids without single-task windows.

A window over a whole group runs in one task, and an ordered window with no partition runs in one
task for the whole table. Queues number four, a hot ticket can hold a large share of a change feed,
and ids must be dense over everything, so those windows do not scale. The operators here cut each
group into buckets of an order-preserving key, aggregate inside each bucket with its own window,
and add an offset taken from the totals of the group's earlier buckets. The totals table has one
row per (group, bucket), so it is small wherever the plain window would have been big.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_aggregates(
    df: DataFrame,
    specs: list[tuple[str, Column | str, str, bool]],
    *,
    order: list[Column | str],
    buckets: list[Column],
    partition: list[Column | str] = (),
    split: Column | bool | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add several running aggregates over the same groups and order in one pass.

    Each spec is (out_col, value, how, inclusive): the running `how` ('sum' or 'max') of `value`
    within each partition group, rows taken in `order`; `inclusive` includes the row itself,
    otherwise only earlier rows count (null when there are none for 'max', 0 for 'sum'). 'sum'
    takes non-negative values (counts). `buckets` must be a prefix-compatible coarsening of
    `order` (ascending, nulls first): a row never sorts before a row of an earlier bucket. Ties
    in `order` are broken arbitrarily but consistently, as a ROWS frame does. `split`, a condition
    on the group, says which groups are cut into buckets: where most groups are small, only the
    large ones need to be. Without it, all are. `tasks` sets how many tasks share the rows.

    The group and bucket keys are packed into two structs, which compare nulls as equal, so the
    join to the bucket offsets is a plain equi-join on the keys the rows are already partitioned
    by: the big side is shuffled once, for the window. Totals are summed up before they are moved.
    """
    grouped = _with_group(df, buckets, partition, split)
    return running_aggregates(grouped, specs, order, tasks).drop(*GROUP_KEYS)


# The group and the bucket of a row, as columns that several steps can share.
GROUP_KEYS = ["_pg", "_pb"]


def _with_group(df: DataFrame, buckets: list[Column], partition: list[Column | str], split: Column | bool | None) -> DataFrame:
    parts = [_as_col(p) for p in partition]
    gkey = F.struct(*[p.alias(f"g{i}") for i, p in enumerate(parts)]) if parts else F.lit(0)
    bkey = F.struct(*[b.alias(f"b{i}") for i, b in enumerate(buckets)])
    return df.withColumns({"_pg": gkey, "_pb": bkey if split is None else F.when(F.lit(split), bkey)})


def deal_groups(df: DataFrame, *, buckets: list[Column], partition: list[Column | str],
                split: Column | bool | None = None, tasks: int | None = None) -> DataFrame:
    """Deal rows to tasks by group and bucket, so that `running_aggregates` and `next_value` can follow in turn.

    None of these steps moves the rows again. The arguments are those of `prefix_aggregates`.
    """
    # Spark drops a constant bucket from the keys of a window, and would move rows again that were dealt by it.
    return _dealt(_with_group(df, buckets, partition, split), tasks, ["_pg"] if split is False else GROUP_KEYS)


def _dealt(grouped: DataFrame, tasks: int | None, keys: list[str] = GROUP_KEYS) -> DataFrame:
    return grouped.repartition(*([] if tasks is None else [tasks]), *keys)


def _in_bucket(order: list[Column | str]):
    return Window.partitionBy(*GROUP_KEYS).orderBy(*[_as_col(o) for o in order])


def running_aggregates(grouped: DataFrame, specs: list[tuple[str, Column | str, str, bool]], order: list[Column | str],
                       tasks: int | None = None) -> DataFrame:
    """`prefix_aggregates` over rows that carry their GROUP_KEYS, which they keep."""
    x = grouped.withColumns({f"_pv{i}": _as_col(v) for i, (_, v, _, _) in enumerate(specs)})
    aggs = {"sum": F.sum, "max": F.max}
    totals = x.where(F.col("_pb").isNotNull()).groupBy("_pg", "_pb").agg(
        *[aggs[how](f"_pv{i}").alias(f"_pt{i}") for i, (_, _, how, _) in enumerate(specs)])
    earlier = Window.partitionBy("_pg").orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pg", "_pb", *[aggs[how](f"_pt{i}").over(earlier).alias(f"_po{i}")
                                            for i, (_, _, how, _) in enumerate(specs)])
    ordered = _in_bucket(order)
    local = {f"_pl{i}": aggs[how](f"_pv{i}").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
        for i, (_, _, how, inclusive) in enumerate(specs)}
    joined = (x if tasks is None else _dealt(x, tasks)).withColumns(local).join(offsets, GROUP_KEYS, "left")
    outs = {}
    for i, (out_col, _, how, _) in enumerate(specs):
        if how == "sum":
            outs[out_col] = (F.coalesce(F.col(f"_pl{i}"), F.lit(0))
                             + F.coalesce(F.col(f"_po{i}"), F.lit(0)))
        else:
            outs[out_col] = F.greatest(F.col(f"_pl{i}"), F.col(f"_po{i}"))
    return joined.withColumns(outs).drop(*[f"{t}{i}" for i in range(len(specs)) for t in ("_pv", "_pl", "_po")])


def next_value(grouped: DataFrame, value: str, out_col: str, order: list[Column | str]) -> DataFrame:
    """Add `out_col`, the `value` of the group's next row in `order`, to rows that carry their GROUP_KEYS."""
    held = F.struct(F.col(value).alias("v"))  # tells a next row without a value from no next row
    firsts = grouped.where(F.col("_pb").isNotNull()).groupBy("_pg", "_pb").agg(
        F.min(F.struct(*[_as_col(o).alias(f"o{i}") for i, o in enumerate(order)], held.alias("held"))).alias("_first"))
    later = firsts.select("_pg", "_pb", F.lead("_first.held").over(Window.partitionBy("_pg").orderBy("_pb")).alias("_later"))
    return (grouped.withColumn("_next", F.lead(held).over(_in_bucket(order))).join(later, GROUP_KEYS, "left")
            .withColumn(out_col, F.coalesce("_next", "_later")["v"]).drop("_next", "_later"))


def prefix_aggregate(
    df: DataFrame,
    value: Column | str,
    out_col: str,
    *,
    order: list[Column | str],
    buckets: list[Column],
    partition: list[Column | str] = (),
    how: str = "sum",
    inclusive: bool = True,
    split: Column | bool | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add `out_col` = the running `how` of `value` within each partition group; see
    `prefix_aggregates`."""
    return prefix_aggregates(df, [(out_col, value, how, inclusive)], order=order,
                             buckets=buckets, partition=partition, split=split, tasks=tasks)


def running_count(
    df: DataFrame,
    out_col: str,
    *,
    order: list[Column | str],
    buckets: list[Column],
    partition: list[Column | str] = (),
    where: Column | None = None,
    inclusive: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Running count of rows (or of rows meeting `where`) within each group, in `order`.

    With `where` unset and `inclusive` true this is `row_number()` over the group, as a BIGINT.
    """
    value = F.lit(1) if where is None else F.when(where, F.lit(1)).otherwise(F.lit(0))
    out = prefix_aggregate(df, value.cast("bigint"), out_col, order=order, buckets=buckets,
                           partition=partition, how="sum", inclusive=inclusive, tasks=tasks)
    return out.withColumn(out_col, F.col(out_col).cast("bigint"))


def numeric_buckets(c: Column | str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Order-preserving bucket of a numeric key: floor(key / width); null keys share one bucket."""
    return F.floor(_as_col(c) / F.lit(width)).cast("bigint")


def even_buckets(df: DataFrame, key: str, rows: int) -> Column:
    """Order-preserving buckets of a whole-number key, of about `rows` rows of `df` each, whatever its values are.

    Ids made from times leave wide gaps, so that a fixed width would give every row a bucket of its own. The
    width is that of the densest part of the key, found from its quantiles by a job over this one column.
    """
    steps = 1000
    n, marks = df.agg(F.count(key), F.percentile_approx(key, [i / steps for i in range(steps + 1)])).first()
    if n <= rows:
        return F.lit(0).cast("bigint")
    apart = -(-rows * steps // n)
    return numeric_buckets(key, max(1, min(b - a for a, b in zip(marks, marks[apart:]))))


def frequent(df: DataFrame, key: str, rows: int) -> Column | bool:
    """Whether a row's `key` is one of the few that have more than `rows` rows in `df`, or close to that; False if none is."""
    n = df.count()
    found = df.freqItems([key], max(rows / n, 1e-4)).first()[0] if n > rows else []
    return bool(found) and F.coalesce(F.col(key).isin([k for k in found if k is not None]), F.lit(None in found))


def dense_ids(
    df: DataFrame,
    id_col: str,
    *,
    order: list[Column | str],
    buckets: list[Column],
    start: int = 1,
    partition: list[Column | str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Dense ids start, start+1, ... in `order` (within `partition` groups when given)."""
    out = running_count(df, "_dense", order=order, buckets=buckets, partition=partition, tasks=tasks)
    return out.withColumn(id_col, (F.col("_dense") + F.lit(start - 1)).cast("bigint")).drop("_dense")
