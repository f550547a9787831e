"""Loading checks: declared lengths, keys and defaults, with rejected rows kept for quarantine.

Length limits count Unicode code points, as Spark's `length` does. Key checks are one partial
aggregate per key (the smallest and largest whole row), so a hot key is combined map-side and a
ticket conflicts exactly when its smallest and largest rows differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskroute.functions.vocab import pool_of, queue_of_topic
from deskroute.sources.schemas import (
    DEVELOPER_DEFAULTS,
    DEVELOPER_LIMITS,
    DEVELOPERS,
    REQUEST_DEFAULTS,
    REQUEST_LIMITS,
    REQUESTS,
    TICKET_LIMITS,
    TICKETS,
)


def overlong_columns(limits: dict[str, int]) -> Column:
    """Array of the names of columns whose value is longer than its limit (empty when none)."""
    flags = [F.when(F.length(F.col(c)) > F.lit(n), F.lit(c)) for c, n in limits.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def first_overlong(limits: dict[str, int]) -> Column:
    """The first column, in declared order, whose value breaks its limit; null when none does."""
    return F.try_element_at(overlong_columns(limits), F.lit(1))


def apply_defaults(df: DataFrame, schema: T.StructType, defaults: dict) -> DataFrame:
    """Add each omitted column of `schema` that has a default, filled with it on every row.

    Present columns keep their values, explicit nulls included.
    """
    have = set(df.columns)
    out = df
    for f in schema.fields:
        if f.name not in have and f.name in defaults:
            out = out.withColumn(f.name, F.lit(defaults[f.name]).cast(f.dataType))
    return out.select(*[f.name for f in schema.fields if f.name in out.columns],
                      *[c for c in out.columns if c not in {f.name for f in schema.fields}])


def _quarantine(rows: DataFrame, reason: Column, column: Column) -> DataFrame:
    return rows.select("*", reason.alias("reason"), column.alias("column_name"))


# ---------------------------------------------------------------------------------------------
# Tickets


def ticket_keys(tickets: DataFrame) -> DataFrame:
    """Per ticket: its row count and whether all its rows are equal (`_same`), with the row."""
    row = F.struct(*[F.col(f.name) for f in TICKETS.fields])
    return tickets.groupBy("ticket").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                                         F.count(F.lit(1)).alias("_n")).select(
        "ticket", "_n", (F.col("_lo") == F.col("_hi")).alias("_same"), F.col("_lo").alias("_row"))


def load_tickets(tickets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted, rejected, counts) for the ticket export.

    A row is rejected for a null ticket, an overlong value, or a ticket that appears with
    differing values (all its rows). Accepted tickets load once whatever their repeats.
    Rejected rows carry `reason` (null_key, too_long, conflicting_key) and `column_name`.
    """
    cols = [f.name for f in TICKETS.fields]
    keys = ticket_keys(tickets.where(F.col("ticket").isNotNull()))
    long_col = first_overlong(TICKET_LIMITS)
    good = keys.where(F.col("_same")).select("_n", "_row.*")
    accepted = good.where(long_col.isNull()).select(*cols)
    conflicts = keys.where(~F.col("_same")).select("ticket")
    marked = tickets.withColumn("_long", long_col)
    row_level = marked.where(F.col("ticket").isNull() | F.col("_long").isNotNull())
    rejected = _quarantine(
        row_level, F.when(F.col("ticket").isNull(), F.lit("null_key")).otherwise(F.lit("too_long")),
        F.when(F.col("ticket").isNotNull(), F.col("_long"))).drop("_long")
    conflicting = _quarantine(
        marked.where(F.col("_long").isNull()).join(conflicts, "ticket", "left_semi"),
        F.lit("conflicting_key"), F.lit(None).cast("string")).drop("_long")
    rejected = rejected.unionByName(conflicting)
    counts = good.where(long_col.isNull()).agg(
        F.count(F.lit(1)).alias("accepted"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated"))
    counts = counts.crossJoin(rejected.agg(F.count(F.lit(1)).alias("rejected")))
    return accepted, rejected, counts


def constraint_violations(tickets: DataFrame) -> DataFrame:
    """Per (ticket, violation, column): the rows breaking the declared key or lengths.

    null_key and too_long are row checks, counted by one aggregate over the exploded
    violations; repeated_key counts all rows of a ticket that occurs more than once.
    """
    per_row = F.concat(
        F.when(F.col("ticket").isNull(), F.array(F.struct(
            F.lit("null_key").alias("v"), F.lit(None).cast("string").alias("c"))))
        .otherwise(F.array().cast("array<struct<v:string,c:string>>")),
        F.transform(overlong_columns(TICKET_LIMITS),
                    lambda c: F.struct(F.lit("too_long").alias("v"), c.alias("c"))))
    rows = (tickets.select("ticket", F.explode(per_row).alias("_x"))
            .groupBy("ticket", F.col("_x.v").alias("violation"), F.col("_x.c").alias("column_name"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
    repeated = (tickets.where(F.col("ticket").isNotNull()).groupBy("ticket")
                .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
                .select("ticket", F.lit("repeated_key").alias("violation"),
                        F.lit(None).cast("string").alias("column_name"), "n_rows"))
    return rows.unionByName(repeated)


# ---------------------------------------------------------------------------------------------
# Requests and developers


def load_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) request rows: defaults filled, overlong rows rejected, queue derived.

    Requests have no key, so every accepted row stays, repeats included.
    """
    filled = apply_defaults(requests, REQUESTS, REQUEST_DEFAULTS)
    long_col = first_overlong(REQUEST_LIMITS)
    marked = filled.withColumn("_long", long_col)
    accepted = marked.where(F.col("_long").isNull()).select(
        "ticket_id", "ticket_content", "topic_category",
        queue_of_topic(F.col("topic_category")).alias("category"), "flag")
    rejected = _quarantine(marked.where(F.col("_long").isNotNull()), F.lit("too_long"),
                           F.col("_long")).drop("_long")
    return accepted, rejected


def load_developers(developers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) roster rows: workload default 0, rows with an overlong value or a
    null or repeated dev_id rejected (all rows of a repeated id), pool derived."""
    filled = apply_defaults(developers, DEVELOPERS, DEVELOPER_DEFAULTS)
    repeats = (filled.where(F.col("dev_id").isNotNull()).groupBy("dev_id")
               .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("dev_id"))
    marked = (filled.join(repeats.withColumn("_rep", F.lit(True)), "dev_id", "left")
              .withColumn("_long", first_overlong(DEVELOPER_LIMITS)))
    reason = (F.when(F.col("dev_id").isNull(), F.lit("null_key"))
              .when(F.col("_rep"), F.lit("repeated_key"))
              .when(F.col("_long").isNotNull(), F.lit("too_long")))
    marked = marked.withColumn("_reason", reason)
    accepted = marked.where(F.col("_reason").isNull()).select(
        "dev_id", "task_description", "category", "skill",
        pool_of(F.col("category")).alias("mapped_filed_against"), "n_issues")
    cols = [f.name for f in DEVELOPERS.fields]
    rejected = marked.where(F.col("_reason").isNotNull()).select(
        *cols, F.col("_reason").alias("reason"),
        F.when(F.col("_reason") == "too_long", F.col("_long")).alias("column_name"))
    return accepted, rejected
