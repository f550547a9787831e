"""Checks and reports over the routing stages: counts, vocabularies, coverage, load and fairness.

All are grouped aggregates with partial (map-side) aggregation, so a hot key costs one partial
row per task rather than one task holding all of its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.functions.keys import batch_number, fold_case
from deskroute.functions.vocab import QUEUES, UNCATEGORIZED

EMPTY_NOTICE = "No data in tmp_ranked_tickets"


def queue_table(spark: SparkSession) -> DataFrame:
    """The four queue names with their case-folded key: four literal rows."""
    return spark.createDataFrame([(q, q.lower()) for q in QUEUES], "queue string, _qk string")


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count (0 when empty), in the given order."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
             .select(F.lit(name).alias("stage"), "n_rows") for name, df in stages.items()]
    return reduce(DataFrame.unionByName, parts)


def max_key(df: DataFrame, key: str = "ticket") -> DataFrame:
    """One row: the highest key (null when empty) and the row count."""
    return df.agg(F.max(key).cast("bigint").alias(f"max_{key}"),
                  F.count(F.lit(1)).cast("bigint").alias("n_tickets"))


def _first_n_folded(df: DataFrame, column: str, n: int | None) -> DataFrame:
    """Distinct case-folded values of `column`: smallest spelling and row count, first `n` by the
    folded text with null first."""
    g = (df.groupBy(fold_case(column).alias("_k"))
         .agg(F.min(column).alias("spelling"), F.count(F.lit(1)).cast("bigint").alias("n_rows")))
    if n is not None:
        g = g.orderBy(F.col("_k").asc_nulls_first()).limit(n)
    return g


def distinct_values(sources: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """Per column, up to `n` distinct values ignoring case (null is a value), each shown by its
    smallest spelling, with its row count. `sources` maps a column name to a frame holding it."""
    parts = [_first_n_folded(df, col, n).select(F.lit(col).alias("column_name"), "spelling",
                                                "n_rows")
             for col, df in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def distinct_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct (a, b) pairs ignoring case (null is a value), shown by smallest spelling."""
    return (df.groupBy(fold_case(a).alias("_a"), fold_case(b).alias("_b"))
            .agg(F.min(a).alias(a), F.min(b).alias(b),
                 F.count(F.lit(1)).cast("bigint").alias("n_rows"))
            .select(a, b, "n_rows"))


def _canonical_queue(spark: SparkSession, df: DataFrame, col: str) -> DataFrame:
    q = F.broadcast(queue_table(spark))
    return df.join(q, fold_case(col) == F.col("_qk"), "inner").drop("_qk")


def assigned_summary(spark: SparkSession, assignments: DataFrame) -> DataFrame:
    """Per queue: assignment rows, distinct tickets and distinct developers."""
    x = _canonical_queue(spark, assignments, "filed_against")
    return x.groupBy("queue").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_assignments"),
        F.countDistinct("ticket").cast("bigint").alias("n_tickets"),
        F.countDistinct("dev_id").cast("bigint").alias("n_developers"))


def approx_assigned_summary(spark: SparkSession, assignments: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """Per queue: exact rows and a HyperLogLog++ estimate of distinct tickets.

    With a relative standard deviation of 1% the estimate stays within 5% of the exact count
    (five standard deviations), and its state is a fixed-size sketch per queue whatever the volume.
    """
    x = _canonical_queue(spark, assignments, "filed_against")
    return x.groupBy("queue").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("ticket", rsd).cast("double").alias("approx_tickets"))


def repeat_assignments(assignments: DataFrame) -> DataFrame:
    """Tickets with two or more assignment rows, their distinct developers, and whether one
    developer got the ticket twice."""
    g = assignments.groupBy("ticket").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_assignments"),
        F.countDistinct("dev_id").cast("bigint").alias("n_developers"))
    return (g.where(F.col("n_assignments") >= 2)
            .withColumn("same_developer_twice", F.col("n_developers") < F.col("n_assignments")))


def developer_workload(pooled: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per developer: prior load, assignments added by the run, and the total."""
    new = assignments.groupBy("dev_id").agg(F.count(F.lit(1)).cast("bigint").alias("_new"))
    return (pooled.select("dev_id", "mapped_filed_against", F.col("n_issues").alias("prior_load"))
            .join(new, "dev_id", "left")
            .select("dev_id", "mapped_filed_against", "prior_load",
                    F.coalesce("_new", F.lit(0)).cast("bigint").alias("new_assignments"),
                    (F.coalesce(F.col("prior_load"), F.lit(0)).cast("bigint")
                     + F.coalesce("_new", F.lit(0))).cast("bigint").alias("total_load")))


def pool_fairness(spark: SparkSession, pooled: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per queue pool: size, rows dealt, and the fewest and most rows any developer got."""
    load = developer_workload(pooled, assignments)
    q = F.broadcast(queue_table(spark).select("queue"))
    return (load.join(q, F.col("mapped_filed_against") == F.col("queue"), "inner")
            .groupBy("queue").agg(
                F.count(F.lit(1)).cast("bigint").alias("dev_count"),
                F.sum("new_assignments").cast("bigint").alias("assignments"),
                F.min("new_assignments").cast("bigint").alias("min_new"),
                F.max("new_assignments").cast("bigint").alias("max_new")))


def empty_input_notice(spark: SparkSession, ranked: DataFrame) -> DataFrame:
    """One message row when `ranked` is empty, else no rows."""
    probe = ranked.select(F.lit(1).alias("_x")).limit(1).agg(F.count(F.lit(1)).alias("_n"))
    return probe.where(F.col("_n") == 0).select(F.lit(EMPTY_NOTICE).alias("message"))


def reason_breakdown(matches: DataFrame) -> DataFrame:
    """Per (pass, reason): matches, distinct tickets and distinct developers."""
    return matches.groupBy(F.col("match_pass").cast("int").alias("match_pass"), "match_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_matches"),
        F.countDistinct("ticket").cast("bigint").alias("n_tickets"),
        F.countDistinct("dev_id").cast("bigint").alias("n_developers"))


def ticket_batch_plan(view: DataFrame, size: int = 1000) -> DataFrame:
    """Batches of `size` ticket numbers that hold view tickets, with their bounds and counts."""
    b = batch_number("ticket", size)
    return (view.where(b.isNotNull()).groupBy(b.alias("batch")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tickets"),
        F.min("ticket").cast("bigint").alias("min_ticket"),
        F.max("ticket").cast("bigint").alias("max_ticket"))
        .select("batch", (F.col("batch") * size + 1).cast("bigint").alias("first_ticket"),
                ((F.col("batch") + 1) * size).cast("bigint").alias("last_ticket"),
                "n_tickets", "min_ticket", "max_ticket"))


def routing_funnel(spark: SparkSession, unique_tickets: DataFrame, view: DataFrame,
                   matches: DataFrame, assignments: DataFrame, pooled: DataFrame) -> DataFrame:
    """Per queue: distinct tickets filed, with a document, matched and assigned; and pool size.

    Each later stage is a set of ticket numbers; their flags are gathered by one aggregation per
    ticket after a union, so no ticket-level join fans out.
    """
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("ticket").distinct().select(
            "ticket", *[F.lit(1 if n == name else 0).alias(n) for n in ("_d", "_m", "_a")])

    stages = (flag(view, "_d").unionByName(flag(matches, "_m")).unionByName(flag(assignments, "_a"))
              .groupBy("ticket").agg(*[F.max(n).alias(n) for n in ("_d", "_m", "_a")]))
    q = F.broadcast(queue_table(spark))
    filed = unique_tickets.select("ticket", "FiledAgainst").join(
        q, fold_case("FiledAgainst") == F.col("_qk"), "inner")
    counts = (filed.join(stages, "ticket", "left").groupBy("queue").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_filed"),
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(a)
          for n, a in (("_d", "n_with_document"), ("_m", "n_matched"), ("_a", "n_assigned"))]))
    pools = pooled.groupBy(F.col("mapped_filed_against").alias("queue")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pool_size"))
    cols = ["n_filed", "n_with_document", "n_matched", "n_assigned", "pool_size"]
    return (queue_table(spark).select("queue").join(counts, "queue", "left")
            .join(pools, "queue", "left")
            .select("queue", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]))


def unmapped_vocabulary(spark: SparkSession, unique_tickets: DataFrame, mapped_requests: DataFrame,
                        pooled: DataFrame) -> DataFrame:
    """Raw values outside the mappings, by exact spelling (null included), with their frequency."""
    q = F.broadcast(queue_table(spark))
    tickets = (unique_tickets.select("FiledAgainst")
               .join(q, fold_case("FiledAgainst") == F.col("_qk"), "left_anti")
               .select(F.lit("helpdesk_tickets.FiledAgainst").alias("source"),
                       F.col("FiledAgainst").alias("raw_value")))
    topics = (mapped_requests.where(F.col("category").isNull())
              .select(F.lit("service_requests.topic_category").alias("source"),
                      F.col("topic_category").alias("raw_value")))
    cats = (pooled.where(F.col("mapped_filed_against") == F.lit(UNCATEGORIZED))
            .select(F.lit("developers.category").alias("source"),
                    F.col("category").alias("raw_value")))
    return (tickets.unionByName(topics).unionByName(cats).groupBy("source", "raw_value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def preview(df: DataFrame, n: int = 10, order_by: list[str | Column] = ("ticket",)) -> DataFrame:
    """The first `n` rows by a unique key: a top-k, merged from per-partition top-k lists."""
    return df.orderBy(*order_by).limit(n)


def key_range(df: DataFrame, key: str, lo: int, hi: int) -> DataFrame:
    """Rows whose key lies in [lo, hi], both ends included; the filter reaches the file scan."""
    return df.where(F.col(key).between(lo, hi))
