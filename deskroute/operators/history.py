"""How long tickets stay in each status, from the keyed audit log; and whether table and log agree.

One ticket can hold a tenth of the log, so busy tickets are cut into buckets. The log is dealt to tasks by ticket
once; what follows, up to the row that ends a stay, is found where the rows are. Medians are found the same way:
by running counts over ranges of durations, never by sorting a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskroute.functions.vocab import QUEUES
from deskroute.operators.changes import dealt_log
from deskroute.operators.common import join_hot
from deskroute.operators.sequence import (
    GROUP_KEYS,
    next_value,
    numeric_buckets,
    prefix_aggregate,
    running_aggregates,
)

# Microseconds per range of durations: an hour.
DURATION_BUCKET = 3_600_000_000


def ticket_status_history(changes: DataFrame) -> DataFrame:
    """Per ticket, the statuses that the keyed audit log records, with the time spent in each.

    A stint starts at an INSERT, or at an UPDATE to another status, and ends at the ticket's next such row or
    DELETE. Late changes never turn time back: a row counts from the latest action_time up to it.
    Columns: ticket, step (1, 2, ...), status, started_at, ended_at and duration_us; the last two are null
    while nothing has ended the stint.
    """
    starts = (F.col("action_type") == "INSERT") | (
        (F.col("action_type") == "UPDATE") & ~F.col("old_status").eqNullSafe(F.col("new_status")))
    log = dealt_log(changes).select(
        *GROUP_KEYS, "change_id", "ticket", "new_status", F.unix_micros("action_time").alias("us"), starts.alias("starts"),
        (starts | (F.col("action_type") == "DELETE")).alias("ends"))
    run = running_aggregates(log, [
        ("since", "us", "max", True), ("step", F.col("starts").cast("long"), "sum", True)], ["change_id"]).where("ends")
    return next_value(run, "since", "until", ["change_id"]).where("starts").select(
        "ticket", "step", F.col("new_status").alias("status"), F.timestamp_micros("since").alias("started_at"),
        F.timestamp_micros("until").alias("ended_at"), (F.col("until") - F.col("since")).alias("duration_us"))


def exact_quantiles(rows: DataFrame, value: str, by: list[str], shares: dict[str, tuple[int, int]],
                    width: int = DURATION_BUCKET) -> DataFrame:
    """Per group, the smallest value that at least the given share of its values do not exceed.

    `shares` names each result column and its share as a fraction, such as (9, 10). Values are whole numbers.
    Equal values are counted first; the counts then run up over ranges of `width`, so no task holds a
    group. Null is a value of its own in `by`.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    ran = prefix_aggregate(counts, "_n", "_upto", order=[value], buckets=[numeric_buckets(value, width)], partition=by)
    group = F.struct(*by)  # compares nulls as equal
    totals = counts.groupBy(group.alias("_group")).agg(F.sum("_n").alias("_total"))
    reached = ran.withColumn("_group", group).join(F.broadcast(totals), "_group")
    return reached.groupBy(*by).agg(*[
        F.min(F.when(F.col("_upto") * below >= F.col("_total") * above, F.col(value))).alias(name)
        for name, (above, below) in shares.items()])


def with_queue(history: DataFrame, tickets: DataFrame) -> DataFrame:
    """Stints with `queue`, that of their ticket, compared ignoring case but not spaces; null if there is none."""
    queue = F.element_at(F.create_map(*[F.lit(x) for q in QUEUES for x in (q.lower(), q)]), F.lower("FiledAgainst"))
    queues = tickets.select("ticket", queue.alias("queue")).where("queue is not null").distinct()
    return join_hot(history, queues, "ticket", "step", "left")


def status_dwell_times(history: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per queue and status, how many stints have ended and how long they lasted.

    Columns: queue, status, n_stints, n_tickets, median_us, p90_us, max_us.
    """
    ended = with_queue(history.where("duration_us is not null"), tickets).select("queue", "status", "ticket", "duration_us")
    by = ["queue", "status"]
    per_ticket = ended.groupBy(*by, "ticket").agg(F.count(F.lit(1)).alias("n"), F.max("duration_us").alias("longest"))
    sizes = per_ticket.groupBy(*by).agg(F.sum("n").alias("n_stints"), F.count(F.lit(1)).alias("n_tickets"),
                                        F.max("longest").alias("max_us"))
    quantiles = exact_quantiles(ended, "duration_us", by, {"median_us": (1, 2), "p90_us": (9, 10)})
    group = F.struct(*by).alias("group")
    return sizes.select("*", group).join(quantiles.select(group, "median_us", "p90_us"), "group").select(
        *by, "n_stints", "n_tickets", "median_us", "p90_us", "max_us")


def daily_status_flow(history: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per UTC day, queue and status, the stints that began, ended and stood open at the day's end.

    Days run from the first start to the last start or end; days without changes still show what is open.
    Stints are first counted per day, so what is summed up over the days is small.
    """
    by = ["queue", "status"]
    began, over = [F.to_date(F.to_utc_timestamp(when, F.current_timezone())) for when in ("started_at", "ended_at")]
    spans = with_queue(history, tickets).groupBy(*by, began.alias("began"), over.alias("over")).agg(F.count(F.lit(1)).alias("n"))
    moves = F.inline(F.array(*[F.struct(F.col(day).alias("day"), entered.alias("entered"), left.alias("left"))
                               for day, entered, left in (("began", F.col("n"), F.lit(0)), ("over", F.lit(0), F.col("n")))]))
    counts = spans.select(*by, moves).where("day is not null").groupBy(*by, "day").agg(
        F.sum("entered").alias("n_entered"), F.sum("left").alias("n_left"))
    last = F.broadcast(counts.agg(F.max("day").alias("last")))
    days = counts.groupBy(*by).agg(F.min("day").alias("first")).crossJoin(last).select(
        *by, F.explode(F.sequence("first", "last")).alias("day"))
    every = counts.unionByName(days, allowMissingColumns=True).groupBy(*by, "day").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_entered", "n_left")])
    so_far = Window.partitionBy(*by).orderBy("day")
    return every.select("day", *by, "n_entered", "n_left", F.sum(F.col("n_entered") - F.col("n_left")).over(so_far).alias(
        "n_open")).where("n_entered > 0 or n_left > 0 or n_open > 0")


def reconcile_log(assignments: DataFrame, log: DataFrame) -> DataFrame:
    """Tickets whose rows in the assignment table contradict their last row in the stored log.

    Findings: deleted_but_present, logged_but_absent, and status_differs when no row has the logged status.
    Tickets without log rows are left out, since the first bulk load was never logged.
    """
    last = (log.where("ticket is not null").groupBy("ticket")
            .agg(F.max(F.struct("log_id", "action_type", "new_status")).alias("last")).select("ticket", "last.*"))
    present = assignments.where("ticket is not null").groupBy("ticket", "status").agg(F.count(F.lit(1)).alias("n"))
    compared = (last.join(present, "ticket", "left").groupBy("ticket", "log_id", "action_type", "new_status")
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                     F.max(F.col("n").isNotNull() & F.col("status").eqNullSafe(F.col("new_status"))).alias("agrees")))
    deleted, exists = F.col("action_type") == "DELETE", F.col("n_rows") > 0
    finding = (F.when(deleted & exists, "deleted_but_present").when(~deleted & ~exists, "logged_but_absent")
               .when(~deleted & ~F.col("agrees"), "status_differs"))
    return compared.select("ticket", finding.alias("finding"), "log_id", "action_type",
                           F.col("new_status").alias("logged_status"), "n_rows").where("finding is not null")
