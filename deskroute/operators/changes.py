"""The assignment change feed: redeliveries, lateness, keyed audit rows, and merging the feed
into the assignment table with the rows its triggers log.

Changes apply per ticket in change_id (arrival) order, and tickets are independent, so every
plan here partitions by ticket. One ticket can hold a large share of the feed, so the ordered
steps use the bucketed running aggregates of `sequence`: each ticket's changes are cut into
change_id buckets and no task holds a whole ticket. Sequential state reduces to a few running
values per change: how many deletes came before it (its epoch: the rows alive at a change were
born in its epoch), the last update before it in its epoch, and how many rows its epoch inserted
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskroute.operators.common import join_hot
from deskroute.operators.sequence import (
    GROUP_KEYS,
    deal_groups,
    dense_ids,
    even_buckets,
    frequent,
    prefix_aggregate,
    running_aggregates,
)
from deskroute.sources.schemas import ASSIGNMENTS
from deskroute.sources.tables import written

INSERT, UPDATE, DELETE = "insert", "update", "delete"
ALL_OPS = (INSERT, UPDATE, DELETE)
# Changes per bucket in the running aggregates; only tickets with more of them are cut into buckets.
CHANGE_BUCKET = 1 << 16
# Changes that one task sorts, about: a longer feed takes more tasks, not larger ones.
TASK_CHANGES = 1 << 18
LOG_COLUMNS = ["change_id", "ticket", "action_type", "action_time", "old_status", "new_status"]


def op_kind(c: Column | str = "op") -> Column:
    """The operation read ignoring case and surrounding spaces."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id; a redelivered change repeats its whole row."""
    return changes.dropDuplicates(["change_id"])


def change_buckets(changes: DataFrame) -> list[Column]:
    """Ranges of change_id that hold about CHANGE_BUCKET rows each."""
    return [even_buckets(changes, "change_id", CHANGE_BUCKET)]


def busy_ticket(changes: DataFrame) -> Column | bool:
    """Whether a ticket has so many changes that one task should not hold them all."""
    return frequent(changes, "ticket", CHANGE_BUCKET)


def feed_tasks(changes: DataFrame) -> int | None:
    """Tasks for a feed of this length; None leaves a short one to Spark."""
    tasks = changes.count() // TASK_CHANGES
    return tasks if tasks > changes.sparkSession.sparkContext.defaultParallelism else None


def deal_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Deal rows of the feed `changes` to tasks by ticket, busy tickets in several parts."""
    return deal_groups(rows, buckets=change_buckets(changes), partition=["ticket"], split=busy_ticket(changes),
                       tasks=feed_tasks(changes))


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes whose changed_at is earlier than the latest changed_at of any earlier change.

    The running maximum over the whole feed is taken in change_id buckets with bucket offsets,
    so it never runs in one task. A redelivered change is late whenever the first one is, and by as
    much, so repeats are dropped among the few late rows.
    """
    times = changes.select("change_id", "ticket", "changed_at", F.unix_micros("changed_at").alias("_us"))
    ran = prefix_aggregate(times, "_us", "_prev_max", order=["change_id"],
                           buckets=change_buckets(changes), how="max", inclusive=False)
    return dedupe_changes(ran.where(F.col("_us") < F.col("_prev_max"))).select(
        "change_id", "ticket", "changed_at",
        (F.col("_prev_max") - F.col("_us")).cast("bigint").alias("lateness_us"))


def _log_row(change_id, ticket, action, time, old, new) -> list[Column]:
    return [change_id.cast("bigint").alias("change_id"), ticket.cast("bigint").alias("ticket"),
            F.lit(action).alias("action_type"), time.alias("action_time"),
            old.cast("string").alias("old_status"), new.cast("string").alias("new_status")]


# ---------------------------------------------------------------------------------------------
# Keyed audit log: tickets as keys of a table that starts empty


def _keyed_changes(changes: DataFrame) -> DataFrame:
    """Upserts and deletes with `_kind` 'U' or 'D', redeliveries included."""
    kind = op_kind("op")
    return (changes.withColumn("_kind", F.when(kind.isin(INSERT, UPDATE), F.lit("U"))
                               .when(kind == DELETE, F.lit("D")))
            .where(F.col("_kind").isNotNull()))


def keyed_log(changes: DataFrame) -> DataFrame:
    """The keyed audit log without log ids: INSERT, UPDATE or DELETE per change as the ticket's state dictates."""
    return dealt_log(changes).drop(*GROUP_KEYS)


def dealt_log(changes: DataFrame) -> DataFrame:
    """`keyed_log` with its rows still dealt by ticket, for more running values per ticket.

    A ticket's state before a change is set by its previous upsert or delete: live with that
    upsert's status, or not live. That previous change is a running maximum led by change_id. Where
    it is the change itself, the row is a redelivery and is skipped.
    """
    before = F.struct("change_id", "_kind", "status")
    rows = deal_changes(_keyed_changes(changes).select("change_id", "ticket", "_kind", "status", "changed_at"), changes)
    s = running_aggregates(rows, [("_before", before, "max", False)], ["change_id"])
    s = s.where(~F.col("_before.change_id").eqNullSafe(F.col("change_id")))
    live = F.coalesce(F.col("_before._kind") == "U", F.lit(False))
    action = (F.when((F.col("_kind") == "U") & ~live, F.lit("INSERT"))
              .when(F.col("_kind") == "U", F.lit("UPDATE"))
              .when(live, F.lit("DELETE")))
    old = F.when(live, F.col("_before.status"))
    new = F.when(F.col("_kind") == "U", F.col("status"))
    return s.select(*GROUP_KEYS, "change_id", "ticket", action.alias("action_type"),
                    F.col("changed_at").alias("action_time"), old.alias("old_status"),
                    new.alias("new_status")).where(F.col("action_type").isNotNull())


def audit_from_changes(changes: DataFrame) -> DataFrame:
    """`keyed_log` with log ids that number its rows in change_id order."""
    log = written(keyed_log(changes), "keyed-log")
    numbered = dense_ids(log, "log_id", order=["change_id"], buckets=change_buckets(changes), tasks=feed_tasks(log))
    return numbered.select("log_id", *LOG_COLUMNS)


def latest_ticket_status(changes: DataFrame) -> DataFrame:
    """Per ticket, the state after its last upsert or delete: is_live, status, last change.

    One partial aggregate per ticket (max of a struct led by change_id), so a hot ticket is
    combined map-side before the shuffle.
    """
    last = (_keyed_changes(changes).groupBy("ticket")
            .agg(F.max(F.struct("change_id", "_kind", "status", "changed_at")).alias("_l")))
    live = F.col("_l._kind") == "U"
    return last.select("ticket", live.alias("is_live"), F.when(live, F.col("_l.status"))
                       .alias("status"), F.col("_l.change_id").alias("last_change_id"),
                       F.col("_l.changed_at").alias("last_changed_at"))


def merge_latest(current: DataFrame | None, latest: DataFrame) -> DataFrame:
    """A keyed current-status table merged with newer rows: one row per ticket, the row with the
    highest last_change_id winning."""
    if current is None:
        return latest
    both = current.select(*latest.columns).unionByName(latest)
    best = both.groupBy("ticket").agg(F.max(F.struct(
        "last_change_id", *[c for c in latest.columns if c not in ("ticket", "last_change_id")]))
        .alias("_b"))
    return best.select("ticket", *[F.col(f"_b.{c}").alias(c) for c in latest.columns
                                   if c != "ticket"]).select(*latest.columns)


# ---------------------------------------------------------------------------------------------
# Merging the feed into the assignment table


def _applied(changes: DataFrame, ops: tuple[str, ...]) -> DataFrame:
    """Distinct changes whose operation is one of `ops`, with `_op` the normalized operation."""
    return (dedupe_changes(changes).withColumn("_op", op_kind("op"))
            .where(F.col("_op").isin(*ops)))


def inserted_rows(inserts: DataFrame) -> DataFrame:
    """New assignment rows from insert changes: ticket, dev_id and status set, the rest null."""
    given = {"ticket": F.col("ticket"), "dev_id": F.col("dev_id"), "status": F.col("status")}
    return inserts.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in ASSIGNMENTS.fields])


def _ticket_summary(applied: DataFrame) -> DataFrame:
    """Per ticket with updates or deletes: its last delete's change_id and its last update."""
    ud = applied.where(F.col("_op").isin(UPDATE, DELETE) & F.col("ticket").isNotNull())
    return ud.groupBy("ticket").agg(
        F.max(F.when(F.col("_op") == DELETE, F.col("change_id"))).alias("_last_del"),
        F.max(F.when(F.col("_op") == UPDATE, F.struct("change_id", "status"))).alias("_last_upd"))


def merge_changes(table: DataFrame, changes: DataFrame, ops: tuple[str, ...] = ALL_OPS) -> DataFrame:
    """The assignment table after applying the changes whose operation is in `ops`.

    Only a ticket's last delete and last update matter for its final rows: a delete removes every
    row born before it, an update sets the status of every row born before it. So one row per
    ticket decides the fate of all its rows, and untouched rows pass through unchanged.
    """
    applied = _applied(changes, ops)
    summary = _ticket_summary(applied)
    upd_id, upd_status = F.col("_last_upd.change_id"), F.col("_last_upd.status")
    initial = join_hot(table.withColumn("_row", F.monotonically_increasing_id()), summary, "ticket", "_row",
                       "left", counted=table).where(F.col("_last_del").isNull())
    initial = initial.withColumn("status", F.when(upd_id.isNotNull(), upd_status)
                                 .otherwise(F.col("status")))
    born = (applied.where(F.col("_op") == INSERT)
            .select("change_id", "ticket", "dev_id", "status"))
    born = (join_hot(born, summary, "ticket", "change_id", "left", counted=changes)
            .where(F.col("_last_del").isNull() | (F.col("change_id") > F.col("_last_del")))
            .withColumn("status", F.when(upd_id > F.col("change_id"), upd_status)
                        .otherwise(F.col("status"))))
    cols = [f.name for f in ASSIGNMENTS.fields]
    return initial.select(*cols).unionByName(inserted_rows(born))


def change_log(table: DataFrame, changes: DataFrame, ops: tuple[str, ...] = ALL_OPS) -> DataFrame:
    """The trigger log of applying the changes whose operation is in `ops`, in change_id order.

    An insert logs its own row. An update or delete logs every row alive at it: the rows of its
    epoch (the span after the ticket's previous delete) born before it, which are the table's
    rows in epoch 0 and the epoch's earlier inserts. A row's status at the change is that of the
    epoch's last update after its birth, else its own. Table rows pair with the epoch-0 changes
    of their ticket by an equi-join; inserted rows are reached by their rank within the epoch,
    each update or delete listing ranks 1..k for the k inserts before it, so no pair is formed
    that is not logged.
    """
    def insert_log(inserts: DataFrame) -> DataFrame:
        return inserts.where(F.col("_op") == INSERT).select(*_log_row(
            F.col("change_id"), F.col("ticket"), "INSERT", F.col("changed_at"), F.lit(None), F.col("status")))

    if not set(ops) & {UPDATE, DELETE}:
        return insert_log(_applied(changes, ops))
    kept = changes.withColumn("_op", op_kind("op")).where(
        F.col("_op").isin(*ops) & (F.col("ticket").isNotNull() | (F.col("_op") == INSERT)))
    dealt = deal_changes(kept.select("change_id", "ticket", "_op", "status", "changed_at"), changes)
    copies = Window.partitionBy(*GROUP_KEYS, "change_id").orderBy("change_id")
    once = dealt.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
    is_ins = F.when(F.col("_op") == INSERT, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    is_del = F.when(F.col("_op") == DELETE, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    run = running_aggregates(once, [
        ("_epoch", is_del, "sum", False),
        ("_ins_total", is_ins, "sum", True),
        ("_upd_before", F.when(F.col("_op") == UPDATE, F.struct("change_id", "status")), "max", False),
        ("_del_before", F.when(F.col("_op") == DELETE, F.col("change_id")), "max", False),
    ], ["change_id"])
    # Inserts before the epoch began: the running insert count at the delete that opened it.
    run = running_aggregates(run, [
        ("_ins_start", F.when(F.col("_op") == DELETE, F.col("_ins_total")), "max", False)], ["change_id"])
    last_upd = F.when(F.col("_del_before").isNull() | (F.col("_upd_before.change_id") > F.col("_del_before")),
                      F.col("_upd_before"))
    ranked = written(run.select(
        "change_id", "ticket", "_op", "status", "changed_at", "_epoch",
        (F.col("_ins_total") - F.coalesce(F.col("_ins_start"), F.lit(0))).alias("_ins"),
        last_upd["change_id"].alias("_prev_upd"), last_upd["status"].alias("_prev_status")), "ranked-changes")
    ins_log = insert_log(ranked)
    acts = ranked.where(F.col("_op").isin(UPDATE, DELETE))
    action = F.when(F.col("_op") == UPDATE, F.lit("UPDATE")).otherwise(F.lit("DELETE"))
    new = F.when(F.col("_op") == UPDATE, F.col("status"))

    def logged(old: Column, c: DataFrame) -> DataFrame:
        return c.select(F.col("change_id").cast("bigint").alias("change_id"),
                        F.col("ticket").cast("bigint").alias("ticket"), action.alias("action_type"),
                        F.col("changed_at").alias("action_time"),
                        old.cast("string").alias("old_status"),
                        new.cast("string").alias("new_status"))

    rows0 = table.where(F.col("ticket").isNotNull()).select(
        "ticket", F.col("status").alias("_row_status"))
    from_table = join_hot(acts.where(F.col("_epoch") == 0), rows0, "ticket", "change_id", counted=changes)
    old0 = F.when(F.col("_prev_upd").isNotNull(), F.col("_prev_status")).otherwise(
        F.col("_row_status"))
    births = ranked.where(F.col("_op") == INSERT).select(
        "ticket", "_epoch", F.col("_ins").alias("_j"), F.col("change_id").alias("_born"),
        F.col("status").alias("_row_status"))
    listed = acts.where(F.col("_ins") > 0).withColumn(
        "_j", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_ins"))))
    from_inserts = listed.join(births, ["ticket", "_epoch", "_j"], "inner")
    old1 = F.when(F.col("_prev_upd") > F.col("_born"), F.col("_prev_status")).otherwise(
        F.col("_row_status"))
    return ins_log.unionByName(logged(old0, from_table)).unionByName(logged(old1, from_inserts))


def number_log(log: DataFrame, start_after: Column | int = 0) -> DataFrame:
    """Give log rows ids start_after+1, start_after+2, ... in change_id order, without gaps.

    The log is read several times, so it should be stored.
    """
    numbered = dense_ids(log, "_n", order=["change_id", "action_type", "old_status"],
                         buckets=change_buckets(log), tasks=feed_tasks(log))
    start = F.lit(start_after) if isinstance(start_after, int) else start_after
    return numbered.withColumn("log_id", (F.col("_n") + start).cast("bigint")).drop("_n")
