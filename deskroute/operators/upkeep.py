"""Keeping the assignment table useful after routing: best matches, returned tickets, stale fields, backlog.

Assignments and tickets are large and developers few. Tickets are dealt by their number within a group,
counted in buckets, so that no task holds a whole queue. A change returns the whole new table together
with the log row of every changed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskroute.functions.keys import fold_case, normalize_key, round_robin_slot, stamp_time
from deskroute.functions.vocab import REASON_CATEGORY, REASON_POOL, REASON_SKILL
from deskroute.operators.common import broadcast_if_small, join_hot
from deskroute.operators.routing import (
    ASSIGNMENT_COLUMNS,
    TICKET_BUCKET,
    attach_documents,
    dedupe_tickets,
    rank_developers,
)
from deskroute.operators.sequence import numeric_buckets, running_count

DEVELOPER_FIELDS = ["task_description", "category", "skill", "n_issues"]
# Assignment column -> the ticket export's column that it was copied from.
TICKET_FIELDS = {"requestor": "requestor", "filed_against": "FiledAgainst", "ticket_type": "TicketType",
                 "priority": "Priority", "severity": "Severity", "days_open": "daysOpen"}
RETURNED = "not assigned"
# Ways to match, best first: the developer's column, the ticket's column and the reason.
TIERS = [("category", "filed_against", REASON_CATEGORY), ("skill", "ticket_type", REASON_SKILL),
         ("mapped_filed_against", "filed_against", REASON_POOL)]


def _candidates(pooled: DataFrame) -> DataFrame:
    """Every developer once per tier, ranked within its key: tier, key, n (candidates), turn, and the developer."""
    of_tier = [pooled.select(F.lit(i).alias("tier"), normalize_key(column).alias("key"), "dev_id", *DEVELOPER_FIELDS)
               for i, (column, _, _) in enumerate(TIERS)]
    rows = of_tier[0].unionByName(of_tier[1]).unionByName(of_tier[2]).where("key is not null")
    group = Window.partitionBy("tier", "key")
    return rows.select("*", F.count(F.lit(1)).over(group).alias("n"), F.row_number().over(
        group.orderBy(F.col("n_issues").asc_nulls_first(), "dev_id")).cast("long").alias("turn"))


def best_matches(view: DataFrame, pooled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dealt, unmatched): each ticket of the view once, with a developer who matches it.

    A ticket goes to developers of its own category; if there are none, to those with its type as their
    skill; if there are none, to its queue's pool. Within such a group tickets go round in ticket order,
    least loaded developer first. First each ticket finds its group, then its turn in it, then the developer
    whose turn it is, so tickets and candidates are never paired.
    """
    candidates = _candidates(pooled)
    found = view
    for i, (_, column, _) in enumerate(TIERS):
        keys = candidates.where(F.col("tier") == i).groupBy(F.col("key").alias(f"key{i}")).agg(F.max("n").alias(f"n{i}"))
        found = found.join(keys, normalize_key(column) == F.col(f"key{i}"), "left")

    def first(name: str) -> Column:
        return F.coalesce(*[F.col(f"{name}{i}") for i in range(len(TIERS))])

    tier = F.coalesce(*[F.when(F.col(f"n{i}").isNotNull(), F.lit(i)) for i in range(len(TIERS))])
    found = found.select(*view.columns, tier.alias("tier"), first("key").alias("key"), first("n").alias("n"))
    ranked = running_count(found.where("tier is not null"), "rank", order=["ticket"],
                           buckets=[numeric_buckets("ticket", TICKET_BUCKET)], partition=["tier", "key"])
    reasons = F.element_at(F.array(*[F.lit(reason) for _, _, reason in TIERS]), F.col("tier") + 1)
    dealt = (ranked.withColumn("turn", round_robin_slot("rank", "n")).drop("n", "rank")
             .join(candidates.drop("n"), ["tier", "key", "turn"])
             .withColumn("match_reason", reasons).drop("tier", "key", "turn"))
    return dealt, found.where("tier is null").select("ticket", "filed_against", "ticket_type")


def assign_best_match(view: DataFrame, pooled: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(assignments, unmatched) of `best_matches`: the 14 assignment columns and match_reason."""
    dealt, unmatched = best_matches(view, pooled)
    full = attach_documents(dealt, documents).withColumn("status", F.lit("Assigned"))
    return full.select(*ASSIGNMENT_COLUMNS, "match_reason"), unmatched


def update_log(changed: DataFrame, first_id: int = 1) -> DataFrame:
    """One UPDATE log row per changed row, from ticket, old_status and new_status; ids go up with the ticket."""
    ids = running_count(changed, "log_id", order=["ticket", "old_status"], buckets=[numeric_buckets("ticket", TICKET_BUCKET)])
    return ids.select((F.col("log_id") + (first_id - 1)).alias("log_id"), "ticket", F.lit("UPDATE").alias("action_type"),
                      stamp_time().alias("action_time"), "old_status", "new_status")


def reassign_returned(assignments: DataFrame, tickets: DataFrame, pooled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(table, changed, stranded): the assignment table with a new developer for every returned ticket.

    Rows marked 'Not Assigned' are returned. Their tickets are dealt once each, in ticket order, round the pool
    of the ticket's queue. All returned rows of a ticket get the same developer and become 'Assigned'; all
    other rows stay. `changed` has ticket, old_status and new_status of every changed row; `stranded` are the
    returned tickets that are unknown or have no pool.
    """
    returned = F.coalesce(fold_case("status") == RETURNED, F.lit(False))
    ranked_devs = rank_developers(pooled).withColumn("pool", fold_case("mapped_filed_against"))
    waiting = assignments.where(returned).select("ticket").distinct()
    queues = dedupe_tickets(tickets).select("ticket", fold_case("FiledAgainst").alias("pool"))
    sizes = ranked_devs.groupBy("pool").agg(F.max("dev_count").alias("n"))
    placed = waiting.join(queues, "ticket").join(sizes, "pool")
    turns = running_count(placed, "rank", order=["ticket"], buckets=[numeric_buckets("ticket", TICKET_BUCKET)],
                          partition=["pool"]).withColumn("dev_rank", round_robin_slot("rank", "n"))
    news = ["dev_id", *DEVELOPER_FIELDS]
    dealt = turns.join(ranked_devs, ["pool", "dev_rank"]).select("ticket", F.struct(*news).alias("_new"))
    marked = join_hot(assignments.withColumn("_row", F.monotonically_increasing_id()), dealt, "ticket", "_row", "left")
    changes = returned & F.col("_new").isNotNull()
    table = marked.select(*[
        F.when(changes, F.col(f"_new.{c}") if c in news else F.lit("Assigned")).otherwise(F.col(c)).alias(c)
        if c in (*news, "status") else F.col(c) for c in assignments.columns])
    changed = marked.where(changes).select("ticket", F.col("status").alias("old_status"), F.lit("Assigned").alias("new_status"))
    return table, changed, waiting.join(dealt, "ticket", "left_anti")


def refresh_fields(assignments: DataFrame, tickets: DataFrame, developers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(table, changed, orphans): the assignment table with ticket and developer fields brought up to date.

    The values of a known ticket or developer replace the copied ones, nulls included; a row whose ticket or
    developer is null or unknown keeps its own. `orphans` are the rows whose filled ticket or dev_id is
    unknown, with what is missing. `changed` is as for `reassign_returned`; the status itself stays.
    """
    known_tickets = dedupe_tickets(tickets.where("ticket is not null")).select(
        "ticket", F.struct(*[F.col(source).alias(c) for c, source in TICKET_FIELDS.items()]).alias("_ticket"))
    known_devs = developers.where("dev_id is not null").select("dev_id", F.struct(*DEVELOPER_FIELDS).alias("_dev"))
    rows = assignments.withColumn("_row", F.monotonically_increasing_id())
    rows = join_hot(rows, known_tickets, "ticket", "_row", "left", counted=assignments)
    rows = rows.join(broadcast_if_small(known_devs), "dev_id", "left")
    source = {**{c: "_ticket" for c in TICKET_FIELDS}, **{c: "_dev" for c in DEVELOPER_FIELDS}}
    fresh = {c: F.when(F.col(s).isNotNull(), F.col(f"{s}.{c}")).otherwise(F.col(c)) for c, s in source.items()}
    table = rows.select(*[fresh[c].alias(c) if c in fresh else F.col(c) for c in assignments.columns])
    differs = ~F.struct(*[F.col(c) for c in source]).eqNullSafe(F.struct(*[fresh[c].alias(c) for c in source]))
    changed = rows.where(differs).select("ticket", F.col("status").alias("old_status"), F.col("status").alias("new_status"))
    missing = F.array_compact(F.array(
        F.when(F.col("ticket").isNotNull() & F.col("_ticket").isNull(), "ticket"),
        F.when(F.col("dev_id").isNotNull() & F.col("_dev").isNull(), "developer")))
    orphans = rows.select("ticket", "dev_id", "status", F.array_join(missing, ",").alias("missing")).where("missing != ''")
    return table, changed, orphans


def is_open() -> Column:
    """Whether an assignment still is work to do: every status but Resolved, also none."""
    return F.coalesce(fold_case("status") != "resolved", F.lit(True))


def rebalance(assignments: DataFrame, pooled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(table, moved): the assignment table with as few open rows moved as make the loads of each pool even.

    A developer's load is their open rows; targets differ by at most 1 in a pool, the higher ones going to the
    most loaded. Developers above their target give up the rows of their highest tickets, which fill the others
    up in the order of their ids. `moved` has ticket, pool, from_dev_id, to_dev_id and status. Each given-up row
    and each free place of a pool has a number, and equal numbers meet.
    """
    rows = assignments.withColumn("_row", F.monotonically_increasing_id())
    known = pooled.select("dev_id", F.col("mapped_filed_against").alias("_pool"))
    loads = known.join(assignments.where(is_open()).groupBy("dev_id").agg(F.count(F.lit(1)).alias("_load")), "dev_id", "left").fillna(0, ["_load"])
    pool = Window.partitionBy("_pool")
    total, size = F.sum("_load").over(pool), F.count(F.lit(1)).over(pool)
    place = F.row_number().over(pool.orderBy(F.desc("_load"), "dev_id"))
    targets = loads.select("*", (F.floor(total / size) + (place <= total % size).cast("long")).alias("_target"))

    held = running_count(rows.where(is_open()).join(known, "dev_id"), "_nth", order=["ticket"], partition=["dev_id"],
                         buckets=[numeric_buckets("ticket", TICKET_BUCKET)])
    surplus = held.join(targets.select("dev_id", "_target"), "dev_id").where(F.col("_nth") > F.col("_target"))
    given = running_count(surplus.select("_row", "ticket", "dev_id", "_pool"), "_k", order=["ticket", "dev_id"],
                          partition=["_pool"], buckets=[numeric_buckets("ticket", TICKET_BUCKET)])
    free = F.greatest(F.col("_target") - F.col("_load"), F.lit(0))
    upto = F.sum("_free").over(pool.orderBy("dev_id"))
    places = (targets.withColumn("_free", free).withColumn("_upto", upto).where("_free > 0")
              .select("_pool", F.col("dev_id").alias("_to"), F.explode(F.expr("sequence(_upto - _free + 1, _upto)")).alias("_k")))
    news = ["dev_id", *DEVELOPER_FIELDS]
    receivers = pooled.select(F.col("dev_id").alias("_to"), F.struct(*news).alias("_new"))
    moves = given.join(places, ["_pool", "_k"]).join(receivers, "_to").select("_row", "_pool", "_new")
    marked = rows.join(moves, "_row", "left")
    hit = F.col("_new").isNotNull()
    table = marked.select(*[F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in news else F.col(c)
                            for c in assignments.columns])
    return table, marked.where(hit).select("ticket", F.col("_pool").alias("pool"), F.col("dev_id").alias("from_dev_id"),
                                           F.col("_new.dev_id").alias("to_dev_id"), "status")


def pool_backlog(assignments: DataFrame, pooled: DataFrame) -> DataFrame:
    """Per pool, the open assignments of its developers against the workload declared for them.

    Open is every row that is not Resolved. Open rows without a known developer are counted in a row without
    a pool, if there are any.
    """
    pools = pooled.groupBy(F.col("mapped_filed_against").alias("pool")).agg(
        F.count(F.lit(1)).alias("n_developers"), F.coalesce(F.sum("n_issues"), F.lit(0)).alias("declared_load"))
    per_ticket = assignments.where(is_open()).groupBy("dev_id", "ticket").agg(F.count(F.lit(1)).alias("n"))
    placed = per_ticket.join(pooled.select("dev_id", F.col("mapped_filed_against").alias("pool")), "dev_id", "left")
    work = placed.groupBy("pool", "ticket").agg(F.sum("n").alias("n")).groupBy("pool").agg(
        F.sum("n").alias("open_assignments"), F.count("ticket").alias("open_tickets"))
    both = pools.unionByName(work, allowMissingColumns=True).groupBy("pool").agg(*[
        F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in ("n_developers", "declared_load", "open_assignments", "open_tickets")])
    return both.withColumn("load_gap", F.col("open_assignments") - F.col("declared_load"))
