"""Ticket view, matching passes, match numbering, ranking and round-robin dealing.

The plans keep the fact rows (tickets, matches) partitioned and move only dimensions: the queue
documents (at most four rows, one per queue) and the developer roster (broadcast after a size
check). Ranks within the four queues and the global match ids use bucketed prefix counts, so no
window ever holds a whole queue or the whole match table in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskroute.functions.keys import fold_case, normalize_key, round_robin_slot, stamp_time
from deskroute.functions.vocab import (
    REASON_CATEGORY,
    REASON_PARTIAL,
    REASON_POOL,
    REASON_SKILL,
)
from deskroute.operators.common import broadcast_if_small, is_small
from deskroute.operators.normalize import TICKET_RENAMES, open_request
from deskroute.operators.sequence import dense_ids, numeric_buckets, running_count

DEFAULT_CAP = 5000
# Ticket numbers per bucket when numbering matches; a bucket holds at most this many tickets
# times the roster size.
TICKET_BUCKET = 4096
# Match ids per bucket when ranking matches within a queue.
MATCH_BUCKET = 1 << 16
# A list of developers holds those whose ids differ in the last so many bits only.
DEVELOPER_BITS = 10

VIEW_COLUMNS = list(TICKET_RENAMES.values()) + ["document"]
PAIR_COLUMNS = ["ticket", "requestor", "filed_against", "ticket_type",
                "dev_id", "task_description", "category", "skill", "match_reason"]
MATCH_COLUMNS = ["match_id"] + PAIR_COLUMNS + ["match_time"]
ENRICHED_COLUMNS = ["match_id", "ticket", "requestor", "filed_against", "ticket_type",
                    "priority", "severity", "days_open"]
ASSIGNMENT_COLUMNS = ["ticket", "requestor", "filed_against", "ticket_type", "priority",
                      "severity", "days_open", "dev_id", "task_description", "category", "skill",
                      "n_issues", "document", "status"]
# Ticket fields that matches carry so that dealing needs no join back to the ticket table.
CARRIED = ["priority", "severity", "days_open"]


# ---------------------------------------------------------------------------------------------
# Documents and the ticket view


def dedupe_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket number; repeated numbers are whole-row copies of one ticket.

    Few tickets are repeated, so rows are dealt first and sorted once, not before the shuffle as well.
    """
    return tickets.repartition("ticket").dropDuplicates(["ticket"])


def queue_documents(mapped_requests: DataFrame) -> DataFrame:
    """Per queue, the open request whose text every ticket of the queue receives.

    The winner has the lowest `ticket_id` (nulls first), then the lowest `ticket_content` in
    code-point order (nulls first). The lowest ids are found first, so only the texts that share
    one are compared.
    """
    found = mapped_requests.where(open_request() & F.col("category").isNotNull())
    number = F.struct(F.col("ticket_id").isNotNull().alias("a"), F.col("ticket_id").alias("b"))
    text = F.struct(F.col("ticket_content").isNotNull().alias("a"), F.col("ticket_content").alias("b"))
    lowest = F.broadcast(found.groupBy(F.col("category").alias("_c")).agg(F.min(number).alias("_n")))
    first = found.join(lowest, (F.col("category") == F.col("_c")) & F.col("ticket_id").eqNullSafe(F.col("_n.b")))
    return (first.groupBy("category").agg(F.first("ticket_id").alias("ticket_id"), F.min(text).alias("_t"))
            .select("category", "ticket_id", F.col("_t.b").alias("document")))


def ticket_view_core(tickets: DataFrame, documents: DataFrame) -> DataFrame:
    """Tickets that have a queue document, in view columns, without the document text.

    A ticket belongs to a queue when its `FiledAgainst` equals the queue name ignoring case but
    not spaces. `queue` names the ticket's queue so the text can be attached last, by a join with
    the four-row document table.
    """
    keys = F.broadcast(documents.select(F.lower("category").alias("_doc_key"),
                                        F.col("category").alias("queue")))
    hit = tickets.join(keys, F.lower(F.col("FiledAgainst")) == F.col("_doc_key"), "inner")
    return dedupe_tickets(hit.drop("_doc_key")).select(
        *[F.col(s).alias(d) for s, d in TICKET_RENAMES.items()], "queue")


def attach_documents(df: DataFrame, documents: DataFrame, queue_col: str = "queue") -> DataFrame:
    """Add `document`, the text of the row's queue, by a broadcast join with the document table."""
    docs = F.broadcast(documents.select(F.col("category").alias("_dq"), "document"))
    return df.join(docs, F.col(queue_col) == F.col("_dq"), "inner").drop("_dq")


def build_ticket_view(tickets: DataFrame, documents: DataFrame) -> DataFrame:
    """Each ticket with its queue's document and snake-case columns; tickets without one drop out."""
    core = ticket_view_core(tickets, documents)
    return attach_documents(core, documents).select(*VIEW_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Matching passes


def _view_side(view: DataFrame, carry: list[str]) -> DataFrame:
    return view.select("ticket", "requestor", "filed_against", "ticket_type", *carry,
                       normalize_key("filed_against").alias("_fa_key"),
                       normalize_key("ticket_type").alias("_tt_key"))


def _dev_side(developers: DataFrame) -> DataFrame:
    cols = ["dev_id", "task_description", "category", "skill"]
    extra = ["mapped_filed_against"] if "mapped_filed_against" in developers.columns else []
    return developers.select(*cols, *extra,
                             normalize_key("category").alias("_cat_key"),
                             normalize_key("skill").alias("_skill_key"))


def _category_or_skill_pairs(view: DataFrame, developers: DataFrame, carry: list[str]) -> DataFrame:
    """Pairs meeting either key test, each pair once: a category join plus a skill join that
    skips pairs the category join already has. Both are broadcast hash joins; the OR condition
    itself would plan as a nested-loop join."""
    v = _view_side(view, carry)
    d = broadcast_if_small(_dev_side(developers))
    cat_eq = F.coalesce(F.col("_fa_key") == F.col("_cat_key"), F.lit(False))
    skill_eq = F.coalesce(F.col("_tt_key") == F.col("_skill_key"), F.lit(False))
    by_cat = v.join(d, F.col("_fa_key") == F.col("_cat_key"), "inner")
    by_skill = v.join(d, F.col("_tt_key") == F.col("_skill_key"), "inner").where(~cat_eq)
    return (by_cat.unionByName(by_skill)
            .withColumn("by_category", cat_eq).withColumn("by_skill", skill_eq))


def match_category_or_skill(view: DataFrame, developers: DataFrame) -> DataFrame:
    """Every view ticket with every developer sharing its trimmed, case-folded category or skill."""
    pairs = _category_or_skill_pairs(view, developers, [])
    return pairs.select("ticket", "dev_id", "by_category", "by_skill")


def primary_reason():
    """Why a primary pair matched, tested on untrimmed, case-folded values."""
    return (F.when(fold_case("filed_against") == fold_case("category"), F.lit(REASON_CATEGORY))
            .when(fold_case("ticket_type") == fold_case("skill"), F.lit(REASON_SKILL))
            .otherwise(F.lit(REASON_PARTIAL)))


def match_primary(view: DataFrame, developers: DataFrame, min_ticket: int = 1,
                  carry: list[str] = ()) -> DataFrame:
    """Primary pass: tickets numbered `min_ticket` or above with developers of the same category
    or skill, labelled with the first reason that holds."""
    pairs = _category_or_skill_pairs(view.where(F.col("ticket") >= min_ticket), developers,
                                     list(carry))
    return pairs.withColumn("match_reason", primary_reason()).select(*PAIR_COLUMNS, *carry)


def _pool_pairs(view: DataFrame, pooled: DataFrame, carry: list[str]) -> DataFrame:
    """Each ticket meets lists of its pool's developers, which are then unfolded. That takes less time
    per pair than a join that looks up every developer anew for each ticket."""
    developer = F.struct("dev_id", "task_description", "category", "skill")
    lists = (pooled.groupBy(normalize_key("mapped_filed_against").alias("_pool_key"),
                            F.shiftright("dev_id", DEVELOPER_BITS).alias("_block"))
             .agg(F.collect_list(developer).alias("_developers")))
    pools = F.broadcast(lists) if is_small(pooled) else lists
    met = _view_side(view, carry).join(pools, F.col("_fa_key") == F.col("_pool_key"), "inner")
    return (met.select("ticket", "requestor", "filed_against", "ticket_type", *carry, F.inline("_developers"))
            .withColumn("match_reason", F.lit(REASON_POOL)))


def match_pool(view: DataFrame, pooled: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Every view ticket with every developer of the pool its queue maps to (no cap)."""
    return _pool_pairs(view, pooled, list(carry)).select(*PAIR_COLUMNS, *carry)


def cap_matches(view: DataFrame, pooled: DataFrame, cap: int | None = None,
                carry: list[str] = ()) -> DataFrame:
    """The first `cap` pool pairs in (ticket, dev_id) order; the cap counts pairs, not tickets.

    Every ticket whose queue has a pool yields at least one pair, so the first `cap` pairs come
    from the `cap` lowest such tickets. Those are found with a bounded top-k before the fan-out
    join, and only they are paired with their pools.
    """
    if cap is None:
        return match_pool(view, pooled, carry)
    pool_keys = F.broadcast(
        pooled.select(normalize_key("mapped_filed_against").alias("_pk")).distinct())
    candidates = (view.join(pool_keys, normalize_key("filed_against") == F.col("_pk"), "left_semi")
                  .orderBy("ticket").limit(cap))
    pairs = _pool_pairs(candidates, pooled, list(carry))
    return pairs.orderBy("ticket", "dev_id").limit(cap).select(*PAIR_COLUMNS, *carry)


def match_skill(view: DataFrame, developers: DataFrame, prior_tickets: DataFrame | None,
                carry: list[str] = (), prior_is_small: bool = False) -> DataFrame:
    """Skill pass: view tickets absent from `prior_tickets` with developers whose trimmed,
    case-folded skill equals the ticket type."""
    v = view
    if prior_tickets is not None:
        prior = prior_tickets.select("ticket").distinct()
        v = v.join(F.broadcast(prior) if prior_is_small else prior, "ticket", "left_anti")
    vs = _view_side(v, list(carry))
    d = broadcast_if_small(_dev_side(developers))
    return (vs.join(d, F.col("_tt_key") == F.col("_skill_key"), "inner")
            .withColumn("match_reason", F.lit(REASON_SKILL)).select(*PAIR_COLUMNS, *carry))


def exclude_matched(view: DataFrame, assigned: DataFrame) -> DataFrame:
    """View tickets whose number is in no row of `assigned`, with NOT IN semantics: a single null
    ticket in `assigned` empties the result.

    The null test is a global aggregate (one boolean), and the rest is an anti join, which
    shuffles instead of broadcasting a list that grows with the table.
    """
    has_null = assigned.agg(F.max(F.col("ticket").isNull().cast("int")).alias("_hn"))
    kept = view.join(assigned.select("ticket").where(F.col("ticket").isNotNull()),
                     "ticket", "left_anti")
    return (kept.crossJoin(F.broadcast(has_null))
            .where(F.coalesce(F.col("_hn"), F.lit(0)) == 0).drop("_hn"))


def match_passes(view: DataFrame, pooled: DataFrame, cap: int | None = None,
                 carry: list[str] = ()) -> DataFrame:
    """All matches with their `match_pass`: 1 the primary pass, 2 the pool pass (its first `cap`
    pairs), 3 the skill pass for tickets that neither earlier pass matched.

    The primary pass already pairs every ticket numbered 1 or above with every developer of the
    same skill, so the skill pass can only add tickets numbered below 1; it is computed for those
    alone and checked against the (capped, hence small) pool pass.
    """
    carry = list(carry)
    p1 = match_primary(view, pooled, 1, carry).withColumn("match_pass", F.lit(1))
    p2 = cap_matches(view, pooled, cap, carry).withColumn("match_pass", F.lit(2))
    low = view.where(F.col("ticket") < 1)
    p3 = match_skill(low, pooled, p2.select("ticket"), carry,
                     prior_is_small=cap is not None).withColumn("match_pass", F.lit(3))
    return p1.unionByName(p2).unionByName(p3)


def match_cascade(view: DataFrame, pooled: DataFrame, cap: int | None = None,
                  as_of: _dt.datetime | None = None, carry: list[str] = ()) -> DataFrame:
    """The matches of all passes, numbered 1, 2, ... by (pass, ticket, dev_id) and time-stamped."""
    carry = list(carry)
    numbered = dense_ids(
        match_passes(view, pooled, cap, carry), "match_id", order=["match_pass", "ticket", "dev_id"],
        buckets=[F.col("match_pass"), numeric_buckets("ticket", TICKET_BUCKET)])
    return numbered.withColumn("match_time", stamp_time(as_of)).select(
        *MATCH_COLUMNS, "match_pass", *carry)


# ---------------------------------------------------------------------------------------------
# Ranking and dealing


def enrich_matches(matches: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each match with its ticket's raw fields; the matched developer is not carried."""
    t = dedupe_tickets(tickets).select(
        "ticket", "requestor", F.col("FiledAgainst").alias("filed_against"),
        F.col("TicketType").alias("ticket_type"), F.col("Priority").alias("priority"),
        F.col("Severity").alias("severity"), F.col("daysOpen").alias("days_open"))
    return matches.select("match_id", "ticket").join(t, "ticket", "inner").select(*ENRICHED_COLUMNS)


def rank_matches(enriched: DataFrame) -> DataFrame:
    """Add `ticket_rank`: 1, 2, ... in match_id order within each case-folded `filed_against`."""
    return running_count(enriched, "ticket_rank", order=["match_id"],
                         buckets=[numeric_buckets("match_id", MATCH_BUCKET)],
                         partition=[fold_case("filed_against")])


def rank_developers(pooled: DataFrame) -> DataFrame:
    """Add `dev_rank` (least loaded first, null load first, then dev_id) and the pool's `dev_count`.

    A pool is a set of people, so its window is small whatever the ticket volume.
    """
    w = Window.partitionBy("mapped_filed_against")
    ordered = w.orderBy(F.col("n_issues").asc_nulls_first(), F.col("dev_id").asc())
    return pooled.select("*", F.row_number().over(ordered).cast("bigint").alias("dev_rank"),
                         F.count(F.lit(1)).over(w).cast("bigint").alias("dev_count"))


def round_robin_deal(ranked: DataFrame, ranked_devs: DataFrame) -> DataFrame:
    """Join each ranked match to the developer of its pool whose dev_rank is its rotation slot.

    The pool size is fetched first (a broadcast of one row per pool), so the developer join is a
    plain equi-join on (pool, slot). Matches whose case-folded `filed_against` names no pool drop.
    Developer columns come out as dev_id, task_description, category, skill, n_issues, dev_rank.
    """
    sizes = F.broadcast(ranked_devs.groupBy(fold_case("mapped_filed_against").alias("_pk"))
                        .agg(F.max("dev_count").alias("_n")))
    slotted = (ranked.join(sizes, fold_case("filed_against") == F.col("_pk"), "inner")
               .withColumn("_slot", round_robin_slot("ticket_rank", "_n")).drop("_n"))
    devs = broadcast_if_small(ranked_devs.select(
        fold_case("mapped_filed_against").alias("_dpk"), "dev_id", "task_description",
        F.col("category").alias("_dev_category"), F.col("skill").alias("_dev_skill"),
        "n_issues", "dev_rank"))
    cond = (F.col("_pk") == F.col("_dpk")) & (F.col("_slot") == F.col("dev_rank"))
    drop = [c for c in ("dev_id", "task_description", "category", "skill", "n_issues")
            if c in slotted.columns]
    return (slotted.drop(*drop).join(devs, cond, "inner").drop("_dpk", "_slot")
            .withColumnRenamed("_dev_category", "category").withColumnRenamed("_dev_skill", "skill"))


def round_robin_join(ranked: DataFrame, ranked_devs: DataFrame) -> DataFrame:
    """Each ranked match paired with its rotation-slot developer: match_id, ticket, ticket_rank,
    dev_id, dev_rank."""
    return round_robin_deal(ranked, ranked_devs).select(
        "match_id", "ticket", "ticket_rank", "dev_id", "dev_rank")


def attach_dealt_documents(dealt: DataFrame, documents: DataFrame) -> DataFrame:
    """Dealt matches with the document of their queue."""
    return attach_documents(dealt, documents.withColumn("category", F.lower("category")), "_pk")


def assignments_from_dealt(dealt: DataFrame, documents: DataFrame) -> DataFrame:
    """The 14 assignment columns with the queue's document and status 'Assigned'."""
    return (attach_dealt_documents(dealt, documents).withColumn("status", F.lit("Assigned"))
            .select(*ASSIGNMENT_COLUMNS))


def keep_first_match(matches: DataFrame) -> DataFrame:
    """Each ticket's match with the lowest match_id (one partial aggregate per ticket)."""
    others = [c for c in matches.columns if c not in ("ticket", "match_id")]
    best = F.min(F.struct("match_id", *others)).alias("_m")
    return matches.groupBy("ticket").agg(best).select(
        "ticket", *[F.col(f"_m.{c}").alias(c) for c in ["match_id", *others]])


# ---------------------------------------------------------------------------------------------
# Workload-balanced dealing


def balance_by_workload(kept: DataFrame, pooled: DataFrame) -> DataFrame:
    """Deal tickets one at a time, in match_id order within each pool, to the developer with the
    smallest current load (ties to the lowest dev_id), loads starting at n_issues (null as 0).

    Dealing to the least loaded fills the pool level by level. Between two neighbouring starting
    loads the same developers take one ticket each per level, in dev_id order, so the load and the
    developer of a pool's k-th ticket follow from k by arithmetic. The tables joined hold at most
    one row per developer and distinct starting load of a pool, however large the loads are.

    `kept` holds one match per ticket with match_id and filed_against. Output: ticket, queue,
    dev_id, load_before.
    """
    devs = pooled.select(F.col("mapped_filed_against").alias("queue"), "dev_id",
                         F.coalesce(F.col("n_issues"), F.lit(0)).cast("bigint").alias("_load"))
    by_load = Window.partitionBy("queue").orderBy("_level")
    levels = (devs.groupBy("queue", F.col("_load").alias("_level")).agg(F.count(F.lit(1)).alias("_joining"))
              .withColumn("_active", F.sum("_joining").over(by_load))
              .withColumn("_room", F.col("_active") * (F.lead("_level").over(by_load) - F.col("_level")))
              .withColumn("_before", F.coalesce(F.sum("_room").over(
                  by_load.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    steps = levels.groupBy("queue").agg(
        F.sort_array(F.collect_list(F.struct("_before", "_level", "_active"))).alias("_steps"))
    turns = broadcast_if_small(
        devs.join(levels.select("queue", "_level"), "queue").where(F.col("_load") <= F.col("_level"))
        .select("queue", "_level", "dev_id", F.row_number().over(
            Window.partitionBy("queue", "_level").orderBy("dev_id")).cast("bigint").alias("_turn")))
    tickets = kept.select("ticket", "match_id", "filed_against").join(
        F.broadcast(steps), F.lower("filed_against") == F.lower("queue")).drop("filed_against", "_steps")
    ranked = running_count(tickets, "_k", order=["match_id"],
                           buckets=[numeric_buckets("match_id", MATCH_BUCKET)], partition=["queue"])
    placed = (ranked.join(F.broadcast(steps), "queue")
              .withColumn("_step", F.element_at(F.filter("_steps", lambda s: s["_before"] < F.col("_k")), -1))
              .select("ticket", "queue", F.col("_step._level").alias("_level"),
                      F.col("_step._active").alias("_active"),
                      (F.col("_k") - 1 - F.col("_step._before")).alias("_nth")))
    return (placed.withColumn("_turn", F.expr("_nth % _active + 1"))
            .join(turns, ["queue", "_level", "_turn"])
            .select("ticket", "queue", "dev_id", F.expr("_level + _nth div _active").alias("load_before")))
