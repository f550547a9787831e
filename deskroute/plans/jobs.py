"""Runnable jobs: each takes a Spark session and the folder holding the tables, and returns a
DataFrame. They wire the operators to the stored tables; the operators hold the logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.operators import auditlog as A
from deskroute.operators import changes as C
from deskroute.operators import reports as Rep
from deskroute.operators import routing as R
from deskroute.operators import validate as V
from deskroute.plans import pipeline as P
from deskroute.sources.schemas import CHANGES, TICKETS
from deskroute.sources.store import TableStore
from deskroute.sources.tables import fresh_dir, read_table, table_path
from deskroute.streaming import changes as SC
from deskroute.streaming import routing as SR
from deskroute.streaming.sources import stream_table

HOT_TICKET = 17


def _plan(spark: SparkSession, root: str) -> P.RoutingPlan:
    return P.RoutingPlan.from_root(spark, root, cap=R.DEFAULT_CAP)


def _matched(spark: SparkSession, root: str) -> tuple[TableStore, P.RoutingPlan]:
    """A run whose matches are computed once and stored, and the store that holds them."""
    store = TableStore(spark, fresh_dir(spark, "matching"))
    return store, _plan(spark, root).staged(store)


# -- vocabularies and the ticket view


def project_tickets(spark: SparkSession, root: str) -> DataFrame:
    from deskroute.operators.normalize import project_tickets as op
    return op(read_table(spark, root, "helpdesk_tickets"))


def map_topics(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).mapped_requests


def map_pools(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).pooled


def unflagged_requests(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).open_requests


def queue_documents(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).documents


def build_ticket_view(spark: SparkSession, root: str) -> DataFrame:
    view = _plan(spark, root).view
    view.createOrReplaceTempView("view_matched_tickets")
    return view


def key_range(spark: SparkSession, root: str) -> DataFrame:
    return Rep.key_range(read_table(spark, root, "helpdesk_tickets"), "ticket", 1, 1000)


def preview(spark: SparkSession, root: str) -> DataFrame:
    return Rep.preview(_plan(spark, root).view, 10)


def max_key(spark: SparkSession, root: str) -> DataFrame:
    return Rep.max_key(_plan(spark, root).view_core)


def ticket_batch_plan(spark: SparkSession, root: str) -> DataFrame:
    return Rep.ticket_batch_plan(_plan(spark, root).view_core)


def exclude_matched(spark: SparkSession, root: str) -> DataFrame:
    assigned = read_table(spark, root, "request_automation")
    return R.exclude_matched(_plan(spark, root).view, assigned)


# -- matching


def match_primary(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return R.match_primary(p.view_core, p.pooled)


def match_category_or_skill(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return R.match_category_or_skill(p.view_core, p.pooled)


def match_pool(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return R.match_pool(p.view_core, p.pooled)


def cap_matches(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return R.cap_matches(p.view_core, p.pooled, R.DEFAULT_CAP)


def match_skill(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    prior = R.cap_matches(p.view_core, p.pooled, R.DEFAULT_CAP).select("ticket")
    return R.match_skill(p.view_core, p.pooled, prior, prior_is_small=True)


def match_cascade(spark: SparkSession, root: str) -> DataFrame:
    """The match table, written as `matched_tickets` and read back."""
    store, _ = _matched(spark, root)
    store.commit()
    return store.read("matched_tickets").select(*R.MATCH_COLUMNS)


def reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return Rep.reason_breakdown(R.match_passes(p.view_core, p.pooled, p.cap))


# -- ranking and dealing


def enrich_matches(spark: SparkSession, root: str) -> DataFrame:
    return _matched(spark, root)[1].enriched


def rank_matches(spark: SparkSession, root: str) -> DataFrame:
    return _matched(spark, root)[1].ranked


def rank_developers(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).ranked_devs


def round_robin_join(spark: SparkSession, root: str) -> DataFrame:
    _, p = _matched(spark, root)
    return R.round_robin_join(p.ranked, p.ranked_devs)


def join_document(spark: SparkSession, root: str) -> DataFrame:
    _, p = _matched(spark, root)
    return R.attach_dealt_documents(p.dealt, p.documents).select("match_id", "ticket", "dev_id", "document")


def assign_round_robin(spark: SparkSession, root: str) -> DataFrame:
    """One assignment per match, written as `request_automation` and read back; the notice if there is no match."""
    store, p = _matched(spark, root)
    return P.publish_assignments(store, p, p.assignments)


def assign_once(spark: SparkSession, root: str) -> DataFrame:
    """One assignment per matched ticket, written as `request_automation` and read back."""
    store, p = _matched(spark, root)
    store.commit(replace={"request_automation": p.assignments_once()})
    return store.read("request_automation")


def balance_by_workload(spark: SparkSession, root: str) -> DataFrame:
    _, p = _matched(spark, root)
    kept = R.keep_first_match(p.enriched)
    return R.balance_by_workload(kept, p.pooled)


def route_tickets(spark: SparkSession, root: str) -> DataFrame:
    return P.route_tickets(spark, root, cap=R.DEFAULT_CAP)


def empty_input_notice(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return Rep.empty_input_notice(spark, R.match_passes(p.view_core, p.pooled, p.cap))


# -- reports over the run


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    _, p = _matched(spark, root)
    m = p.matches
    return Rep.stage_counts({
        "requests": p.requests,
        "ticket_view": p.view_core,
        "pass_1": m.where(F.col("match_pass") == 1),
        "pass_2": m.where(F.col("match_pass") == 2),
        "pass_3": m.where(F.col("match_pass") == 3),
        "matches": m,
        "ranked_matches": p.ranked,
        "assignments": p.dealt,
    })


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return Rep.distinct_values({
        "FiledAgainst": p.unique_tickets, "TicketType": p.unique_tickets,
        "category": p.developers, "skill": p.developers,
    })


def distinct_pairs(spark: SparkSession, root: str) -> DataFrame:
    return Rep.distinct_pairs(_plan(spark, root).mapped_requests, "category", "flag")


def assigned_summary(spark: SparkSession, root: str) -> DataFrame:
    return Rep.assigned_summary(spark, _matched(spark, root)[1].assignments)


def approx_assigned_summary(spark: SparkSession, root: str) -> DataFrame:
    return Rep.approx_assigned_summary(spark, _matched(spark, root)[1].assignments)


def repeat_assignments(spark: SparkSession, root: str) -> DataFrame:
    return Rep.repeat_assignments(_matched(spark, root)[1].dealt)


def developer_workload(spark: SparkSession, root: str) -> DataFrame:
    _, p = _matched(spark, root)
    return Rep.developer_workload(p.pooled, p.dealt)


def pool_fairness(spark: SparkSession, root: str) -> DataFrame:
    _, p = _matched(spark, root)
    return Rep.pool_fairness(spark, p.pooled, p.dealt)


def unmatched_tickets(spark: SparkSession, root: str) -> DataFrame:
    _, p = _matched(spark, root)
    return P.losses(p, p.dealt)


def routing_funnel(spark: SparkSession, root: str) -> DataFrame:
    _, p = _matched(spark, root)
    return Rep.routing_funnel(spark, p.unique_tickets, p.view_core, p.matches, p.dealt, p.pooled)


def unmapped_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return Rep.unmapped_vocabulary(spark, p.unique_tickets, p.mapped_requests, p.pooled)


# -- the change feed


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assignment_changes")


def _store(spark: SparkSession, root: str, *names: str) -> TableStore:
    """A fresh store whose first commit adopts the named tables of `root` in place."""
    store = TableStore(spark, fresh_dir(spark, "store"))
    store.adopt({n: table_path(root, n) for n in names})
    return store


def dedupe_changes(spark: SparkSession, root: str) -> DataFrame:
    return C.dedupe_changes(_changes(spark, root))


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    return C.late_changes(_changes(spark, root))


def audit_from_changes(spark: SparkSession, root: str) -> DataFrame:
    return C.audit_from_changes(_changes(spark, root))


def latest_ticket_status(spark: SparkSession, root: str) -> DataFrame:
    """The current-status table after merging this feed into a fresh keyed table."""
    store = TableStore(spark, fresh_dir(spark, "status"))
    return P.merge_ticket_status(store, _changes(spark, root))


def merged_assignments(spark: SparkSession, root: str) -> DataFrame:
    return P.merge_assignments(_store(spark, root, "request_automation"), _changes(spark, root))


def apply_assignment_changes(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "request_automation", "assignment_log")
    return P.apply_changes(store, _changes(spark, root))


def audited_insert(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "request_automation", "assignment_log")
    return P.apply_changes(store, _changes(spark, root), ops=(C.INSERT,))


def audited_update(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "request_automation", "assignment_log")
    return P.apply_changes(store, _changes(spark, root), ops=(C.UPDATE,))


def audited_delete(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "request_automation", "assignment_log")
    return P.apply_changes(store, _changes(spark, root), ops=(C.DELETE,))


def append_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The rows appended to the stored log; a second run over the same feed appends none."""
    store = _store(spark, root, "request_automation", "assignment_log")
    log = C.change_log(store.read("request_automation"), _changes(spark, root))
    return P.append_log(store, log)


# -- the stored audit log


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assignment_log")


def ticket_history(spark: SparkSession, root: str) -> DataFrame:
    return A.ticket_history(_log(spark, root), HOT_TICKET)


def update_log_status(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "assignment_log")
    corrected = A.set_ticket_status(store.read("assignment_log"), HOT_TICKET, "Not Assigned")
    store.commit(replace={"assignment_log": corrected})
    return store.read("assignment_log").select(*A.LOG_COLUMNS)


def delete_log_rows(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "assignment_log")
    store.commit(replace={"assignment_log": A.delete_ticket_rows(store.read("assignment_log"),
                                                                 HOT_TICKET)})
    return store.read("assignment_log").select(*A.LOG_COLUMNS)


def log_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return A.log_anomalies(_log(spark, root))


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.status_transition_counts(_log(spark, root))


def daily_log_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_log_activity(_log(spark, root))


# -- loading


def load_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Accepted tickets, written with their quarantine and load counts in one commit."""
    store = TableStore(spark, fresh_dir(spark, "tickets"))
    return P.load_tickets(store, read_table(spark, root, "helpdesk_tickets"))


def load_requests(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, fresh_dir(spark, "requests"))
    return P.load_requests(store, read_table(spark, root, "service_requests",
                                             optional=("flag",)))


def load_developers(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, fresh_dir(spark, "roster"))
    return P.load_developers(store, read_table(spark, root, "developers",
                                               optional=("n_issues",)))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return V.constraint_violations(read_table(spark, root, "helpdesk_tickets"))


def sequence_ids(spark: SparkSession, root: str) -> DataFrame:
    return P.sequence_requests(read_table(spark, root, "service_requests"), start=1)


def backfill_matches(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return P.backfill_primary(spark, p.view_core, p.pooled, fresh_dir(spark, "backfill"))


# -- continuous jobs, run over everything available and then stopped


def stream_audit(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "stream-audit")
    feed = stream_table(spark, root, "assignment_changes", CHANGES)
    SC.stream_audit(feed, f"{base}/audit", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/audit").drop("batch")


def stream_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "request_automation", "assignment_log")
    feed = stream_table(spark, root, "assignment_changes", CHANGES)
    SC.stream_apply_changes(store, feed, fresh_dir(spark, "apply-checkpoint"))
    return SC.final_log(store)


def stream_ingest_tickets(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, fresh_dir(spark, "intake"))
    SR.stream_ingest_tickets(store, stream_table(spark, root, "helpdesk_tickets", TICKETS),
                             fresh_dir(spark, "intake-checkpoint"))
    return store.read("helpdesk_tickets")


def stream_route_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Tickets routed on arrival; the requests table is read again for every batch."""
    store = TableStore(spark, fresh_dir(spark, "stream-route"))
    SR.stream_route_tickets(
        store, stream_table(spark, root, "helpdesk_tickets", TICKETS),
        lambda: read_table(spark, root, "service_requests"),
        read_table(spark, root, "developers"), fresh_dir(spark, "stream-route-checkpoint"))
    if not store.has("request_automation"):
        return _plan(spark, root).assignments.limit(0)
    return store.read("request_automation")
