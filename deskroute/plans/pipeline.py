"""The routing run: every stage from the three raw inputs to the assignment rows.

`RoutingPlan` builds each stage once, as a lazy DataFrame, so that reports and checks can reuse
the very plans the run writes. `staged` writes the queue documents, the ticket view and the match
table once, and every later stage reads them there instead of the raw exports. `route_tickets` is the
batch job.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.operators import changes as C
from deskroute.functions.keys import batch_number
from deskroute.operators import reports as Rep
from deskroute.operators import routing as R
from deskroute.operators import validate as V
from deskroute.operators.sequence import dense_ids, numeric_buckets
from deskroute.operators.normalize import map_pools, map_topics, unflagged_requests
from deskroute.sources.delimited import read_records
from deskroute.sources.schemas import ASSIGNMENTS, AUDIT_LOG, TABLES
from deskroute.sources.store import TableStore
from deskroute.sources.tables import check_schema, fresh_dir, read_table, scratch_root, written

AUDIT_COLUMNS = [f.name for f in AUDIT_LOG.fields]


def read_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ticket export, the request texts and the roster of `root`, under declared schemas."""
    return (read_table(spark, root, "helpdesk_tickets"),
            read_table(spark, root, "service_requests"),
            read_table(spark, root, "developers"))


class RoutingPlan:
    """All stages of one routing run over given inputs.

    `cap` limits the pool pass to its first `cap` pairs (None, the default, keeps all); `as_of` fixes the time
    stamped on matches, which otherwise is the time the plan is built.
    """

    def __init__(self, tickets: DataFrame, requests: DataFrame, developers: DataFrame,
                 cap: int | None = None, as_of: _dt.datetime | None = None):
        self.tickets = tickets
        self.requests = requests
        self.developers = developers
        self.cap = cap
        self.as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, **kw) -> "RoutingPlan":
        return cls(*read_inputs(spark, root), **kw)

    # -- vocabularies and documents

    @cached_property
    def mapped_requests(self) -> DataFrame:
        return map_topics(self.requests)

    @cached_property
    def open_requests(self) -> DataFrame:
        return unflagged_requests(self.mapped_requests)

    @cached_property
    def pooled(self) -> DataFrame:
        return map_pools(self.developers)

    @cached_property
    def documents(self) -> DataFrame:
        """At most four rows: (category, ticket_id, document) per queue."""
        return R.queue_documents(self.mapped_requests)

    @cached_property
    def unique_tickets(self) -> DataFrame:
        return R.dedupe_tickets(self.tickets)

    @cached_property
    def view(self) -> DataFrame:
        return R.attach_documents(self.view_core, self.documents).select(*R.VIEW_COLUMNS)

    @cached_property
    def view_core(self) -> DataFrame:
        """The view without document text, plus `queue`; matching needs no text."""
        return R.ticket_view_core(self.tickets, self.documents)

    # -- matching

    @cached_property
    def matches(self) -> DataFrame:
        """match_cascade, carrying the ticket fields that dealing needs, plus `match_pass`."""
        return R.match_cascade(self.view_core, self.pooled, self.cap, self.as_of,
                               carry=R.CARRIED)

    @cached_property
    def match_table(self) -> DataFrame:
        return self.matches.select(*R.MATCH_COLUMNS)

    def staged(self, store: TableStore) -> "RoutingPlan":
        """This plan with documents, ticket view and matches computed now, once, into `store`."""
        self.documents = store.stage("queue_documents", self.documents)
        self.view_core = store.stage("ticket_view", self.view_core)
        self.matches = store.stage("matched_tickets", self.matches)
        return self

    # -- ranking and dealing

    @cached_property
    def ranked_devs(self) -> DataFrame:
        return R.rank_developers(self.pooled)

    @cached_property
    def enriched(self) -> DataFrame:
        """enrich_matches, taken from the fields the matches carry (they are the ticket's own)."""
        return self.matches.select(*R.ENRICHED_COLUMNS)

    @cached_property
    def ranked(self) -> DataFrame:
        return R.rank_matches(self.enriched)

    @cached_property
    def dealt(self) -> DataFrame:
        return R.round_robin_deal(self.ranked, self.ranked_devs)

    @cached_property
    def assignments(self) -> DataFrame:
        return R.assignments_from_dealt(self.dealt, self.documents)

    def assignments_once(self) -> DataFrame:
        """One assignment per matched ticket: its lowest match_id, dealt in rotation."""
        kept = R.keep_first_match(self.enriched)
        ranked = R.rank_matches(kept)
        dealt = R.round_robin_deal(ranked, self.ranked_devs)
        return R.assignments_from_dealt(dealt, self.documents)


def publish_assignments(store: TableStore, plan: RoutingPlan, assignments: DataFrame) -> DataFrame:
    """Publish a run's assignments together with all that it staged, and return them as stored.

    Without any match there is nothing to assign: nothing is published, and the notice is returned.
    """
    if plan.matches.isEmpty():
        return Rep.empty_input_notice(store.spark, plan.matches)
    store.commit(replace={"request_automation": assignments})
    return store.read("request_automation")


def route_tickets(spark: SparkSession, root: str, out_root: str | None = None,
                  cap: int | None = None,
                  as_of: _dt.datetime | None = None) -> DataFrame:
    """Run the whole routing job over the tables in `root` and publish its outputs together.

    The table store at `out_root` (a fresh folder under the session's checkpoint folder when not
    given) receives `service_requests` with their queue, `developers` with their pool,
    `queue_documents`, `ticket_view`, `matched_tickets`, `request_automation` and
    `unmatched_tickets`, the tickets lost and the stage that lost them. A rerun replaces them all in
    one commit. No audit rows are written for this bulk load. Returns the assignments as stored, or
    the notice that there is nothing to assign.
    """
    store = TableStore(spark, out_root or fresh_dir(spark, "route"))
    plan = RoutingPlan.from_root(spark, root, cap=cap, as_of=as_of).staged(store)
    store.stage("service_requests", plan.mapped_requests)
    store.stage("developers", plan.pooled)
    assigned = store.stage("request_automation", plan.assignments)
    store.stage("unmatched_tickets", losses(plan, assigned))
    return publish_assignments(store, plan, assigned)


def losses(plan: RoutingPlan, assignments: DataFrame | None = None) -> DataFrame:
    """Tickets left unassigned with the first stage that lost them: no_document, no_match, no_pool.

    Three anti/semi joins on the ticket key; every input is at most one row per ticket.
    """
    assignments = plan.assignments if assignments is None else assignments
    t = plan.unique_tickets.select("ticket", F.col("FiledAgainst").alias("filed_against"))
    unassigned = t.join(assignments.select("ticket").distinct(), "ticket", "left_anti")
    in_view = plan.view_core.select("ticket")
    matched = plan.matches.select("ticket").distinct()
    reason = (F.when(F.col("_v").isNull(), F.lit("no_document"))
              .when(F.col("_m").isNull(), F.lit("no_match"))
              .otherwise(F.lit("no_pool")))
    return (unassigned
            .join(in_view.withColumn("_v", F.lit(1)), "ticket", "left")
            .join(matched.withColumn("_m", F.lit(1)), "ticket", "left")
            .select("ticket", "filed_against", reason.alias("reason")))


# ---------------------------------------------------------------------------------------------
# Applying the change feed to stored tables


def _not_logged(log: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of changes that the stored log does not hold yet (rows written by this library carry their change ids)."""
    if "change_id" not in stored.columns:
        return log
    return log.join(stored.where(F.col("change_id").isNotNull()).select("change_id").distinct(), "change_id", "left_anti")


def append_log(store: TableStore, log: DataFrame) -> DataFrame:
    """Append trigger-log rows to the store's `assignment_log`, numbered after its highest log_id.

    Rows of changes the log already holds are skipped, so a rerun over the same feed appends
    nothing twice. Returns the appended rows (the log's six columns) as stored.
    """
    stored = store.read("assignment_log")
    scratch_root(store.spark)
    fresh = _not_logged(log, stored).checkpoint()
    numbered = C.number_log(fresh, stored.agg(F.max("log_id")).first()[0] or 0)
    store.commit(append={"assignment_log": numbered.select("log_id", *C.LOG_COLUMNS)})
    return _last_folder(store, "assignment_log").select(*AUDIT_COLUMNS)


def _last_folder(store: TableStore, name: str) -> DataFrame:
    return store.spark.read.parquet(store.manifest()[name][-1])


def merge_assignments(store: TableStore, changes: DataFrame) -> DataFrame:
    """Merge the feed into the store's `request_automation` alone, without logging; returns the new table."""
    store.commit(replace={"request_automation": C.merge_changes(store.read("request_automation"), changes)})
    return store.read("request_automation")


def apply_changes(store: TableStore, changes: DataFrame,
                  ops: tuple[str, ...] = C.ALL_OPS) -> DataFrame:
    """Merge the feed's `ops` changes into the store's `request_automation` and log every
    affected row, publishing the new table and the appended log in one commit.

    The table is written as a new snapshot; the log gains one folder whose rows carry their
    change_id and log ids after the highest stored one. Until the commit file is written
    neither table changes, so a failed run leaves both as they were. Returns the log rows
    (change_id, ticket, action_type, action_time, old_status, new_status) as stored.
    """
    table = check_schema(store.read("request_automation"), ASSIGNMENTS, "request_automation")
    merged = C.merge_changes(table, changes, ops)
    # Numbering reads the log twice (window and bucket totals); a reliable checkpoint in the
    # shared folder computes it once and cuts the lineage back to the feed.
    scratch_root(store.spark)
    log = C.change_log(table, changes, ops).checkpoint()
    numbered = C.number_log(log, store.read("assignment_log").agg(F.max("log_id")).first()[0] or 0)
    store.commit(replace={"request_automation": merged},
                 append={"assignment_log": numbered.select("log_id", *C.LOG_COLUMNS)})
    return _last_folder(store, "assignment_log").select(*C.LOG_COLUMNS)


def merge_ticket_status(store: TableStore, changes: DataFrame) -> DataFrame:
    """Merge the feed's latest state per ticket into the store's keyed `ticket_status` table."""
    current = store.read("ticket_status") if store.has("ticket_status") else None
    store.commit(replace={"ticket_status": C.merge_latest(current, C.latest_ticket_status(changes))})
    return store.read("ticket_status")


# ---------------------------------------------------------------------------------------------
# Loading


def import_text(store: TableStore, path: str, name: str) -> DataFrame:
    """Import the delimited-text export of a declared table, such as `helpdesk_tickets`.

    Publishes the rows as `name` and the records that do not fit, with the reason, as `<name>_unparsed`;
    returns the rows.
    """
    records = written(read_records(store.spark, path, TABLES[name]), "records")
    store.commit(replace={name: records.where("reason is null").select(*TABLES[name].names),
                          f"{name}_unparsed": records.where("reason is not null").select("line", "reason", "column_name")})
    return store.read(name)


def load_tickets(store: TableStore, tickets: DataFrame) -> DataFrame:
    """Write accepted tickets, their quarantine and the load counts in one commit; return the
    accepted table as stored."""
    accepted, rejected, counts = V.load_tickets(tickets)
    store.commit(replace={"helpdesk_tickets": accepted, "ticket_quarantine": rejected,
                          "ticket_load_counts": counts})
    return store.read("helpdesk_tickets")


def load_requests(store: TableStore, requests: DataFrame) -> DataFrame:
    accepted, rejected = V.load_requests(requests)
    store.commit(replace={"service_requests": accepted, "request_quarantine": rejected})
    return store.read("service_requests")


def load_developers(store: TableStore, developers: DataFrame) -> DataFrame:
    accepted, rejected = V.load_developers(developers)
    store.commit(replace={"developers": accepted, "developer_quarantine": rejected})
    return store.read("developers")


# Request ids per bucket when numbering requests.
REQUEST_BUCKET = 1 << 14


def sequence_requests(requests: DataFrame, start: int = 1) -> DataFrame:
    """Dense seq_id from `start` in (ticket_id, ticket_content, topic_category, flag) order,
    nulls first, as an auto-increment column gives; a later batch continues from max + 1.

    Requests without a number may be many, so their buckets go by the start of the text."""
    cols = ["ticket_id", "ticket_content", "topic_category", "flag"]
    out = dense_ids(requests, "seq_id", order=[F.col(c).asc_nulls_first() for c in cols],
                    buckets=[numeric_buckets("ticket_id", REQUEST_BUCKET),
                             F.when(F.col("ticket_id").isNull(), F.substring("ticket_content", 1, 3))],
                    start=start)
    return out.select("seq_id", *cols, *[c for c in requests.columns if c not in cols])


# ---------------------------------------------------------------------------------------------
# Resumable backfill of the primary pass


BATCH_SIZE = 1000


def backfill_primary(spark: SparkSession, view: DataFrame, developers: DataFrame, out: str,
                     batches_per_job: int = 4096, stop_after_jobs: int | None = None) -> DataFrame:
    """Write the primary-pass matches batch by batch under `out`, resumably.

    Batch b holds tickets b*1000+1 .. (b+1)*1000. Each job writes a run of batches to a folder of its own,
    in place of what an interrupted job left there, so a run without matches leaves none. A restart with
    the same `batches_per_job` skips the folders that Spark has marked as finished. `stop_after_jobs`
    stops early, as an interrupted run would. Returns all written rows. The view is stored first in ticket order,
    so that each job reads only its own tickets and none works out the view again.
    """
    view = written(view.where("ticket > 0").select("ticket", "requestor", "filed_against", "ticket_type")
                   .repartitionByRange("ticket").sortWithinPartitions("ticket"), "backfill-view")
    hi = view.agg(F.max(batch_number("ticket", BATCH_SIZE))).first()[0]
    folders = {lo: f"{out}/{batches_per_job}-from-{lo}" for lo in range(0, (-1 if hi is None else hi) + 1, batches_per_job)}
    open_runs = [lo for lo, folder in folders.items() if not _exists(spark, f"{folder}/_SUCCESS")]
    for lo in open_runs[:stop_after_jobs]:
        chunk = view.where(F.col("ticket").between(lo * BATCH_SIZE + 1, (lo + batches_per_job) * BATCH_SIZE))
        rows = R.match_primary(chunk, developers).withColumn("batch", batch_number("ticket", BATCH_SIZE))
        rows.select("batch", *R.PAIR_COLUMNS).write.mode("overwrite").parquet(folders[lo])
    left = [] if stop_after_jobs is None else open_runs[stop_after_jobs:]
    done = [folder for lo, folder in folders.items() if lo not in left]
    if not done:
        empty = R.match_primary(view.limit(0), developers).withColumn("batch", batch_number("ticket", BATCH_SIZE))
        return empty.select("batch", *R.PAIR_COLUMNS)
    return spark.read.parquet(*done)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def upgrade_log_schema(store: TableStore) -> DataFrame:
    """Evolve the store's `assignment_log` to the declared log schema without rewriting it:
    rows written before the change read old_status and new_status as null."""
    store.evolve("assignment_log", AUDIT_LOG)
    return store.read("assignment_log").select(*AUDIT_COLUMNS)
