"""Jobs on the assignment table and its log after routing, and imports of the delimited exports.

Each job takes a session and the folder that holds the tables, or the path of an export. Results that
belong together, such as a changed table and the log of its changes, are written by one Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskroute.functions.keys import stamp_time
from deskroute.functions.vocab import pool_of
from deskroute.operators import changes as C
from deskroute.operators import history as H
from deskroute.operators import upkeep as U
from deskroute.operators import validate as V
from deskroute.operators.normalize import map_pools
from deskroute.operators.sequence import dense_ids, even_buckets, numeric_buckets
from deskroute.plans.pipeline import RoutingPlan
from deskroute.sources.delimited import POSITION, read_records
from deskroute.sources.schemas import DEVELOPER_LIMITS, DEVELOPERS, TICKETS
from deskroute.sources.tables import fresh_dir, read_table, write_together, written

ROSTER = T.StructType([f for f in DEVELOPERS.fields if f.name in DEVELOPER_LIMITS])
QUARANTINE = ["line", "reason", "column_name"]


# -- imports


def import_tickets(spark: SparkSession, export: str, out: str | None = None) -> DataFrame:
    """Import the ticket export at `export`, a file or folder of delimited text; return the accepted tickets.

    The folder `out` receives `helpdesk_tickets`, one row per accepted ticket, and `ticket_quarantine`, the
    text of every rejected record with the reason. A record is rejected when its fields do not fit the
    declared columns, or for the reasons of `validate.load_tickets`.
    """
    records = written(read_records(spark, export, TICKETS), "ticket-records")
    accepted, rejected, _ = V.load_tickets(records.where("reason is null").drop("reason", "column_name"))
    quarantine = records.where("reason is not null").select(*QUARANTINE).unionByName(rejected.select(*QUARANTINE))
    return write_together(out or fresh_dir(spark, "ticket-import"), {
        "helpdesk_tickets": accepted, "ticket_quarantine": quarantine})["helpdesk_tickets"]


def import_roster(spark: SparkSession, export: str, out: str | None = None) -> DataFrame:
    """Import a developer roster of task_description, category and skill; return it with ids, pools and workloads.

    Ids are 1, 2, 3, ... in file order, counting accepted records, however the file is split for reading.
    The folder `out` receives `developers` and `developer_quarantine`, in place of an earlier import.
    """
    records = written(read_records(spark, export, ROSTER), "roster-records")
    too_long = V.first_overlong(DEVELOPER_LIMITS)
    judged = records.withColumn("column_name", F.when(F.col("reason").isNull(), too_long).otherwise(F.col("column_name"))
                                ).withColumn("reason", F.when(F.col("reason").isNull() & too_long.isNotNull(), "too_long")
                                             .otherwise(F.col("reason")))
    numbered = dense_ids(judged.where("reason is null"), "dev_id", order=POSITION, buckets=[F.col("file"), F.col("split")])
    roster = numbered.select("dev_id", *ROSTER.names, pool_of(F.col("category")).alias("mapped_filed_against"),
                             F.lit(0).alias("n_issues"))
    return write_together(out or fresh_dir(spark, "roster-import"), {
        "developers": roster, "developer_quarantine": judged.where("reason is not null").select(*QUARANTINE)})["developers"]


# -- assignments


def assign_best_match(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket that some developer matches, assigned once; the others are written as `unmatched_tickets`."""
    plan = RoutingPlan.from_root(spark, root)
    documents = written(plan.documents, "documents")
    plan.documents = documents
    assigned, unmatched = U.assign_best_match(plan.view_core, plan.pooled, documents)
    return write_together(fresh_dir(spark, "best-match"), {
        "request_automation": assigned, "unmatched_tickets": unmatched})["request_automation"]


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, root, name) for name in ("request_automation", "helpdesk_tickets", "developers"))


def reassign_returned_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The assignment table with a new developer for each returned ticket, written with the log of the changes
    and the tickets that found no developer."""
    assignments, tickets, developers = _inputs(spark, root)
    table, changed, stranded = U.reassign_returned(assignments, tickets, map_pools(developers))
    return write_together(fresh_dir(spark, "reassigned"), {
        "request_automation": table, "assignment_log": U.update_log(changed), "stranded_tickets": stranded})["request_automation"]


def refresh_assignments(spark: SparkSession, root: str) -> DataFrame:
    """The assignment table with up-to-date ticket and developer fields, written with the log of the changed
    rows and a report of rows whose ticket or developer is gone."""
    table, changed, orphans = U.refresh_fields(*_inputs(spark, root))
    return write_together(fresh_dir(spark, "refreshed"), {
        "request_automation": table, "assignment_log": U.update_log(changed), "orphaned_assignments": orphans})["request_automation"]


def rebalance_assignments(spark: SparkSession, root: str) -> DataFrame:
    """The open assignments moved so that each pool's loads are even, written with the new table and its log."""
    assignments, _, developers = _inputs(spark, root)
    table, moved = U.rebalance(assignments, map_pools(developers))
    moved = written(moved, "moves")
    log = U.update_log(moved.select("ticket", F.col("status").alias("old_status"), F.col("status").alias("new_status")))
    write_together(fresh_dir(spark, "rebalanced"), {"request_automation": table, "assignment_log": log})
    return moved.drop("status")


def run_daily_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The assignment table after a day's work: the change feed merged in, returned tickets dealt again, and
    tickets that have no row yet assigned to developers who match them.

    A ticket that the feed deletes is not assigned anew. Table, log and the tickets without a developer are
    written by one job at the end, so a run that fails leaves the stored tables as they were.
    """
    assignments, tickets, developers = _inputs(spark, root)
    changes, pooled = read_table(spark, root, "assignment_changes"), map_pools(developers)
    merged = written(C.merge_changes(assignments, changes), "merged")
    table, returned, stranded = U.reassign_returned(merged, tickets, pooled)

    plan = RoutingPlan.from_root(spark, root)
    plan.documents = written(plan.documents, "documents")
    deleted = changes.where(C.op_kind() == C.DELETE).select("ticket")
    new = plan.view_core.join(merged.select("ticket").union(deleted), "ticket", "left_anti")
    assigned, unmatched = U.assign_best_match(new, pooled, plan.documents)
    assigned = written(assigned.select(table.columns), "assigned")

    columns = ["place", "ticket", "action_type", "action_time", "old_status", "new_status"]
    inserted = assigned.select(F.col("ticket").alias("place"), "ticket", F.lit("INSERT").alias("action_type"), stamp_time().alias(
        "action_time"), F.lit(None).cast("string").alias("old_status"), F.col("status").alias("new_status"))
    updated = U.update_log(returned).withColumnRenamed("log_id", "place")
    stages = [C.change_log(assignments, changes).withColumnRenamed("change_id", "place"), updated, inserted]
    log = reduce(DataFrame.unionByName, [s.select(*columns).withColumn("stage", F.lit(i)) for i, s in enumerate(stages)])
    log = written(log, "daily-log")
    numbered = dense_ids(log, "log_id", order=["stage", "place", "old_status"], buckets=[F.col("stage"), F.when(
        F.col("stage") == 0, even_buckets(log.where("stage = 0"), "place", C.CHANGE_BUCKET)).otherwise(numeric_buckets("place"))])
    return write_together(fresh_dir(spark, "daily-cycle"), {
        "request_automation": table.unionByName(assigned), "assignment_log": numbered.drop("stage", "place"),
        "stranded_tickets": stranded.unionByName(unmatched.select("ticket"))})["request_automation"]


def pool_backlog(spark: SparkSession, root: str) -> DataFrame:
    return U.pool_backlog(read_table(spark, root, "request_automation"), map_pools(read_table(spark, root, "developers")))


# -- the log


def ticket_status_history(spark: SparkSession, root: str) -> DataFrame:
    return H.ticket_status_history(read_table(spark, root, "assignment_changes"))


def status_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    history = written(ticket_status_history(spark, root), "status-history")
    return H.status_dwell_times(history, read_table(spark, root, "helpdesk_tickets"))


def daily_status_flow(spark: SparkSession, root: str) -> DataFrame:
    history = written(ticket_status_history(spark, root), "status-history")
    return H.daily_status_flow(history, read_table(spark, root, "helpdesk_tickets"))


def reconcile_log(spark: SparkSession, root: str) -> DataFrame:
    return H.reconcile_log(read_table(spark, root, "request_automation"), read_table(spark, root, "assignment_log"))
