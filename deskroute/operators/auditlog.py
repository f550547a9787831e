"""Operators over the stored audit log: lookups, manual corrections, validation and activity.

The log is append-only history. Corrections produce a whole new version of it (written by the
job as a new snapshot), and the reports aggregate with partial aggregation, so a ticket that
holds a large share of the log is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.sources.schemas import AUDIT_LOG

ACTIONS = ("INSERT", "UPDATE", "DELETE")
LOG_COLUMNS = [f.name for f in AUDIT_LOG.fields]


def ticket_history(log: DataFrame, ticket: int) -> DataFrame:
    """Every log row of one ticket; rows with a null ticket never match."""
    return log.where(F.col("ticket") == F.lit(ticket))


def set_ticket_status(log: DataFrame, ticket: int, status: str) -> DataFrame:
    """The log with new_status set to `status` on every row of `ticket`, all actions included."""
    return log.withColumn("new_status", F.when(F.col("ticket") == F.lit(ticket), F.lit(status))
                          .otherwise(F.col("new_status"))).select(*LOG_COLUMNS)


def delete_ticket_rows(log: DataFrame, ticket: int) -> DataFrame:
    """The log without the rows of `ticket`; null tickets stay (null = ticket is not true)."""
    return log.where(~F.coalesce(F.col("ticket") == F.lit(ticket), F.lit(False)))


def log_anomalies(log: DataFrame) -> DataFrame:
    """One row per (log row, broken trigger rule): null_ticket, bad_action, insert_with_old,
    delete_with_new. One pass: the broken rules of a row are collected and exploded."""
    rules = [
        ("null_ticket", F.col("ticket").isNull()),
        ("bad_action", ~F.coalesce(F.col("action_type").isin(*ACTIONS), F.lit(False))),
        ("insert_with_old", (F.col("action_type") == "INSERT") & F.col("old_status").isNotNull()),
        ("delete_with_new", (F.col("action_type") == "DELETE") & F.col("new_status").isNotNull()),
    ]
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in rules]), lambda x: x.isNotNull())
    return log.select("log_id", "ticket", "action_type", F.explode(broken).alias("rule_name"))


def status_transition_counts(log: DataFrame) -> DataFrame:
    """Rows, distinct tickets and first and last time per (action_type, old_status, new_status)."""
    return log.groupBy("action_type", "old_status", "new_status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("ticket").alias("n_tickets"),
        F.min("action_time").alias("first_time"), F.max("action_time").alias("last_time"))


def daily_log_activity(log: DataFrame) -> DataFrame:
    """Rows and distinct tickets per UTC day and action type."""
    utc = F.to_utc_timestamp("action_time", F.current_timezone())
    return (log.withColumn("log_date", F.to_date(utc))
            .groupBy("log_date", "action_type")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("ticket").alias("n_tickets")))
