"""Continuous versions of the change-feed jobs.

Both work batch by batch with the batch operators, so a ticket that holds a large share of the feed is
spread over tasks as it is there. `stream_audit` keeps each ticket's last state as a table and writes
every batch's audit rows as a partition of their own, which a replayed batch replaces.
`stream_apply_changes` merges each micro-batch into the stored assignment table and publishes table and
log in one commit per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.operators import changes as C
from deskroute.operators.common import join_hot
from deskroute.sources.store import TableStore
from deskroute.sources.tables import written
from deskroute.streaming.sources import committed_batch, run_available


def audit_batch(batch: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(audit rows, new state) of a batch of changes, after the `state` that earlier ones left.

    The state is that of `latest_ticket_status`. Each ticket's last change stands before its new ones as if it
    came again. Changes not above it are redeliveries and are skipped.
    """
    latest = C.latest_ticket_status
    if state is None:
        return C.keyed_log(batch), latest(batch)
    last = state.select("ticket", F.col("last_change_id").alias("_last"))
    fresh = written(join_hot(batch, last, "ticket", "change_id", "left", counted=batch)
                    .where(F.col("_last").isNull() | (F.col("change_id") > F.col("_last"))).select(batch.columns), "fresh")
    known = state.join(fresh.select("ticket").distinct(), "ticket", "left_semi").select(
        F.col("last_change_id").alias("change_id"), "ticket", F.when(F.col("is_live"), C.UPDATE).otherwise(C.DELETE).alias("op"),
        "status", F.col("last_changed_at").alias("changed_at"))
    log = C.keyed_log(written(fresh.unionByName(known, allowMissingColumns=True), "followed"))
    return log.join(known.select("change_id"), "change_id", "left_anti"), C.merge_latest(state, latest(fresh))


def stream_audit(changes: DataFrame, sink: str, checkpoint: str, name: str = "audit") -> None:
    """Write the keyed audit rows of a change stream to the Parquet table at `sink`, partitioned by batch.

    The state stands beside the table, at `<sink>_state`, in two places that batches write in turn: a batch
    reads what the one before it wrote, also when it is replayed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        places = [f"{sink}_state/{i}" for i in range(2)]
        state = batch.sparkSession.read.parquet(places[(batch_id - 1) % 2]) if batch_id else None
        log, after = audit_batch(batch, state)
        log.select(*C.LOG_COLUMNS).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        after.write.mode("overwrite").parquet(places[batch_id % 2])

    run_available(changes, handle, checkpoint, name)


def stream_apply_changes(store: TableStore, changes: DataFrame, checkpoint: str,
                         name: str = "apply_changes") -> None:
    """Merge each micro-batch of the feed into the store's assignment table and log.

    The store remembers the ids of all applied changes, so a redelivery is dropped and a change that
    arrives after a later one is still applied. Each batch publishes the new table, the appended log
    rows, the applied ids and the batch id in one commit; a replayed batch is skipped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(store, name):
            return
        fresh = batch
        if store.has("applied_changes"):
            lowest = batch.agg(F.min("change_id")).first()[0]
            applied = store.read("applied_changes").where(F.col("change_id") >= F.lit(lowest))
            fresh = written(batch.join(applied, "change_id", "left_anti"), "fresh")
        table = store.read("request_automation")
        stored_log = store.read("assignment_log")
        log = written(C.change_log(table, fresh), "batch-log")
        numbered = C.number_log(log, stored_log.agg(F.max("log_id")).first()[0] or 0)
        store.commit(replace={"request_automation": C.merge_changes(table, fresh)},
                     append={"assignment_log": numbered.select("log_id", *C.LOG_COLUMNS),
                             "applied_changes": fresh.select("change_id").distinct()},
                     meta={f"batch:{name}": batch_id})

    run_available(changes, handle, checkpoint, name)


def final_log(store: TableStore) -> DataFrame:
    """The store's log rows written by the stream (those carrying a change_id)."""
    log = store.read("assignment_log")
    return log.where(F.col("change_id").isNotNull()).select(*C.LOG_COLUMNS)
