"""Continuous dealing and ticket intake.

`stream_assign` deals arriving matches in rotation: a small table of dealt counts per queue
carries each pool's rotation across micro-batches and restarts. `stream_ingest_tickets`
validates arriving ticket files as `load_tickets` does and appends only tickets not accepted
before. Both publish each micro-batch with its batch id in one commit of the table store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.keys import fold_case
from deskroute.operators import routing as R
from deskroute.operators import validate as V
from deskroute.operators.sequence import numeric_buckets, running_count
from deskroute.sources.store import TableStore
from deskroute.streaming.sources import committed_batch, run_available


def deal_batch(arrived: DataFrame, offsets: DataFrame | None, ranked_devs: DataFrame,
               order: str = "match_id") -> tuple[DataFrame, DataFrame]:
    """(dealt rows, dealt counts) for one batch of matches or tickets after `offsets` earlier ones.

    Each row's ticket_rank is its position by `order` within its case-folded queue, after the
    queue's earlier rows; dealing then goes round the pool.
    """
    local = running_count(arrived, "_local", order=[order],
                          buckets=[numeric_buckets(order, R.MATCH_BUCKET)],
                          partition=[fold_case("filed_against")])
    keyed = local.withColumn("_q", fold_case("filed_against"))
    counts = keyed.groupBy("_q").agg(F.count(F.lit(1)).alias("dealt"))
    if offsets is None:
        keyed = keyed.withColumn("_off", F.lit(0))
    else:
        keyed = keyed.join(F.broadcast(offsets.withColumnRenamed("dealt", "_off")), "_q", "left")
        counts = counts.unionByName(offsets).groupBy("_q").agg(F.sum("dealt").alias("dealt"))
    ranked = keyed.withColumn("ticket_rank", F.col("_local") + F.coalesce(F.col("_off"), F.lit(0)))
    return R.round_robin_deal(ranked.drop("_local", "_off", "_q"), ranked_devs), counts


def stream_assign(store: TableStore, matches: DataFrame, ranked_devs: DataFrame, documents: DataFrame,
                  checkpoint: str, name: str = "assign") -> None:
    """Deal a stream of matches into the store's `request_automation`, one commit per batch.

    Matches carry their ticket's fields, so no batch reads the ticket table. The dealt counts per
    queue (one row per queue spelling) are the only state; the roster and the documents are fixed
    while the stream runs.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(store, name):
            return
        offsets = store.read("queue_counts") if store.has("queue_counts") else None
        dealt, counts = deal_batch(batch.select(*R.ENRICHED_COLUMNS), offsets, ranked_devs)
        store.commit(replace={"queue_counts": counts},
                     append={"request_automation": R.assignments_from_dealt(dealt, documents)},
                     meta={f"batch:{name}": batch_id})

    run_available(matches, handle, checkpoint, name)


def stream_ingest_tickets(store: TableStore, tickets: DataFrame, checkpoint: str,
                          name: str = "ingest") -> None:
    """Validate each micro-batch of ticket rows and append the newly accepted tickets.

    Rejected rows go to `ticket_quarantine` every time they arrive. A ticket accepted in an
    earlier batch is not appended again (an anti join on the stored ticket numbers); since a
    repeated ticket repeats its whole row, a later copy is a plain repeat.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(store, name):
            return
        accepted, rejected, _ = V.load_tickets(batch)
        if store.has("helpdesk_tickets"):
            known = store.read("helpdesk_tickets").select("ticket")
            accepted = accepted.join(known, "ticket", "left_anti")
        store.commit(append={"helpdesk_tickets": accepted, "ticket_quarantine": rejected},
                     meta={f"batch:{name}": batch_id})

    run_available(tickets, handle, checkpoint, name)


def route_new(store: TableStore, tickets: DataFrame, requests: DataFrame,
              developers: DataFrame, meta: dict | None = None) -> DataFrame:
    """Route the tickets not assigned before, each once, continuing each pool's rotation.

    The store keeps the assigned ticket numbers, the tickets still waiting, the dealt counts per
    queue and the assignment table. A ticket goes to the pool of its queue, with the queue's
    document, in order of ticket numbers. Every ticket whose queue has both is matched by the pool
    pass of a full run, so no pairs with developers need to be listed first. A ticket whose queue
    lacks either waits for a later run. One commit publishes all tables together. Returns the rows
    this run assigned.
    """
    from deskroute.plans.pipeline import RoutingPlan

    fresh = tickets
    if store.has("waiting_tickets"):
        fresh = fresh.unionByName(store.read("waiting_tickets").select(tickets.columns))
    if store.has("routed_tickets"):
        fresh = fresh.join(store.read("routed_tickets"), "ticket", "left_anti")
    plan = RoutingPlan(fresh, requests, developers)
    plan.documents = store.stage("queue_documents", plan.documents)
    arrived = store.stage("arrived_tickets", plan.view_core)
    offsets = store.read("queue_counts") if store.has("queue_counts") else None
    dealt, counts = deal_batch(arrived, offsets, plan.ranked_devs, "ticket")
    # Which tickets are dealt follows from their queue alone, so the other tables need no second dealing.
    pools = F.broadcast(plan.pooled.select(fold_case("mapped_filed_against").alias("_q")).distinct())
    ready = F.broadcast(plan.documents.select(fold_case("category").alias("_q")).join(pools, "_q", "left_semi"))
    routed = arrived.join(pools, fold_case("filed_against") == F.col("_q"), "left_semi").select("ticket")
    waiting = fresh.join(ready, fold_case("FiledAgainst") == F.col("_q"), "left_anti")
    version = store.commit(
        replace={"queue_counts": counts.join(pools, "_q", "left_semi"), "waiting_tickets": R.dedupe_tickets(waiting)},
        append={"request_automation": R.assignments_from_dealt(dealt, plan.documents), "routed_tickets": routed},
        meta=meta)
    return store.spark.read.parquet(store.manifest(version)["request_automation"][-1])


def stream_route_tickets(store: TableStore, tickets: DataFrame, read_requests,
                         developers: DataFrame, checkpoint: str, name: str = "route") -> None:
    """Route arriving ticket rows batch by batch with `route_new`.

    `read_requests()` is called for every batch, so requests that arrived since the last batch
    can change a queue's document for the tickets that follow.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(store, name):
            return
        route_new(store, batch, read_requests(), developers, meta={f"batch:{name}": batch_id})

    run_available(tickets, handle, checkpoint, name)
