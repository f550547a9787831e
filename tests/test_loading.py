"""Loading checks, defaults, dense ids and the resumable backfill, on small made-up rows."""

from __future__ import annotations

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from deskroute.operators import validate as V
from deskroute.operators.routing import match_primary
from deskroute.plans import pipeline as P
from deskroute.plans.pipeline import RoutingPlan
from deskroute.sources.schemas import REQUESTS, TICKETS
from deskroute.sources.tables import fresh_dir


def _ticket(t, requestor="5", filed="Systems", sat="ok"):
    return (t, requestor, "Junior", "3", filed, "Issue", "1", "2", 4, sat)


def test_load_tickets_rejects_conflicts_nulls_and_long_values(spark):
    rows = [_ticket(1), _ticket(1), _ticket(2), _ticket(2, requestor="6"), _ticket(None),
            _ticket(3, filed="x" * 101), _ticket(4, sat="é" * 50), _ticket(5, sat="é" * 51)]
    df = spark.createDataFrame(rows, TICKETS)
    accepted, rejected, counts = V.load_tickets(df)
    assert sorted(r.ticket for r in accepted.collect()) == [1, 4]
    reasons = Counter((r.ticket, r.reason, r.column_name) for r in rejected.collect())
    assert reasons == Counter({(2, "conflicting_key", None): 2, (None, "null_key", None): 1,
                               (3, "too_long", "FiledAgainst"): 1,
                               (5, "too_long", "Satisfaction"): 1})
    c = counts.first()
    assert (c.accepted, c.repeated, c.rejected) == (2, 1, 5)


def test_defaults_fill_only_omitted_columns(spark):
    with_flag = spark.createDataFrame([(1, "a", "Storage", None), (1, "a", "Storage", "true")],
                                      REQUESTS)
    kept = V.apply_defaults(with_flag, REQUESTS, {"flag": "false"})
    assert sorted(r.flag or "-" for r in kept.collect()) == ["-", "true"]
    filled = V.apply_defaults(with_flag.drop("flag"), REQUESTS, {"flag": "false"})
    assert filled.columns == ["ticket_id", "ticket_content", "topic_category", "flag"]
    assert [r.flag for r in filled.collect()] == ["false", "false"]


def test_padded_flag_is_rejected(spark):
    df = spark.createDataFrame([(1, "x", "Storage", " false"), (2, "y", " Purchase", "false")],
                               REQUESTS)
    accepted, rejected = V.load_requests(df)
    assert [(r.ticket_id, r.category) for r in accepted.collect()] == [(2, None)]
    assert [(r.ticket_id, r.column_name) for r in rejected.collect()] == [(1, "flag")]


def test_sequence_continues_after_a_start(spark, monkeypatch):
    monkeypatch.setattr(P, "REQUEST_BUCKET", 2)
    rows = [(None, "b", None, None), (3, "a", "x", "f"), (3, "a", "x", "f"), (1, None, "y", "t"),
            (9, "é", "z", None), (1, "", "y", "t")]
    df = spark.createDataFrame(rows, REQUESTS)
    out = P.sequence_requests(df, start=11).orderBy("seq_id").collect()
    assert [r.seq_id for r in out] == list(range(11, 17))
    assert [r.ticket_id for r in out] == [None, 1, 1, 3, 3, 9]
    assert out[1].ticket_content is None and out[2].ticket_content == ""


def test_backfill_resumes_without_repeats(spark, small_dir):
    plan = RoutingPlan.from_root(spark, small_dir)
    out = fresh_dir(spark, "backfill-test")
    partial = P.backfill_primary(spark, plan.view_core, plan.pooled, out, batches_per_job=2,
                                 stop_after_jobs=1)
    assert partial.select("batch").distinct().count() <= 2
    full = P.backfill_primary(spark, plan.view_core, plan.pooled, out, batches_per_job=2)
    again = P.backfill_primary(spark, plan.view_core, plan.pooled, out, batches_per_job=2)
    primary = match_primary(plan.view_core, plan.pooled)
    want = Counter(tuple(r) for r in primary.withColumn(
        "batch", F.floor((F.col("ticket") - 1) / 1000)).select("batch", *full.columns[1:]).collect())
    assert Counter(tuple(r) for r in full.collect()) == want
    n_all, n_first = full.count(), partial.count()
    assert again.count() == n_all
    # A run that an interrupted job left unfinished is written anew, also where nothing matches any more.
    first = min(glob.glob(f"{out}/*"))
    os.remove(f"{first}/_SUCCESS")
    gone = P.backfill_primary(spark, plan.view_core, plan.pooled.limit(0), out, batches_per_job=2)
    assert gone.count() == n_all - n_first
