"""The change-feed operators against a row-by-row simulation, on small made-up feeds with
redeliveries, padded and unknown operations, null statuses, a hot ticket and repeated rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskroute.operators import changes as C
from deskroute.operators import common
from deskroute.operators.history import ticket_status_history
from deskroute.sources.schemas import ASSIGNMENTS, CHANGES
from deskroute.sources.store import TableStore

T0 = dt.datetime(2026, 3, 1)
OPS = ["insert", "update", "delete", "UPDATE", "Insert ", " delete", "noop", None]
STATUSES = ["Assigned", "In Progress", "Resolved", None]


def make_feed(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for cid in range(1, n + 1):
        ticket = 17 if rnd.random() < 0.4 else rnd.randint(1, 12)
        rows.append((cid, ticket, rnd.choice(OPS), rnd.choice(STATUSES),
                     rnd.choice([None, rnd.randint(1, 9)]),
                     T0 + dt.timedelta(minutes=cid - rnd.choice([0, 0, 0, 90]))))
    rows += [r for r in rows if rnd.random() < 0.05]
    rnd.shuffle(rows)
    return rows


def make_table(seed: int):
    rnd = random.Random(seed + 1)
    rows = []
    for _ in range(40):
        r = [None] * 14
        r[0] = rnd.choice([None, 17, *range(1, 15)])
        r[7] = rnd.randint(1, 9)
        r[13] = rnd.choice(STATUSES)
        rows.append(tuple(r))
    return rows + rows[:5]


def simulate(table, feed, ops=C.ALL_OPS):
    rows = [list(r) for r in table]
    log = []
    seen = {}
    for r in feed:
        seen.setdefault(r[0], r)
    for cid, ticket, op, status, dev, at in sorted(seen.values()):
        o = op.strip(" ").lower() if op is not None else None
        if o not in ops:
            continue
        if o == "insert":
            new = [None] * 14
            new[0], new[7], new[13] = ticket, dev, status
            rows.append(new)
            log.append((cid, ticket, "INSERT", at, None, status))
        elif o == "update":
            for row in rows:
                if ticket is not None and row[0] == ticket:
                    log.append((cid, ticket, "UPDATE", at, row[13], status))
                    row[13] = status
        else:
            kept = []
            for row in rows:
                if ticket is not None and row[0] == ticket:
                    log.append((cid, ticket, "DELETE", at, row[13], None))
                else:
                    kept.append(row)
            rows = kept
    return Counter(tuple(r) for r in rows), Counter(log)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("ops", [C.ALL_OPS, ("update",), ("delete",), ("insert",)])
def test_merge_and_log_match_simulation(spark, seed, ops):
    feed, table = make_feed(seed), make_table(seed)
    fdf = spark.createDataFrame(feed, CHANGES)
    tdf = spark.createDataFrame(table, ASSIGNMENTS)
    want_rows, want_log = simulate(table, feed, ops)
    assert Counter(tuple(r) for r in C.merge_changes(tdf, fdf, ops).collect()) == want_rows
    assert Counter(tuple(r) for r in C.change_log(tdf, fdf, ops).collect()) == want_log


def test_small_buckets_give_the_same_log(spark, monkeypatch):
    feed, table = make_feed(7, 500), make_table(7)
    fdf = spark.createDataFrame(feed, CHANGES)
    tdf = spark.createDataFrame(table, ASSIGNMENTS)
    monkeypatch.setattr(C, "CHANGE_BUCKET", 8)
    # Tickets with many changes are spread over tasks, with the same result.
    monkeypatch.setattr(common, "HOT_ROWS", 5)
    monkeypatch.setattr(common, "SALTS", 3)
    want_rows, want_log = simulate(table, feed)
    assert Counter(tuple(r) for r in C.merge_changes(tdf, fdf).collect()) == want_rows
    assert Counter(tuple(r) for r in C.change_log(tdf, fdf).collect()) == want_log


def test_keyed_audit_and_latest_status(spark):
    feed = make_feed(5)
    fdf = spark.createDataFrame(feed, CHANGES)
    live, expect, last = {}, [], {}
    for cid, ticket, op, status, _, at in sorted({r[0]: r for r in feed}.values()):
        o = op.strip(" ").lower() if op is not None else None
        if o in ("insert", "update"):
            expect.append((cid, ticket, "UPDATE" if ticket in live else "INSERT", at,
                           live.get(ticket), status))
            live[ticket] = status
        elif o == "delete":
            if ticket in live:
                expect.append((cid, ticket, "DELETE", at, live.pop(ticket), None))
        else:
            continue
        last[ticket] = (ticket in live, live.get(ticket), cid, at)
    got = C.audit_from_changes(fdf).orderBy("log_id").collect()
    assert [r.log_id for r in got] == list(range(1, len(expect) + 1))
    assert [tuple(r)[1:] for r in got] == expect
    latest = {r.ticket: (r.is_live, r.status, r.last_change_id, r.last_changed_at)
              for r in C.latest_ticket_status(fdf).collect()}
    assert latest == last


def test_ids_with_wide_gaps_share_buckets(spark, monkeypatch):
    """Ids made from times are far apart: buckets follow the rows, not the values, and the log stays the same."""
    monkeypatch.setattr(C, "CHANGE_BUCKET", 50)
    fdf = spark.createDataFrame(make_feed(4, 400), CHANGES)
    apart = fdf.withColumn("change_id", F.col("change_id") * 10**12)
    sizes = [r["count"] for r in apart.groupBy(C.change_buckets(apart)[0].alias("b")).count().collect()]
    assert 6 <= len(sizes) <= 20 and max(sizes) <= 100
    logs = [[tuple(r)[2:] for r in C.audit_from_changes(feed).orderBy("log_id").collect()] for feed in (fdf, apart)]
    assert logs[0] == logs[1]


def test_late_changes(spark):
    feed = make_feed(9)
    fdf = spark.createDataFrame(feed, CHANGES)
    best, want = None, {}
    for cid, ticket, _, _, _, at in sorted({r[0]: r for r in feed}.values()):
        if best is not None and at < best:
            want[cid] = (ticket, at, int((best - at).total_seconds() * 1_000_000))
        best = at if best is None else max(best, at)
    got = {r.change_id: (r.ticket, r.changed_at, r.lateness_us)
           for r in C.late_changes(fdf).collect()}
    assert got == want


def test_store_publishes_together_and_keeps_old_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit(replace={"a": spark.range(3), "log": spark.range(2)})
    broken = spark.range(5).selectExpr("raise_error('failed') AS id")
    with pytest.raises(Exception):
        store.commit(replace={"a": spark.range(10)}, append={"log": broken})
    assert store.version() == 1
    assert store.read("a").count() == 3 and store.read("log").count() == 2
    store.commit(append={"log": spark.range(4)})
    assert store.read("log").count() == 6 and store.read("log", 1).count() == 2


def exchanges(df):
    return df._jdf.queryExecution().sparkPlan().toString().count("Join"), df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_log_moves_the_feed_once(spark):
    """Without busy tickets, one shuffle by ticket serves every running value."""
    assert exchanges(C.keyed_log(spark.createDataFrame(make_feed(3), CHANGES))) == (0, 1)


def test_history_moves_the_feed_once(spark):
    assert exchanges(ticket_status_history(spark.createDataFrame(make_feed(3), CHANGES))) == (0, 1)


def test_trigger_log_ranks_changes_without_joins(spark, monkeypatch):
    """Changes without an earlier delete or update share no join key, which would bring them all to one task."""
    found, write = {}, C.written
    monkeypatch.setattr(C, "written", lambda df, label: found.update({label: exchanges(df)}) or write(df, label))
    C.change_log(spark.createDataFrame(make_table(3), ASSIGNMENTS), spark.createDataFrame(make_feed(3), CHANGES))
    assert found == {"ranked-changes": (0, 1)}


def test_history_of_busy_tickets(spark, monkeypatch):
    """Stays that end in a later bucket are those found with whole tickets in one task."""
    feed = spark.createDataFrame(make_feed(4), CHANGES)
    whole = Counter(tuple(r) for r in ticket_status_history(feed).collect())
    monkeypatch.setattr(C, "CHANGE_BUCKET", 8)
    assert Counter(tuple(r) for r in ticket_status_history(feed).collect()) == whole


def test_long_feeds_take_more_tasks(spark, monkeypatch):
    feed = spark.createDataFrame(make_feed(5), CHANGES)
    want = sorted(tuple(r) for r in C.audit_from_changes(feed).select("log_id", "change_id").collect())
    monkeypatch.setattr(C, "TASK_CHANGES", 5)
    assert f", {feed.count() // 5})" in C.keyed_log(feed)._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in C.audit_from_changes(feed).select("log_id", "change_id").collect()) == want
