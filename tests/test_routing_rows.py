"""Matching, dealing and incremental routing on small made-up tables, with rows worked out by hand."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from deskroute.operators.routing import balance_by_workload, match_pool
from deskroute.plans import jobs
from deskroute.plans.pipeline import RoutingPlan, route_tickets
from deskroute.sources.schemas import TABLES
from deskroute.sources.store import TableStore
from deskroute.streaming.routing import route_new, stream_assign
from deskroute.streaming.sources import stream_files


def rows(spark, name, *given):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(g.get(f.name) for f in schema.fields) for g in given], schema)


def ticket(number, queue, kind="Issue"):
    return {"ticket": number, "FiledAgainst": queue, "TicketType": kind}


REQUESTS = [{"ticket_id": 1, "ticket_content": "printer", "topic_category": "Hardware", "flag": "false"},
            {"ticket_id": 2, "ticket_content": "server", "topic_category": "Storage", "flag": "false"}]
DEVELOPERS = [{"dev_id": 1, "category": "testing", "skill": "python", "n_issues": 5},
              {"dev_id": 2, "category": "testing", "skill": "java", "n_issues": 0},
              {"dev_id": 3, "category": "cloud", "skill": "issue", "n_issues": 1},
              {"dev_id": 4, "category": "hardware", "skill": "sql", "n_issues": 1}]


@pytest.fixture(scope="module")
def plan(spark):
    tickets = rows(spark, "helpdesk_tickets", ticket(1, "Hardware"), ticket(2, "Systems", "Change"),
                   ticket(3, "hardware", "Change"), ticket(4, "Software"))
    return RoutingPlan(tickets, rows(spark, "service_requests", *REQUESTS), rows(spark, "developers", *DEVELOPERS))


def test_matches(plan):
    """Ticket 1 meets developer 4 by queue and 3 by type; then all tickets meet their pools. Queue
    Software has no request, so ticket 4 drops out. Everyone is matched before the third pass."""
    found = sorted((r.ticket, r.dev_id, r.match_reason) for r in plan.match_table.collect())
    pool = "FiledAgainst matches mapped_filed_against"
    assert found == [(1, 1, pool), (1, 2, pool), (1, 3, "TicketType matches Skill"),
                     (1, 4, "FiledAgainst matches Category"), (2, 3, pool), (3, 1, pool), (3, 2, pool),
                     (3, 4, "FiledAgainst matches Category")]


def test_pool_pairs(spark):
    """Every ticket meets every developer of its pool, however far apart their ids are, through a join of
    one row for each list of developers."""
    view = spark.createDataFrame([(t, "r", q, None, "low") for t, q in ((-1, " systems"), (2, "SYSTEMS "), (3, None), (4, "Software"))],
                                 "ticket long, requestor string, filed_against string, ticket_type string, priority string")
    ids = [-5, 1, 2, 3, 5000, 1 << 40]
    pooled = spark.createDataFrame([(n, None, "cloud", "sql", "Systems") for n in ids] + [(9, None, None, None, None)],
                                   "dev_id long, task_description string, category string, skill string, mapped_filed_against string")
    found = match_pool(view, pooled, ["priority"])
    assert "Generate inline" in found._jdf.queryExecution().executedPlan().toString()
    reason = "FiledAgainst matches mapped_filed_against"
    assert sorted(map(tuple, found.collect())) == [
        (t, "r", q, None, n, None, "cloud", "sql", reason, "low") for t, q in ((-1, " systems"), (2, "SYSTEMS ")) for n in ids]


def test_dealing(plan):
    """Seven Hardware matches go round developers 2 and 1, the less loaded first."""
    found = sorted((r.ticket, r.dev_id) for r in plan.assignments.collect())
    assert found == [(1, 1), (1, 1), (1, 2), (1, 2), (2, 3), (3, 1), (3, 2), (3, 2)]


def test_tickets_wait_for_a_document(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    developers = rows(spark, "developers", *DEVELOPERS)
    first = route_new(store, rows(spark, "helpdesk_tickets", ticket(1, "Hardware"), ticket(2, "Systems")),
                      rows(spark, "service_requests", REQUESTS[0]), developers)
    assert {r.ticket for r in first.collect()} == {1}
    second = route_new(store, rows(spark, "helpdesk_tickets", ticket(3, "Hardware")),
                       rows(spark, "service_requests", *REQUESTS), developers)
    assert {r.ticket for r in second.collect()} == {2, 3}


def test_a_run_ranks_its_tickets_once(spark, tmp_path, monkeypatch):
    """Only the assignments are dealt; the tables written beside them follow from the tickets' queues."""
    plans, write = {}, TableStore._write

    def noted(store, name, df):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(store, name, df)

    monkeypatch.setattr(TableStore, "_write", noted)
    route_new(TableStore(spark, str(tmp_path / "store")), rows(spark, "helpdesk_tickets", ticket(1, "Hardware")),
              rows(spark, "service_requests", *REQUESTS), rows(spark, "developers", *DEVELOPERS))
    assert {"waiting_tickets", "routed_tickets"} < set(plans)
    assert [name for name, plan in plans.items() if "Window" in plan] == ["request_automation"]


def test_every_new_ticket_is_routed_once(spark, tmp_path):
    """All 7,000 tickets are dealt in one run, each once; sending them again deals none."""
    store = TableStore(spark, str(tmp_path / "store"))
    tickets = rows(spark, "helpdesk_tickets", *[ticket(n, "Hardware", "Change") for n in range(7000)])
    others = rows(spark, "service_requests", *REQUESTS), rows(spark, "developers", *DEVELOPERS)
    first = Counter((r.dev_id, r.document) for r in route_new(store, tickets, *others).collect())
    assert first == {(1, "printer"): 3500, (2, "printer"): 3500}
    assert route_new(store, tickets, *others).count() == 0
    assert store.read("request_automation").select("ticket").distinct().count() == 7000


@pytest.mark.parametrize("seed", range(4))
def test_workload_dealing_equals_one_by_one(spark, seed):
    """Random pools, one of them with a load in the billions, against dealing ticket by ticket."""
    rng = random.Random(seed)
    loads = {n: rng.choice([None, 0, 1, 3, 3, 7, 12]) for n in range(1, rng.randint(3, 9))} | {50: 2_000_000_000}
    pool = spark.createDataFrame([(n, x, "Systems") for n, x in loads.items()],
                                 "dev_id bigint, n_issues int, mapped_filed_against string")
    kept = spark.createDataFrame([(1000 - n, 3 * n, "SYSTEMS") for n in range(1, 60)],
                                 "ticket bigint, match_id bigint, filed_against string")
    now, want = {n: x or 0 for n, x in loads.items()}, []
    for n in range(1, 60):
        dev = min(now, key=lambda d: (now[d], d))
        want.append((1000 - n, "Systems", dev, now[dev]))
        now[dev] += 1
    assert sorted(map(tuple, balance_by_workload(kept, pool).collect())) == sorted(want)


def write_inputs(plan, root):
    for name, table in (("helpdesk_tickets", plan.tickets), ("service_requests", plan.requests),
                        ("developers", plan.developers)):
        table.write.parquet(f"{root}/{name}.parquet")


def test_whole_run_publishes_its_tables(spark, plan, tmp_path):
    """A rerun publishes the same rows again; the lost ticket is reported with its stage."""
    write_inputs(plan, tmp_path)
    out = str(tmp_path / "out")
    first = sorted(map(tuple, route_tickets(spark, str(tmp_path), out).collect()))
    again = sorted(map(tuple, route_tickets(spark, str(tmp_path), out).collect()))
    assert len(first) == 8 and first == again
    store = TableStore(spark, out)
    assert store.version() == 2
    assert store.read("matched_tickets").count() == 8
    assert [tuple(r) for r in store.read("unmatched_tickets").collect()] == [(4, "Software", "no_document")]


def test_nothing_to_assign(spark, plan, tmp_path):
    write_inputs(RoutingPlan(plan.tickets, plan.requests.limit(0), plan.developers), tmp_path)
    notice = route_tickets(spark, str(tmp_path), str(tmp_path / "out"))
    assert [r.message for r in notice.collect()] == ["No data in tmp_ranked_tickets"]
    assert TableStore(spark, str(tmp_path / "out")).version() == 0


def test_later_stages_read_the_stored_matches(spark, plan, tmp_path):
    """Neither dealing nor the reports go back to the ticket export once the matches are stored."""
    write_inputs(plan, tmp_path)
    for job in (jobs.assign_round_robin, jobs.stage_counts, jobs.developer_workload):
        scans = job(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
        assert "FiledAgainst" not in scans


def test_streamed_dealing_equals_dealing_at_once(spark, plan, tmp_path):
    """Matches delivered in two parts, with a restart between, are dealt as all at once."""
    stored = RoutingPlan(plan.tickets, plan.requests, plan.developers).staged(TableStore(spark, str(tmp_path / "run")))
    store, folder = TableStore(spark, str(tmp_path / "store")), str(tmp_path / "matches")
    for part in ("match_id <= 3", "match_id > 3"):
        stored.matches.where(part).write.mode("append").parquet(folder)
        stream_assign(store, stream_files(spark, folder, stored.matches.schema, None), stored.ranked_devs,
                      stored.documents, str(tmp_path / "checkpoint"))
    found, want = (Counter(map(tuple, t.collect())) for t in (store.read("request_automation"), stored.assignments))
    assert found == want


def test_unfinished_commit_is_not_seen(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit(replace={"t": spark.range(3)})

    def fail(*_):
        raise OSError("lost")

    monkeypatch.setattr(store, "_rename", fail)
    with pytest.raises(OSError):
        store.commit(replace={"t": spark.range(5)})
    assert TableStore(spark, store.root).read("t").count() == 3
