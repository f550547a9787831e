"""A whole routing run over the small tables, against the same rules followed ticket by ticket in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from deskroute.functions.vocab import CATEGORY_POOLS, QUEUES, TOPIC_QUEUES
from deskroute.plans import jobs
from deskroute.sources.tables import read_table

CAP = 5000
TOPICS = {topic.lower(): queue for topic, queue in TOPIC_QUEUES.items()}
POOLS = {category: pool for pool, categories in CATEGORY_POOLS.items() for category in categories}


def low(text):
    return None if text is None else text.lower()


def key(text):
    return None if text is None else text.lower().strip(" ")


def same(a, b):
    return a is not None and a == b


class Run:
    """Every stage of the run as lists of rows."""

    def __init__(self, spark, root):
        requests = read_table(spark, root, "service_requests").collect()
        self.tickets = sorted(set(read_table(spark, root, "helpdesk_tickets").collect()), key=lambda t: t.ticket)
        self.devs = sorted(read_table(spark, root, "developers").collect(), key=lambda d: d.dev_id)
        self.n_requests = len(requests)
        served = {low(TOPICS.get(low(r.topic_category))) for r in requests if low(r.flag) == "false"} - {None}
        self.view = [t for t in self.tickets if low(t.FiledAgainst) in served]
        self.pool = {d.dev_id: POOLS.get(low(d.category), "Uncategorized") for d in self.devs}

        by_skill = [(t, d) for t in self.view for d in self.devs if same(key(t.TicketType), key(d.skill))]
        primary = [(t, d) for t in self.view if t.ticket >= 1 for d in self.devs
                   if same(key(t.FiledAgainst), key(d.category)) or same(key(t.TicketType), key(d.skill))]
        self.capped = [(t, d) for t in self.view for d in self.devs if same(key(t.FiledAgainst), key(self.pool[d.dev_id]))][:CAP]
        in_capped = {t.ticket for t, _ in self.capped}
        self.by_skill = [(t, d) for t, d in by_skill if t.ticket not in in_capped]
        matched = {t.ticket for t, _ in primary} | in_capped
        self.passes = [primary, self.capped, [(t, d) for t, d in by_skill if t.ticket not in matched]]
        self.matches = [pair for matches in self.passes for pair in matches]
        self.dealt = self.deal(t for t, _ in self.matches)

    def deal(self, tickets):
        """(ticket, developer) for tickets in the order of their matches, round each queue's pool."""
        turns, pools = Counter(), defaultdict(list)
        for d in sorted(self.devs, key=lambda d: (d.n_issues is not None, d.n_issues or 0, d.dev_id)):
            pools[low(self.pool[d.dev_id])].append(d.dev_id)
        dealt = []
        for t in tickets:
            pool = pools[low(t.FiledAgainst)]
            if pool:
                dealt.append((t.ticket, pool[turns[low(t.FiledAgainst)] % len(pool)]))
            turns[low(t.FiledAgainst)] += 1
        return dealt


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return Run(spark, small_dir)


def rows(df, *columns):
    return Counter(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def pairs(matches):
    return Counter((t.ticket, d.dev_id) for t, d in matches)


def test_matching_passes(spark, small_dir, run):
    assert rows(jobs.cap_matches(spark, small_dir), "ticket", "dev_id") == pairs(run.capped)
    assert rows(jobs.match_skill(spark, small_dir), "ticket", "dev_id") == pairs(run.by_skill)
    assert rows(jobs.match_category_or_skill(spark, small_dir)) == Counter(
        (t.ticket, d.dev_id, same(key(t.FiledAgainst), key(d.category)), same(key(t.TicketType), key(d.skill)))
        for t in run.view for d in run.devs
        if same(key(t.FiledAgainst), key(d.category)) or same(key(t.TicketType), key(d.skill)))
    breakdown = Counter()
    for r in jobs.reason_breakdown(spark, small_dir).collect():
        breakdown[r.match_pass] += r.n_matches
    assert breakdown == +Counter({i: len(found) for i, found in enumerate(run.passes, 1)})


def test_dealing(spark, small_dir, run):
    assert rows(jobs.assign_round_robin(spark, small_dir), "ticket", "dev_id") == Counter(run.dealt)
    first = {t.ticket: t for t, _ in reversed(run.matches)}
    order = sorted(first, key=[t.ticket for t, _ in run.matches].index)
    assert rows(jobs.assign_once(spark, small_dir), "ticket", "dev_id") == Counter(run.deal(first[t] for t in order))


def test_reports_on_the_run(spark, small_dir, run):
    counts = {"requests": run.n_requests, "ticket_view": len(run.view), "matches": len(run.matches),
              "ranked_matches": len(run.matches), "assignments": len(run.dealt)}
    counts |= {f"pass_{i}": len(found) for i, found in enumerate(run.passes, 1)}
    assert {r.stage: r.n_rows for r in jobs.stage_counts(spark, small_dir).collect()} == counts

    queue = {t.ticket: {q.lower(): q for q in QUEUES}.get(low(t.FiledAgainst)) for t in run.tickets}
    of_queue = {q: [(t, d) for t, d in run.dealt if queue[t] == q] for q in QUEUES}
    assert rows(jobs.assigned_summary(spark, small_dir)) == Counter(
        (q, len(dealt), len({t for t, _ in dealt}), len({d for _, d in dealt})) for q, dealt in of_queue.items() if dealt)
    for r in jobs.approx_assigned_summary(spark, small_dir).collect():
        exact = len({t for t, _ in of_queue[r.queue]})
        assert r.n_rows == len(of_queue[r.queue]) and abs(r.approx_tickets - exact) <= 0.05 * exact

    loads = Counter(d for _, d in run.dealt)
    assert rows(jobs.developer_workload(spark, small_dir), "dev_id", "new_assignments", "total_load") == Counter(
        (d.dev_id, loads[d.dev_id], loads[d.dev_id] + (d.n_issues or 0)) for d in run.devs)
    fair = {q: [loads[d] for d, pool in run.pool.items() if pool == q] for q in QUEUES}
    assert rows(jobs.pool_fairness(spark, small_dir)) == Counter(
        (q, len(n), sum(n), min(n), max(n)) for q, n in fair.items() if n)
    per_ticket = defaultdict(list)
    for t, d in run.dealt:
        per_ticket[t].append(d)
    assert rows(jobs.repeat_assignments(spark, small_dir)) == Counter(
        (t, len(d), len(set(d)), len(set(d)) < len(d)) for t, d in per_ticket.items() if len(d) > 1)
    stages = [set(queue), {t.ticket for t in run.view}, {t.ticket for t, _ in run.matches}, set(per_ticket)]
    assert rows(jobs.routing_funnel(spark, small_dir)) == Counter(
        (q, *[sum(queue[t] == q for t in stage) for stage in stages], len(fair[q])) for q in QUEUES)
