"""Jobs on the assignment table and its log return what their reference SQL states, and keep their other promises."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskroute.operators import common, history, upkeep
from deskroute.operators.normalize import map_pools
from deskroute.plans import upkeep as jobs
from deskroute.plans import upkeep_oracles
from deskroute.sources.tables import read_table, scratch_root
from tests.helpers import assert_same_rows, duck

SQL = upkeep_oracles.all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_against_sql(spark, small_dir, odd_dir, name, monkeypatch):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), duck(small_dir), SQL[name])
    # The same with every key that has over two rows spread over several tasks.
    monkeypatch.setattr(common, "HOT_ROWS", 2)
    monkeypatch.setattr(common, "SALTS", 3)
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), SQL[name])


def stored(spark, name):
    """The tables that the newest run of a job wrote together."""
    return spark.read.parquet(max(glob.glob(f"{scratch_root(spark)}/{name}-*"), key=os.path.getmtime))


def test_best_match_deals_evenly_and_reports_the_rest(spark, odd_dir):
    assigned = jobs.assign_best_match(spark, odd_dir)
    unmatched = stored(spark, "best-match").where("table = 'unmatched_tickets'")
    view = jobs.RoutingPlan.from_root(spark, odd_dir).view_core
    assert assigned.select("ticket").distinct().count() == assigned.count()
    assert assigned.select("ticket").union(unmatched.select("ticket")).exceptAll(view.select("ticket")).isEmpty()
    assert assigned.count() + unmatched.count() == view.count()
    key = F.when(F.col("match_reason") == "TicketType matches Skill", F.col("ticket_type")).otherwise(F.col("filed_against"))
    loads = assigned.groupBy("match_reason", F.trim(F.lower(key)).alias("key"), "dev_id").count()
    assert all(r.spread <= 1 for r in loads.groupBy("match_reason", "key").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect())


def test_reassignment_logs_exactly_the_changed_rows(spark, odd_dir):
    before = read_table(spark, odd_dir, "request_automation")
    after = jobs.reassign_returned_tickets(spark, odd_dir)
    run = stored(spark, "reassigned")
    log = run.where("table = 'assignment_log'")
    changed = before.exceptAll(after)
    assert changed.count() == log.count() > 0
    assert Counter(changed.select("ticket").collect()) == Counter(log.select("ticket").collect())
    assert {(r.old_status.lower(), r.new_status) for r in log.collect()} == {("not assigned", "Assigned")}
    assert sorted(r.log_id for r in log.collect()) == list(range(1, log.count() + 1))
    left = after.where("lower(status) = 'not assigned' and ticket is not null").select("ticket").distinct()
    stranded = run.where("table = 'stranded_tickets' and ticket is not null").select("ticket")
    assert Counter(left.collect()) == Counter(stranded.collect())


def test_refreshing_again_changes_nothing(spark, small_dir):
    tickets, developers = (read_table(spark, small_dir, name) for name in ("helpdesk_tickets", "developers"))
    table, changed, orphans = upkeep.refresh_fields(read_table(spark, small_dir, "request_automation"), tickets, developers)
    again, unchanged, _ = upkeep.refresh_fields(table, tickets, developers)
    assert changed.count() > 0 and unchanged.count() == 0
    assert again.exceptAll(table).isEmpty()
    assert {r.missing for r in orphans.select("missing").distinct().collect()} <= {"ticket", "developer", "ticket,developer"}


def test_stints_with_late_changes(spark):
    """Worked by hand; minutes after ten. The third change happened before the second, but came later."""
    rows = [(1, "insert", "Assigned", 0), (2, "update", "In Progress", 30), (3, "update", "Assigned", 10), (4, "update", "Assigned", 40),
            (5, "delete", None, 50), (6, "delete", None, 51), (7, "update", None, 55), (8, "insert", None, 59)]
    changes = spark.createDataFrame([(i, 17, op, status, None, m) for i, op, status, m in rows],
                                    "change_id long, ticket long, op string, status string, dev_id long, m int").withColumn(
        "changed_at", F.expr("timestamp'2026-03-01 10:00:00' + make_interval(0, 0, 0, 0, 0, m)")).drop("m")
    found = history.ticket_status_history(changes).orderBy("step").collect()
    minute = 60_000_000
    assert [(r.step, r.status, r.started_at.minute, r.duration_us) for r in found] == [
        (1, "Assigned", 0, 30 * minute), (2, "In Progress", 30, 0), (3, "Assigned", 30, 20 * minute), (4, None, 55, None)]


def test_exact_quantiles(spark):
    values = [5, 5, 5, 7, 100, 3, 9_000, 12, None, 8]
    rows = spark.createDataFrame([("a", v) for v in values] + [(None, 4)], "g string, v long")
    found = {r.g: (r.half, r.most) for r in history.exact_quantiles(
        rows, "v", ["g"], {"half": (1, 2), "most": (9, 10)}, width=6).collect()}
    assert found == {"a": (7, 9_000), None: (4, 4)}


def test_backlog_by_hand(spark):
    devs = map_pools(spark.createDataFrame([(1, None, "cloud", "x", 4), (2, None, "qa", "x", None)],
                                           "dev_id long, task_description string, category string, skill string, n_issues int"))
    work = spark.createDataFrame([(7, 1, "Assigned"), (7, 1, "Assigned"), (8, 1, "RESOLVED"), (None, 1, None), (9, None, "Assigned")],
                                 "ticket long, dev_id long, status string")
    assert {tuple(r) for r in upkeep.pool_backlog(work, devs).collect()} == {
        ("Systems", 1, 4, 3, 1, -1), ("Uncategorized", 1, 0, 0, 0, 0), (None, 0, 0, 1, 1, 1)}
