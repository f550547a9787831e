"""Streaming jobs resume from their checkpoints: a run over the first files, then a restart
after more files arrive, ends with the rows of the batch jobs over all of them, none lost or
doubled. The feeds are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from deskroute.operators import changes as C
from deskroute.sources.schemas import ASSIGNMENTS, CHANGES
from deskroute.sources.store import TableStore
from deskroute.streaming import changes as SC
from deskroute.streaming.sources import run_available, stream_files, stream_table
from tests.test_changes import make_feed, make_table


def _write_parts(spark, rows, schema, folder, parts):
    ordered = list(rows)
    step = len(ordered) // parts + 1
    for i in range(parts):
        chunk = ordered[i * step:(i + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)


def test_stream_audit_survives_a_restart(spark, tmp_path):
    feed = sorted(make_feed(11, 400), key=lambda r: r[0])
    src, sink, ck = (str(tmp_path / n) for n in ("src", "sink", "ck"))
    _write_parts(spark, feed[:250], CHANGES, src, 2)
    SC.stream_audit(stream_files(spark, src, CHANGES), sink, ck)
    _write_parts(spark, feed[250:], CHANGES, src, 2)
    SC.stream_audit(stream_files(spark, src, CHANGES), sink, ck)
    got = Counter(tuple(r) for r in spark.read.parquet(sink).drop("batch").collect())
    fdf = spark.createDataFrame(feed, CHANGES)
    want = Counter(tuple(r)[1:] for r in C.audit_from_changes(fdf).collect())
    assert got == want


def test_stream_apply_changes_survives_a_restart(spark, tmp_path):
    feed, table = make_feed(12, 300), make_table(12)
    src, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit(replace={"request_automation": spark.createDataFrame(table, ASSIGNMENTS),
                          "assignment_log": spark.createDataFrame([], "log_id bigint")})
    in_order = sorted(feed, key=lambda r: r[0])
    _write_parts(spark, in_order[:150], CHANGES, src, 2)
    SC.stream_apply_changes(store, stream_files(spark, src, CHANGES), ck)
    _write_parts(spark, in_order[150:], CHANGES, src, 2)
    SC.stream_apply_changes(store, stream_files(spark, src, CHANGES), ck)
    fdf = spark.createDataFrame(feed, CHANGES)
    tdf = spark.createDataFrame(table, ASSIGNMENTS)
    assert (Counter(tuple(r) for r in SC.final_log(store).collect())
            == Counter(tuple(r) for r in C.change_log(tdf, fdf).collect()))
    assert (Counter(tuple(r) for r in store.read("request_automation").collect())
            == Counter(tuple(r) for r in C.merge_changes(tdf, fdf).collect()))
    commits = [f for f in os.listdir(str(tmp_path / "store" / "_commits")) if f.endswith(".json")]
    assert len(commits) == 5


def test_changes_in_any_file_order_are_applied(spark, tmp_path):
    """Change 4 arrives after change 5, which is then delivered again: both act once."""
    src, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit(replace={"request_automation": spark.createDataFrame([], ASSIGNMENTS),
                          "assignment_log": spark.createDataFrame([], "log_id bigint")})
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    late, early = [{"change_id": n, "ticket": n, "op": "insert", "status": "Assigned", "changed_at": at} for n in (5, 4)]
    for part in ([late], [early, late]):
        spark.createDataFrame(part, CHANGES).coalesce(1).write.mode("append").parquet(src)
        SC.stream_apply_changes(store, stream_files(spark, src, CHANGES), ck)
    assert sorted(r.change_id for r in SC.final_log(store).collect()) == [4, 5]
    assert sorted(r.ticket for r in store.read("request_automation").collect()) == [4, 5]


def test_many_small_files_make_one_batch(spark, tmp_path):
    _write_parts(spark, make_feed(13, 60), CHANGES, str(tmp_path / "assignment_changes.parquet"), 6)
    sizes = []
    run_available(stream_table(spark, str(tmp_path), "assignment_changes", CHANGES),
                  lambda batch, _: sizes.append(batch.count()), str(tmp_path / "ck"), "sizes")
    assert sizes == [len(make_feed(13, 60))]
