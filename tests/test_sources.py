"""Delimited exports and schema evolution of stored tables, on small made-up files."""

from __future__ import annotations

from collections import Counter

import pytest

from deskroute.plans.pipeline import import_text
from deskroute.plans.upkeep import import_roster, import_tickets
from deskroute.sources import delimited
from deskroute.sources.delimited import POSITION, HeaderMismatch, read_delimited, read_records, write_delimited
from deskroute.sources.schemas import AUDIT_LOG, REQUESTS, TABLES
from deskroute.sources.store import TableStore

ROWS = [(1, 'two\nlines, "quoted"', "Storage ", "false"), (2, "", None, "true"),
        (None, "tab\there   ", "Hardware", None), (3, "ünïcode 日本", "access", "False"),
        (3, " ", "Other", "FALSE")]


def test_round_trip_keeps_every_value(spark, tmp_path):
    path = str(tmp_path / "requests.csv")
    write_delimited(spark.createDataFrame(ROWS, REQUESTS).coalesce(1), path)
    rows, bad = read_delimited(spark, path, REQUESTS)
    assert Counter(tuple(r) for r in rows.collect()) == Counter(ROWS)
    assert bad.collect() == []


@pytest.fixture
def cut_small(spark):
    """Lets files be cut into splits of few bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "90", "spark.sql.files.openCostInBytes": "10"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_one_file_is_read_by_many_tasks(spark, tmp_path, cut_small):
    """Records with line breaks are kept whole, and in order, wherever the file is cut."""
    rows = [*ROWS, (4, '"\n"\n\n,"', "\n\r\n" * 30, '"')] * 20
    write_delimited(spark.createDataFrame(rows, REQUESTS).coalesce(1), str(tmp_path / "requests.csv"))
    records = read_records(spark, str(tmp_path / "requests.csv"), REQUESTS)
    assert records.select("split").distinct().count() > 20
    assert [tuple(r) for r in records.orderBy(*POSITION).select(*REQUESTS.names).collect()] == rows


def test_a_quote_never_closed_spoils_no_task(spark, tmp_path, cut_small, monkeypatch):
    monkeypatch.setattr(delimited, "RECORD_CHARS", 200)
    lines = [f"{i},text,Storage,false" for i in range(40)]
    (tmp_path / "open.csv").write_text("\n".join(["ticket_id,ticket_content,topic_category,flag", *lines[:20], '20,"open', *lines[21:]]))
    rows, bad = read_delimited(spark, str(tmp_path / "open.csv"), REQUESTS)
    assert sorted(r.ticket_id for r in rows.collect()) == list(range(20))
    assert {r.reason for r in bad.collect()} == {"unclosed_quote"}
    assert sum(r.line.count("\n") + 1 for r in bad.collect()) == 20


def test_rejected_tickets_keep_their_text_and_reason(spark, tmp_path):
    """A made-up export with one record of every fault. Rejected ones stay away when fewer columns are read."""
    good = "7,7001,Junior,12,Systems,Issue,Major,High,3,"
    faults = {"8,7001,Junior,12,Systems,Issue,Major,High,n/a,Good": ("not_a_number", "daysOpen"),
              "8.5,7001,Junior,12,Systems,Issue,Major,High,3,Good": ("not_a_number", "ticket"),
              "9,7001,Junior": ("wrong_field_count", None), "10,7001,Junior,12,Systems,Issue,Major,High,3,Good,more": ("wrong_field_count", None),
              ",7001,Junior,12,Systems,Issue,Major,High,3,Good": ("null_key", None),
              f"11,7001,{'x' * 51},12,Systems,Issue,Major,High,3,Good": ("too_long", "RequestorSeniority"),
              "12,1,,,,,,,,": ("conflicting_key", None), "12,2,,,,,,,,": ("conflicting_key", None)}
    header = ",".join(TABLES["helpdesk_tickets"].names)
    (tmp_path / "tickets.csv").write_text("\r\n".join([header, good, *faults, good, ""]))
    tickets = import_tickets(spark, str(tmp_path / "tickets.csv"), str(tmp_path / "out"))
    assert [tuple(r) for r in tickets.collect()] == [(7, "7001", "Junior", "12", "Systems", "Issue", "Major", "High", 3, None)]
    kept = spark.read.parquet(str(tmp_path / "out")).where("table = 'ticket_quarantine'").collect()
    assert {r.line: (r.reason, r.column_name) for r in kept} == faults
    rows, _ = read_delimited(spark, str(tmp_path / "tickets.csv"), TABLES["helpdesk_tickets"])
    assert rows.count() == len(rows.select("Severity").collect()) == 6


def test_roster_ids_follow_the_file(spark, tmp_path, cut_small):
    lines = [f'"task {i}\n{"x" * (300 if i % 7 == 3 else i)}",cloud,sql' for i in range(16)]
    (tmp_path / "roster.csv").write_text("\n".join(["task_description,category,skill", *lines]))
    found = []
    for size in ("700", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append([(r.dev_id, int(r.task_description.split()[1])) for r in import_roster(
            spark, str(tmp_path / "roster.csv"), str(tmp_path / "out")).orderBy("dev_id").collect()])
    assert found[0] == found[1] == list(enumerate((i for i in range(16) if i % 7 != 3), 1))


def test_reordered_header_fails(spark, tmp_path):
    path = tmp_path / "swapped.csv"
    path.write_text("ticket_content,ticket_id,topic_category,flag\nx,1,Storage,false\n")
    with pytest.raises(HeaderMismatch):
        read_delimited(spark, str(path), REQUESTS)


def test_unparsable_rows_are_quarantined(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("ticket_id,ticket_content,topic_category,flag\n"
                    "1,fine,Storage,false\nnot-a-number,x,Storage,false\n")
    rows, bad = read_delimited(spark, str(path), REQUESTS)
    assert [r.ticket_id for r in rows.collect()] == [1]
    assert [r.line for r in bad.collect()] == ["not-a-number,x,Storage,false"]
    assert rows.count() == 1
    assert [r.topic_category for r in rows.select("topic_category").collect()] == ["Storage"]


@pytest.mark.parametrize("name, good", [
    ("helpdesk_tickets", "7,7001,Junior,12,Systems,Issue,Major,High,3,Good"),
    ("developers", "7,backend work,cloud,sql,3")])
def test_text_exports_of_other_tables(spark, tmp_path, name, good):
    """Made-up exports: one good row and one whose number is none."""
    path, store = tmp_path / "export.csv", TableStore(spark, str(tmp_path / "store"))
    bad = "x" + good
    header = ",".join(f.name for f in TABLES[name].fields)
    path.write_text(f"{header}\n{good}\n{bad}\n")
    assert [",".join(map(str, r)) for r in import_text(store, str(path), name).collect()] == [good]
    assert [r.line for r in store.read(f"{name}_unparsed").collect()] == [bad]


def test_evolved_log_reads_new_columns_as_null(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    old = spark.createDataFrame([(1, 17, "INSERT")], "log_id bigint, ticket bigint, action_type string")
    store.commit(replace={"assignment_log": old.selectExpr("*", "current_timestamp() AS action_time")})
    store.evolve("assignment_log", AUDIT_LOG)
    got = store.read("assignment_log").collect()
    assert got[0].old_status is None and got[0].new_status is None and got[0].log_id == 1
