"""Web archives survive damage, and neighbour search finds what a full comparison finds. The pages
and vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from deskroute.llm import neighbours, warc


def test_round_trip(spark, tmp_path):
    big = "x" * 200
    pages = spark.createDataFrame([(3, "http://a", big), (1, None, big), (2, "http://b", "short"), (4, "c", "short"),
                                   (5, "d", None), (None, "e", big)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    rows = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert all(r.problem is None for r in rows)
    assert {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows} == {
        (1, "response", None, 200), (3, "revisit", 1, 200), (None, "revisit", 1, 200), (2, "response", None, 5),
        (4, "response", None, 5), (5, "response", None, 0)}


def test_salvage():
    def record(i):
        body = f"page {i} ".encode() * 50
        return warc.build_record(i, "u", body, warc.sha256(body).hexdigest(), None)

    packed = [warc.pack(record(i)) for i in range(4)]
    broken = packed[1][:60] + b"????" + packed[1][64:]
    found = list(warc.salvage(packed[0] + broken + packed[2] + b"junk" + record(3)))
    assert [x.get("page_id") for x in found] == [0, None, 2, None, 3]
    assert [(x["position"], x["length"]) for x in found if x["problem"]] == [
        (len(packed[0]), len(broken)), (len(packed[0]) + len(broken) + len(packed[2]), 4)]
    assert b"".join(packed[:1]).endswith(b"\0")


def test_neighbours(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(400, 8))
    vectors[100:300] = vectors[100]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(df, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 50):
        score = unit @ unit[q]
        score[q] = -2
        true = np.lexsort((np.arange(400), -score.round(12)))[:5]
        mine = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(mine) == 5
        hits += len({*mine} & {*true.tolist()})
    assert hits >= 0.9 * 40
    assert neighbours.search(df.limit(0), F.lit(True)).count() == 0


def test_neighbours_from_small_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 3)  # so that one leaf never holds a full result
    vectors = np.random.default_rng(2).normal(size=(60, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.search(df, F.lit(True), recall=0.0).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(len(vectors)), 5)
