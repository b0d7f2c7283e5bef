"""Crawl jobs: reference SQL, a serial breadth-first model, and hand cases."""

from __future__ import annotations

import json
import os
from collections import deque

import pytest

from skyloom.operators import frontier
from skyloom.operators.frontier import cut_counted
from skyloom.plans import crawl, crawl_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_parse_matches_sql(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(crawl.crawl_link_parse(spark, d), duck(d), crawl_sql.CRAWL_LINK_PARSE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_messages_match_sql(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(crawl.crawl_reachability(spark, d), duck(d), crawl_sql.CRAWL_REACHABILITY_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dead_links_match_sql(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(crawl.dead_links(spark, d), duck(d), crawl_sql.DEAD_LINKS_SQL)


def _serial_bfs(rows, roots):
    latest = {}
    for fetch_id, path, status, body in rows:
        if path not in latest or fetch_id > latest[path][0]:
            latest[path] = (fetch_id, status, body)
    links = {}
    for path, (_, status, body) in latest.items():
        if status != 200 or body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        links[path] = ["/" + s for s in (doc.get("successors") or []) if s]
    depth = {r: 0 for r in roots}
    queue = deque(roots)
    while queue:
        p = queue.popleft()
        for q in links.get(p, []):
            if q not in depth:
                depth[q] = depth[p] + 1
                queue.append(q)
    return {p: (latest[p][1] if p in latest else None, d) for p, d in depth.items()}


def test_reachable_pages_equal_serial_walk(spark, sf01):
    table = spark.read.parquet(f"{sf01}/crawl_responses.parquet")
    rows = [(r.fetch_id, r.path, r.status, r.body) for r in table.collect()]
    want = _serial_bfs(rows, ["/", "/s01"])
    got = {r.path: (r.status, r.depth) for r in crawl.reachable(table, ["/", "/s01"]).collect()}
    assert got == want


def test_hand_graph(spark):
    rows = [(1, "/", 200, '{"message":"z","successors":["a","b"]}'),
            (2, "/a", 503, None), (3, "/a", 200, '{"message":"z","successors":["a", null, ""]}'),
            (4, "/b", 404, None), (5, "/c", 200, '{"message":"y","successors":[]}'),
            (6, "/d", 200, '{"message":"q","succ')]
    df = spark.createDataFrame(rows, "fetch_id long, path string, status int, body string")
    assert [r.message for r in crawl.reachable_messages(df).collect()] == ["z"]
    got = {r.path: (r.status, r.depth) for r in crawl.reachable(df).collect()}
    assert got == {"/": (200, 0), "/a": (200, 1), "/b": (404, 1)}
    assert [r.path for r in crawl.quarantined(df).collect()] == ["/d"]


def test_whole_body_decides_validity(spark):
    bodies = ['{"message":"x"} junk', "[1]", '"t"', '{"message":"a","successors":"b"}', '{"mess', "", None,
              '{"message":"x"}] junk', '{"message":"x"}} junk', '{"message":"x"},{}', '{"message":"x"},"y":1', ' {"message":"x"} ']
    rows = spark.createDataFrame([(i, f"/{i}", 200, b) for i, b in enumerate(bodies)],
                                 "fetch_id long, path string, status int, body string")
    got = {r.path: (r.parsed, r.message, r.links) for r in crawl.link_pages(rows).collect()}
    assert [got[f"/{i}"][0] for i in range(len(bodies))] == [False, True, True, True, *[False] * 7, True]
    assert got["/3"] == (True, "a", [])


def test_walk_sends_neither_links_nor_reached_pages_through_the_spark_driver(spark, monkeypatch):
    plans = []

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_counted(df)

    monkeypatch.setattr(frontier, "cut_counted", seen)
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string")
    levels = frontier.bfs_levels(links, spark.createDataFrame([("a",)], "node string"))
    assert {(r.node, r.depth) for r in levels.collect()} == {("a", 0), ("b", 1), ("c", 2)}
    assert len(plans) == 3 and not any("Broadcast" in plan for plan in plans)
