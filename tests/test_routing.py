"""Cheapest paths against a serial Dijkstra with the same tie rules, and the hand network."""

from __future__ import annotations

import heapq
import random

from skyloom.plans import routing

SCHEMA = "src string, dst string, price long, tickets int"

# A made-up ferry network: one loop with a dear shortcut, and two islands apart from it.
FERRIES = [("Ash", "Birch", 7, 1), ("Birch", "Cedar", 4, 3), ("Ash", "Cedar", 15, 2), ("Cedar", "Dogwood", 9, 2),
           ("Dogwood", "Ash", 3, 4), ("Elm", "Fir", 20, 1), ("Fir", "Elm", 20, 0)]


def serial_best(edges):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    adj = {}
    for s, d, p, t in edges:
        if t > 0:
            adj.setdefault(s, {})
            adj[s][d] = min(p, adj[s].get(d, p))
    out = {}
    for a in nodes:
        best = {a: (0, 0, [a])}
        heap = [(0, 0, [a])]
        while heap:
            price, hops, path = heapq.heappop(heap)
            u = path[-1]
            if best.get(u) != (price, hops, path):
                continue
            for v, p in adj.get(u, {}).items():
                if v in path:
                    continue
                cand = (price + p, hops + 1, path + [v])
                if v not in best or cand < best[v]:
                    best[v] = cand
                    heapq.heappush(heap, cand)
        for b in nodes:
            if b == a:
                out[(a, b)] = ("ok", 0, [])
            elif b in best:
                out[(a, b)] = ("ok", best[b][0], best[b][2])
            else:
                out[(a, b)] = ("unreachable", None, None)
    return out


def _got(spark, edges):
    df = routing.all_pairs(spark.createDataFrame(edges, SCHEMA))
    return {(r.src, r.dst): (r.status, r.price, r.path) for r in df.collect()}


def test_ferry_network(spark):
    got = _got(spark, FERRIES)
    assert got[("Ash", "Dogwood")] == ("ok", 20, ["Ash", "Birch", "Cedar", "Dogwood"])
    assert got[("Fir", "Elm")][0] != "ok" and got[("Elm", "Elm")] == ("ok", 0, [])
    assert got == serial_best(FERRIES)


def test_only_requested_pairs_are_answered(spark):
    pairs = [("Ash", "Cedar"), ("Elm", "Ash"), ("Nowhere", "Nowhere")]
    df = routing.all_pairs(spark.createDataFrame(FERRIES, SCHEMA), spark.createDataFrame(pairs, "src string, dst string"))
    got = {(r.src, r.dst): (r.status, r.price, r.path) for r in df.collect()}
    lost = ("unreachable", None, None)
    assert got == {pairs[0]: ("ok", 11, ["Ash", "Birch", "Cedar"]), pairs[1]: lost, pairs[2]: lost}


def test_random_networks_with_ties(spark):
    rng = random.Random(3)
    for _ in range(3):
        nodes = [f"n{i}" for i in range(8)]
        edges = [(rng.choice(nodes), rng.choice(nodes), rng.choice([50, 100]), rng.randrange(3)) for _ in range(20)]
        edges = [e for e in edges if e[0] != e[1]]
        assert _got(spark, edges) == serial_best(edges)


def serial_serve(edges, requests):
    """Requests served one at a time: a fresh search over edges with tickets left, then tickets taken."""
    price, left = {}, {}
    for s, d, p, t in edges:
        price[(s, d)] = min(p, price.get((s, d), p))
        left[(s, d)] = left.get((s, d), 0) + t
    out = {}
    for seq, customer, s, d in sorted(requests):
        if s == d:
            out[seq] = (customer, "booked", 0, [])
            continue
        open_now = [(a, b, price[(a, b)], 1) for (a, b), t in left.items() if t > 0]
        found = serial_best(open_now + [(s, s, 1, 0), (d, d, 1, 0)]).get((s, d))
        if found[0] != "ok":
            out[seq] = (customer, "rejected", None, None)
            continue
        for a, b in zip(found[2], found[2][1:]):
            left[(a, b)] -= 1
        out[seq] = (customer, "booked", found[1], found[2])
    return out


def _served(spark, edges, requests):
    df = routing.serve_route_requests(spark.createDataFrame(edges, SCHEMA),
                                      spark.createDataFrame(requests, "seq long, customer long, src string, dst string"))
    assert df.columns == ["seq", "customer", "status", "price", "path"]
    return {r.seq: (r.customer, r.status, r.price, r.path) for r in df.collect()}


def test_path_booking_ferry_network(spark):
    requests = [(1, 1, "Ash", "Dogwood"), (2, 1, "Ash", "Dogwood"), (3, 2, "Ash", "Dogwood"), (4, 2, "Elm", "Elm"),
                (5, 3, "Fir", "Elm"), (6, 3, "Atlantis", "Ash"), (7, 4, "Elm", "Fir"), (8, 4, "Elm", "Fir")]
    got = _served(spark, FERRIES, requests)
    assert got[1][2:] == (20, ["Ash", "Birch", "Cedar", "Dogwood"]) and got[2][2:] == (24, ["Ash", "Cedar", "Dogwood"])
    assert [got[i][1] for i in range(3, 9)] == ["rejected", "booked", "rejected", "rejected", "booked", "rejected"]
    assert got == serial_serve(FERRIES, requests)


def test_path_booking_random_networks(spark):
    rng = random.Random(11)
    for _ in range(3):
        nodes = [f"n{i}" for i in range(6)]
        edges = {}
        for _ in range(16):
            a, b = rng.sample(nodes, 2)
            edges[(a, b)] = (a, b, rng.choice([50, 100, 150]), rng.randrange(4))
        requests = [(rng.randrange(10**6), rng.randrange(5), rng.choice(nodes), rng.choice(nodes)) for _ in range(120)]
        requests = list({r[0]: r for r in requests}.values())
        assert _served(spark, list(edges.values()), requests) == serial_serve(list(edges.values()), requests)


def test_booked_per_customer(spark):
    served = spark.createDataFrame([(1, 7, "booked", 100, ["a", "b"]), (2, 7, "rejected", None, None),
                                    (3, 8, "booked", 0, []), (4, 9, "rejected", None, None)],
                                   "seq long, customer long, status string, price long, path array<string>")
    got = {tuple(r) for r in routing.booked_per_customer(served).collect()}
    assert got == {(7, 1, 1, 100), (8, 1, 0, 0), (9, 0, 1, 0)}
