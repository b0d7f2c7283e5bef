"""Cheapest paths over a priced route network whose edges carry a ticket count.

Only edges with tickets left are usable.  For every ordered pair of nodes the
result is the lowest total price, the path as its node list, or
'unreachable'; a node to itself costs 0 with an empty path.  Among equal
prices the path with fewest edges wins, then the smallest node list.

The search is a Bellman-Ford relaxation on DataFrames: the best (price, hops,
path) per (source, node) is kept, and each round only entries that improved
in the previous round are extended along the edges, so work follows the
frontier.  Prices must be positive, which keeps optimal paths simple; each
round is checkpointed.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from skyloom._shipping import ship_by_value
from skyloom.operators.frontier import cut, cut_counted

ship_by_value(__name__)


def open_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("tickets") > 0).select("src", "dst", F.col("price").cast(LongType()))


def best_routes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """(src, dst, price, hops, path) for every node reachable from ``sources`` over open edges, themselves included."""
    e = cut(open_edges(edges).groupBy("src", "dst").agg(F.min("price").alias("price")))
    nodes = edges.select("src").union(edges.select("dst")).distinct()
    best = cut(sources.join(nodes, "src", "left_semi").select("src", F.col("src").alias("node"),
                            F.struct(F.lit(0).cast(LongType()).alias("price"), F.lit(0).alias("hops"),
                                     F.array("src").alias("path")).alias("b")))
    frontier = best
    while True:
        cand = (frontier.join(e, frontier["node"] == e["src"])
                        .where(~F.array_contains(F.col("b.path"), F.col("dst")))
                        .select(frontier["src"], F.col("dst").alias("node"),
                                F.struct((F.col("b.price") + F.col("price")).alias("price"),
                                         (F.col("b.hops") + 1).alias("hops"),
                                         F.concat(F.col("b.path"), F.array(F.col("dst"))).alias("path")).alias("b")))
        merged = (best.unionByName(cand).groupBy("src", "node").agg(F.min("b").alias("b")))
        merged = cut(merged)
        frontier, improved = cut_counted(merged.join(best.withColumnRenamed("b", "_old"), ["src", "node"], "left")
                                               .where(F.col("_old").isNull() | (F.col("b") != F.col("_old")))
                                               .select("src", "node", "b"))
        best = merged
        if improved == 0:
            return best.select("src", F.col("node").alias("dst"), "b.price", "b.hops", "b.path")


def all_pairs(edges: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Status, price and path per (src, dst) of ``pairs``; of every ordered pair of nodes when none are given.

    Pairs without a path, and nodes that the network lacks, are 'unreachable'.
    """
    if pairs is None:
        nodes = edges.select(F.col("src").alias("n")).union(edges.select(F.col("dst").alias("n"))).distinct()
        pairs = nodes.select(F.col("n").alias("src")).crossJoin(nodes.select(F.col("n").alias("dst")))
    routes = best_routes(edges, pairs.select("src").distinct())
    empty = F.array().cast(ArrayType(StringType()))
    return (pairs.join(routes, ["src", "dst"], "left")
                 .select("src", "dst",
                         F.when(F.col("price").isNull(), F.lit("unreachable")).otherwise(F.lit("ok")).alias("status"),
                         F.col("price").cast(LongType()).alias("price"),
                         F.when((F.col("src") == F.col("dst")) & F.col("price").isNotNull(), empty)
                          .otherwise(F.col("path")).alias("path")))


# ---------------------------------------------------------------- serial path booking
#
# Requests are served one at a time in ``seq`` order: each books the cheapest
# path over edges with tickets left (ties as in ``all_pairs``) and takes one
# ticket from every edge it uses.  The network only changes when an edge runs
# out, so the service runs in epochs: during one epoch every request books the
# path of the same fixed network, and the epoch ends at the request that takes
# the last ticket of some edge.  One Spark job per epoch finds that request.
#
# Two facts keep the serial part small however many requests there are:
# a pair that becomes unreachable stays unreachable (edges only close), so the
# booked requests of a pair are its first ones in seq order; and every booking
# from a source spends a ticket of one of the source's out-edges.  A request
# that comes after ``out_tickets(src)`` earlier requests of its own pair is
# therefore rejected, and only the requests before it are served serially.

# Largest number of open edges shipped to the tasks that search paths.
MAX_NETWORK_EDGES = 200_000
# Candidate requests routed by one task in each epoch.
CANDIDATES_PER_TASK = 200_000
# Largest number of served candidates shipped to every task that labels the requests.
MAX_DECIDED_BROADCAST = 2_000_000

SERVED_SCHEMA = "seq long, customer long, status string, price long, path array<string>"
_ROUTED_SCHEMA = "seq long, epoch int, price long, path array<string>"


class NetworkTooLarge(RuntimeError):
    """Raised when the open network exceeds the size that path search ships to every task."""


def cheapest_from(source: str, adjacency: dict) -> dict:
    """Best (price, hops, path) from ``source`` to every reachable node; ``adjacency[u] = [(v, price)]``.

    Dijkstra on the composite key (price, hops, node tuple), which is the tie
    rule of ``all_pairs``; prices are positive, so keys grow along every edge
    and each node is final when first taken from the heap.
    """
    best = {source: (0, 0, (source,))}
    heap = [(0, 0, (source,))]
    done = set()
    while heap:
        price, hops, path = heapq.heappop(heap)
        u = path[-1]
        if u in done:
            continue
        done.add(u)
        for v, p in adjacency.get(u, ()):
            if v in done:
                continue
            cand = (price + p, hops + 1, path + (v,))
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(heap, cand)
    return best


def _route_rows(network: dict):
    """mapInPandas body: (seq, epoch, src, dst) rows -> (seq, epoch, price, path), nulls when unreachable.

    ``network[(a, b)] = (price, closes)``: the edge is open in epochs below
    ``closes``.  Paths are searched once per (epoch, src) in each task.
    """
    def run(batches):
        adjacency_of, best_of = {}, {}
        for pdf in batches:
            prices, paths = [], []
            for epoch, src, dst in zip(pdf["epoch"].tolist(), pdf["src"].tolist(), pdf["dst"].tolist()):
                if epoch not in adjacency_of:
                    adj = {}
                    for (a, b), (price, closes) in network.items():
                        if closes > epoch:
                            adj.setdefault(a, []).append((b, price))
                    adjacency_of[epoch] = adj
                if (epoch, src) not in best_of:
                    best_of[(epoch, src)] = cheapest_from(src, adjacency_of[epoch])
                hit = best_of[(epoch, src)].get(dst)
                prices.append(None if hit is None else hit[0])
                paths.append(None if hit is None else list(hit[2]))
            yield pd.DataFrame({"seq": pdf["seq"], "epoch": pdf["epoch"],
                                "price": pd.array(prices, dtype="Int64"), "path": paths})
    return run


def _route(rows: DataFrame, network: dict) -> DataFrame:
    """Cheapest path of every (seq, epoch, src, dst) row over the network open in its epoch."""
    shipped = rows.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        yield from _route_rows(shipped.value)(batches)
    return rows.select("seq", F.col("epoch").cast("int"), "src", "dst").mapInPandas(run, _ROUTED_SCHEMA)


def _first_uses(rows: DataFrame, network: dict, cap: int) -> list:
    """(a, b, seq) of the first ``cap`` requests, per task, that route over each edge.

    Routing and the per-edge cut happen in one pass over the task's rows, so
    an epoch is one stage without a shuffle; the driver merges at most
    ``cap`` rows per edge from each task.
    """
    shipped = rows.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        firsts = {}
        for pdf in _route_rows(shipped.value)(batches):
            for seq, path in zip(pdf["seq"].tolist(), pdf["path"].tolist()):
                if path is None:
                    continue
                for a, b in zip(path, path[1:]):
                    heap = firsts.setdefault((a, b), [])
                    if len(heap) < cap:
                        heapq.heappush(heap, -seq)
                    elif -heap[0] > seq:
                        heapq.heapreplace(heap, -seq)
        out = [(a, b, -q) for (a, b), heap in firsts.items() for q in heap]
        yield pd.DataFrame(out, columns=["a", "b", "seq"])
    found = (rows.select("seq", F.col("epoch").cast("int"), "src", "dst")
                 .mapInPandas(run, "a string, b string, seq long").collect())
    shipped.unpersist()
    return found


def _open_network(edges: DataFrame, max_edges: int) -> dict:
    """{(src, dst): [price, tickets]} of the open edges, collected only below ``max_edges``."""
    rows = (open_edges(edges.where(F.col("tickets") > 0))
            .groupBy("src", "dst").agg(F.min("price").alias("price"))
            .join(edges.groupBy("src", "dst").agg(F.sum("tickets").cast(LongType()).alias("tickets")),
                  ["src", "dst"])
            .limit(max_edges + 1).collect())
    if len(rows) > max_edges:
        raise NetworkTooLarge(f"more than {max_edges} open edges")
    return {(r.src, r.dst): [int(r.price), int(r.tickets)] for r in rows}


def serve_route_requests(edges: DataFrame, requests: DataFrame,
                         max_edges: int = MAX_NETWORK_EDGES) -> DataFrame:
    """Serve ``requests(seq, customer, src, dst)`` in seq order over ``edges(src, dst, price, tickets)``.

    Returns (seq, customer, status, price, path): 'booked' with the cheapest
    open path and its total, or 'rejected' with nulls when no path has
    tickets; src = dst books price 0 with an empty path and spends nothing.
    ``seq`` must be unique.  Edges with the same (src, dst) act as one edge
    with the lowest price and their tickets summed.  The open network (at
    most ``max_edges`` edges) is the only state held on the driver.
    """
    spark = requests.sparkSession
    network = _open_network(edges, max_edges)
    out_tickets = {}
    for (a, _), (_, t) in network.items():
        out_tickets[a] = out_tickets.get(a, 0) + t
    reqs = requests.select(F.col("seq").cast(LongType()).alias("seq"),
                           F.col("customer").cast(LongType()).alias("customer"),
                           F.col("src").cast(StringType()).alias("src"),
                           F.col("dst").cast(StringType()).alias("dst"))

    # Candidates: the first out_tickets(src) requests of each pair; only these can book a path.
    budget_rows = [(a, t) for a, t in out_tickets.items()]
    empty = F.array().cast(ArrayType(StringType()))
    if budget_rows:
        budget = F.broadcast(spark.createDataFrame(budget_rows, "src string, budget long"))
        top = max(t for _, t in budget_rows)
        rank = F.row_number().over(Window.partitionBy("src", "dst").orderBy("seq"))
        candidates, n_candidates = cut_counted(reqs.where(F.col("src") != F.col("dst"))
                                               .withColumn("_rank", rank).where(F.col("_rank") <= top)
                                               .join(budget, "src").where(F.col("_rank") <= F.col("budget"))
                                               .select("seq", "src", "dst"))
        parts = max(1, -(-n_candidates // CANDIDATES_PER_TASK))
        if parts != candidates.rdd.getNumPartitions():
            candidates = cut(candidates.repartition(parts))
    else:
        candidates, n_candidates = spark.createDataFrame([], "seq long, src string, dst string"), 0

    # Epoch loop: the driver keeps the ticket counts and the seq where each epoch ends.
    tickets = {e: t for e, (_, t) in network.items()}
    closes = {e: None for e in network}
    ends = []
    last = None
    while True:
        epoch = len(ends)
        live = {e: (network[e][0], epoch + 1) for e, t in tickets.items() if t > 0}
        cap = max(tickets.values(), default=0)
        if cap == 0:
            break
        pending = candidates if last is None else candidates.where(F.col("seq") > F.lit(last))
        by_edge = {}
        for r in _first_uses(pending.withColumn("epoch", F.lit(epoch)), live, cap):
            by_edge.setdefault((r.a, r.b), []).append(r.seq)
        by_edge = {e: sorted(s)[:cap] for e, s in by_edge.items()}
        ends_here = [s[tickets[e] - 1] for e, s in by_edge.items() if len(s) >= tickets[e]]
        if not ends_here:
            break
        end = min(ends_here)
        for e, s in by_edge.items():
            tickets[e] -= sum(1 for q in s if q <= end)
            if tickets[e] == 0 and closes[e] is None:
                closes[e] = epoch + 1
        ends.append(end)
        last = end

    # Every candidate books over the network of its epoch; routes are searched once more per (epoch, src).
    final = {e: (network[e][0], len(ends) + 1 if c is None else c) for e, c in closes.items()}
    bounds = F.array(*[F.lit(x).cast(LongType()) for x in ends]) if ends else F.array().cast(ArrayType(LongType()))
    staged = candidates.withColumn("epoch", F.size(F.filter(bounds, lambda b: b < F.col("seq"))))
    decided = (_route(staged, final)
               .select("seq", F.when(F.col("price").isNull(), "rejected").otherwise("booked").alias("status"),
                       "price", "path"))
    # decided rows number at most the candidates, which the network's tickets bound
    if n_candidates <= MAX_DECIDED_BROADCAST:
        decided = F.broadcast(decided)
    served = (reqs.join(decided, "seq", "left")
                  .select("seq", "customer",
                          F.when(F.col("src") == F.col("dst"), "booked")
                           .otherwise(F.coalesce(F.col("status"), F.lit("rejected"))).alias("status"),
                          F.when(F.col("src") == F.col("dst"), F.lit(0).cast(LongType()))
                           .otherwise(F.col("price")).alias("price"),
                          F.when(F.col("src") == F.col("dst"), empty).otherwise(F.col("path")).alias("path")))
    return served


def booked_per_customer(served: DataFrame) -> DataFrame:
    """(customer, booked, rejected, spent) from the output of ``serve_route_requests``."""
    booked = F.col("status") == "booked"
    return (served.groupBy("customer")
                  .agg(F.count(F.when(booked, 1)).alias("booked"),
                       F.count(F.when(~booked, 1)).alias("rejected"),
                       F.coalesce(F.sum(F.when(booked, F.col("price"))), F.lit(0)).cast(LongType()).alias("spent")))
