"""Graph operators against brute-force versions on small made-up graphs."""

from __future__ import annotations

import random

import numpy as np

from clickwell.operators.graph import ancestor_pairs, stationary_rank


def _brute_rank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, x in edges:
        w[idx[u], idx[v]] += x
    out = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(3000):
        flow = np.array([(x[u] * w[u] / out[u]) if out[u] > 0 else np.zeros(n) for u in range(n)]).sum(axis=0)
        nxt = (1 - d) / n + d * (flow + x[out == 0].sum() / n)
        if np.abs(nxt - x).sum() < 1e-16:
            x = nxt
            break
        x = nxt
    return dict(zip(nodes, x))


def test_stationary_rank_matches_power_iteration(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 30), rng.randint(1, 40), rng.randint(1, 5)) for _ in range(90)]
    edges += [(7, 7, 2), (41, 3, 1)]          # a self-loop; nodes 31..40 are mostly dangling
    df = spark.createDataFrame(edges, "a int, b int, w long")
    got = {r.node: r.score for r in stationary_rank(df, "a", "b", "w").collect()}
    want = _brute_rank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - want[k]) / want[k] for k in want) < 1e-6


def test_ancestor_pairs_match_breadth_first_search(spark):
    rng = random.Random(5)
    edges = sorted({(rng.randint(1, 25), rng.randint(1, 25)) for _ in range(40)})
    got = {(r.categoryid, r.ancestorid): r.distance
           for r in ancestor_pairs(spark.createDataFrame(edges, "categoryid int, parentid int")).collect()}
    parents = {}
    for c, p in edges:
        parents.setdefault(c, set()).add(p)
    want = {}
    for start in parents:
        frontier, seen, dist = set(parents[start]), set(), 1
        while frontier:
            for a in frontier - seen:
                want[(start, a)] = dist
            seen |= frontier
            frontier = {p for a in frontier for p in parents.get(a, ())} - seen
            dist += 1
    assert got == want
