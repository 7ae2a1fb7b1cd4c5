"""Radius pairs, k nearest neighbours and connected components, brute force."""

from __future__ import annotations

import math
import random
from heatlens.operators.components import connected_components


def _points(n, seed, spread=100.0):
    rnd = random.Random(seed)
    return [(i, round(rnd.uniform(0, spread), 1), round(rnd.uniform(0, spread), 1)) for i in range(n)]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    n = 120
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(90)]
    edges += [(i, i + 1) for i in range(200, 230)]  # a long chain
    verts = sorted(set(range(n)) | set(range(200, 231)))
    parent = {v: v for v in verts}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in verts:
        members.setdefault(find(v), []).append(v)
    want = {v: min(ms) for ms in members.values() for v in ms}
    vdf = spark.createDataFrame([(v,) for v in verts], "id long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(vdf, edf).collect()}
    assert got == want
