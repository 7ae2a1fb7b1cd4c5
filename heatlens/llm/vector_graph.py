"""A hierarchical navigable small-world graph over one shard of vectors.

Every vector is a node of the lowest level; each level above keeps a random
sixteenth of the one below.  A node is linked to near nodes that lie in
different directions, found among its nearest on the level and among the
nearest of the sparser levels above, whose links span longer ways.  Links are
rows of a flat integer array, filled up with -1.

A search starts from all nodes of the highest level and walks down, level by
level, keeping a list of the best nodes met so far and always following the
best not yet followed.  Many queries are searched at once in numpy.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
WIDTH = 2 * LINKS
NEAREST = 40
SPARSE = 8
TOP = 64
BLOCK = 256
FOLLOWED = 4


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; safe for very large and small components."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def levels_of(count: int, seed: int = 5) -> np.ndarray:
    """Highest level of each node."""
    chance = np.random.default_rng(seed).random(count)
    highest = max(0, int(np.log(max(count, 1) / TOP) / np.log(LINKS)) + 1) if count > TOP else 0
    return np.minimum((-np.log(np.maximum(chance, 1e-12)) / np.log(LINKS)).astype(int), highest)


def _nearest(units: np.ndarray, of: np.ndarray, among: np.ndarray, most: int) -> np.ndarray:
    """For each of some nodes its nearest among others, itself left out as -1."""
    near = units[of] @ units[among].T
    near[of[:, None] == among] = -np.inf
    most = min(most, len(among))
    best = np.argpartition(-near, most - 1, axis=1)[:, :most]
    chosen = among[best]
    return np.where(chosen == of[:, None], -1, chosen)


def _diverse(units: np.ndarray, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Keep candidates that are nearer to the node than to any candidate kept before."""
    near = np.where(found >= 0, np.einsum("bd,bcd->bc", units[nodes], units[found]), -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    among = np.einsum("bcd,bed->bce", units[found], units[found])
    kept = np.zeros(found.shape, bool)
    for c in range(found.shape[1]):
        hidden = (kept[:, :c] & (among[:, c, :c] > near[:, c, None])).any(1)
        repeated = (found[:, :c] == found[:, c, None]).any(1)
        kept[:, c] = ~hidden & ~repeated & (found[:, c] >= 0) & (kept.sum(1) < LINKS)
    return np.where(kept, found, -1)


def build_links(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Levels of the nodes, and links of shape (levels, nodes, ``WIDTH``)."""
    units, level = unit(vectors), levels_of(len(vectors))
    links = np.full((level.max(initial=0) + 1, len(vectors), WIDTH), -1, np.int32)
    for at in range(len(links)):
        members = np.flatnonzero(level >= at)
        above = [m for up in range(at + 1, len(links)) if len(m := np.flatnonzero(level >= up))]
        forward = []
        for part in np.array_split(members, len(members) // BLOCK + 1):
            found = [_nearest(units, part, members, NEAREST), *(_nearest(units, part, m, SPARSE) for m in above)]
            kept = _diverse(units, part, np.hstack(found))
            row, column = np.nonzero(kept >= 0)
            forward.append(np.stack([part[row], kept[row, column]]))
        here, there = np.hstack(forward)
        # links lead both ways; a node keeps its own and the nearest that point to it
        ends = np.unique(np.stack([np.concatenate([here, there]), np.concatenate([there, here])]), axis=1)
        own = np.isin(ends[0] * len(vectors) + ends[1], here.astype(np.int64) * len(vectors) + there)
        near = np.einsum("ed,ed->e", units[ends[0]], units[ends[1]])
        ends = ends[:, np.lexsort((-near, ~own, ends[0]))]
        first = np.searchsorted(ends[0], ends[0])
        place = np.arange(ends.shape[1]) - first
        fits = place < WIDTH
        links[at, ends[0][fits], place[fits]] = ends[1][fits]
    return level, links


def search(units: np.ndarray, level: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` best nodes met for each query (unit vectors), -1 where there are fewer."""
    rows = np.arange(len(queries))[:, None]
    top = np.flatnonzero(level >= len(links) - 1)
    near = queries @ units[top].T
    order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
    best, near = top[order], np.take_along_axis(near, order, 1)
    pad = ((0, 0), (0, beam - best.shape[1]))
    best, near = np.pad(best, pad, constant_values=-1), np.pad(near, pad, constant_values=-np.inf)
    for at in range(len(links) - 1, -1, -1):
        met = np.zeros((len(queries), len(units) + 1), bool)
        met[rows, best] = met[:, -1:] = True
        open_ = best >= 0
        while open_.any():
            follow = np.argsort(np.where(open_, -near, np.inf), axis=1, kind="stable")[:, :FOLLOWED]
            source = np.where(np.take_along_axis(open_, follow, 1), np.take_along_axis(best, follow, 1), -1)
            np.put_along_axis(open_, follow, False, 1)
            found = np.where(source[..., None] >= 0, links[at][source], -1).reshape(len(queries), -1)
            found = np.where(met[rows, found], -1, found)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            met[rows, found] = True
            close = np.where(found >= 0, np.einsum("qcd,qd->qc", units[found], queries), -np.inf)
            best, near = np.hstack([best, found]), np.hstack([near, close])
            open_ = np.hstack([open_, found >= 0])
            keep = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            best, near, open_ = (np.take_along_axis(x, keep, 1) for x in (best, near, open_))
    return best
