"""Connected components of a graph given as an edge DataFrame.

Edges are rewired until every component is a star around its smallest vertex.
In each round all neighbours of a vertex are tied to the smallest of them:
first the larger neighbours, then the smaller ones.  Neither step parts or
joins components, and long chains shorten quickly, so a few rounds do.

Each round finds a minimum per vertex, which Spark combines before the
shuffle, and joins it back to the edges.  One side of that join has a single
row per vertex, so adaptive execution can split a vertex with very many
neighbours.  Each round's edges are written to shared storage: the lineage
stays short and a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.sources.stored import written


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges with ``low``, the smallest of ``src`` and its neighbours."""
    lows = edges.groupBy("src").agg(F.min("dst").alias("low"))
    return edges.join(lows, "src").withColumn("low", F.least("src", "low"))


def _rewired(edges: DataFrame) -> DataFrame:
    """One round over edges with ``src`` > ``dst``, without repeats."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    larger = _with_smallest(both).where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
    smaller = _with_smallest(larger)
    tied = smaller.select(F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
    return tied.where("src != dst").distinct()


def _signature(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes; equal for equal sets."""
    mixed = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex, component = smallest id in it.

    ``vertices`` has a ``long`` column ``id``; ``edges`` has ``src`` and
    ``dst`` (undirected; self-loops and repeats are harmless).
    """
    first = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    stars = written(first.where("src != dst").distinct(), "component-edges")
    before, now = None, _signature(stars)
    while now != before:
        stars = written(_rewired(stars), "component-edges")
        before, now = now, _signature(stars)
    labels = stars.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return vertices.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
