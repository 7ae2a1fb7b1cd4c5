"""Nearest vectors by cosine, from one small-world graph per shard.

Distinct vectors are dealt by hash into shards of a fixed number of rows, so a
graph is always built and searched in the memory of one task.  The index is a
table with one row per node: the vector and its flat array of links.  Queries
are sent to every shard and stream through its graph.  Each shard returns its
best few per query, and the best of these are the answer.

Equal vectors are merged into one node.  Of their ids only the few smallest
can appear in an answer, as ties go to smaller ids, so no answer is lost and a
vector that a third of all rows share costs one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatlens.llm import vector_graph as graph
from heatlens.llm.storage import table
from heatlens.sources.stored import written

SHARD_ROWS = 8192
BEAM = 160
NODE = "shard long, size int, node int, ids array<long>, vector array<double>, links array<int>"


def usable(vector):
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _smallest_ids(rows: DataFrame, keep: int) -> DataFrame:
    """Distinct vectors with their ``keep`` smallest ids, thinned out before the shuffle."""

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(same=[np.asarray(v).tobytes() for v in batch["vector"]])
            batch = batch.drop_duplicates(["same", "id"]).sort_values("id")
            yield batch[batch.groupby("same").cumcount() < keep].drop(columns="same")

    thinned = rows.mapInPandas(thin, "id long, vector array<double>")
    return thinned.groupBy("vector").agg(F.slice(F.array_sort(F.array_distinct(F.collect_list("id"))), 1, keep).alias("ids"))


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one shard with the links of all their levels in a row."""
    shard = shard.sort_values("ids", key=lambda ids: ids.map(lambda x: x[0])).reset_index(drop=True)
    level, links = graph.build_links(np.stack(shard["vector"].to_list()))
    rows = [links[:top + 1, node].ravel() for node, top in enumerate(level)]
    return shard.assign(node=np.arange(len(shard), dtype=np.int32), links=rows)[["shard", "size", "node", "ids", "vector", "links"]]


def build_index(vectors: DataFrame, key: str, vector: str, keep: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The index table of all usable vectors; vectors of different length are kept apart."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    distinct = written(_smallest_ids(rows.where(F.col("id").isNotNull() & usable(F.col("vector"))), keep), "distinct-vectors")
    shards = -(-distinct.count() // shard_rows) or 1
    dealt = distinct.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), F.size("vector").alias("size"), "ids", "vector")
    return written(dealt.groupBy("shard", "size").applyInPandas(_build, NODE), "vector-index")


class _Shard:
    """A shard's graph, read back from its rows."""

    def __init__(self, rows: list[pd.DataFrame]) -> None:
        nodes = pd.concat(rows, ignore_index=True).sort_values("node")
        self.ids = nodes["ids"].to_list()
        self.units = graph.unit(np.stack(nodes["vector"].to_list()))
        self.level = np.array([len(x) // graph.WIDTH - 1 for x in nodes["links"]])
        self.links = np.full((self.level.max() + 1, len(nodes), graph.WIDTH), -1, np.int32)
        for node, links in enumerate(nodes["links"]):
            self.links[:self.level[node] + 1, node] = links.reshape(-1, graph.WIDTH)

    def answer(self, queries: pd.DataFrame, most: int) -> Iterator[pd.DataFrame]:
        """The best ids for each query, its own left out."""
        for at in range(0, len(queries), graph.BLOCK):
            part = queries.iloc[at:at + graph.BLOCK]
            units = graph.unit(np.stack(part["vector"].to_list()))
            best = graph.search(self.units, self.level, self.links, units, BEAM)
            score = np.einsum("qd,qbd->qb", units, self.units[best])
            rows = []
            for own, nodes, near in zip(part["node_id"], best, score, strict=True):
                found = [(-s, i) for n, s in zip(nodes, near, strict=True) if n >= 0 for i in self.ids[n] if i != own]
                rows += [(own, i, -s) for s, i in sorted(found)[:most]]
            yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest(index: DataFrame, queries: DataFrame, key: str, vector: str, most: int) -> DataFrame:
    """The ``most`` nearest rows of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``index`` must keep more than ``most`` ids per vector.  Score is the
    cosine; ties go to the smaller id.  A query never finds the row with its
    own id.  Queries without a usable vector have no answer, and one with
    fewer candidates than asked for gets them all.
    """
    asked = queries.select(F.col(key).cast("long").alias("node_id"), F.col(vector).cast("array<double>").alias("vector"))
    asked = asked.where(F.col("node_id").isNotNull() & usable(F.col("vector"))).distinct().withColumn("size", F.size("vector"))
    shards = index.select("shard", "size").distinct()
    sent = asked.join(shards, "size").select("shard", "size", F.lit(1).alias("kind"), "node_id", "vector")
    nodes = index.select("shard", "size", F.lit(0).alias("kind"), F.col("node").cast("long").alias("node_id"), "vector", "ids", "links")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, rows, at = None, [], None
        for batch in batches:
            for where, part in batch.groupby(["size", "shard", "kind"]):
                if where[2] == 0:
                    if where != at:
                        at, rows, shard = where, [], None
                    rows.append(part[["node_id", "ids", "vector", "links"]].rename(columns={"node_id": "node"}))
                else:
                    shard = shard or _Shard(rows)
                    yield from shard.answer(part, most)

    together = nodes.unionByName(sent, allowMissingColumns=True)
    met = (together.repartition("size", "shard").sortWithinPartitions("size", "shard", "kind")
           .mapInPandas(answer, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, found among all."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    index = build_index(vectors, "vec_id", "embedding", keep=6)
    return nearest(index, vectors.where("vec_id % 50 = 0"), "vec_id", "embedding", most=5)
