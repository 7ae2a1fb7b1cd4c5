"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share a path from the root, so a
trainer can process each shared turn once.  A node stands for a distinct
sequence of first turns.  Its members are the conversations that begin with
it, and its name is the smallest member's id with the number of turns.

Beginnings are told apart by 128 bits that combine the hashes of their turns,
each with its position.  Bits of a longer beginning follow from those of a
shorter one, so they are running totals: a conversation of any length is
split over many tasks, and texts are hashed where they are read and never
shuffled.  Sums over subtrees come from the tree's Euler tour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatlens.llm.tour import NONE, SHORT_LIST, subtree_sums
from heatlens.operators.ordering import renumber
from heatlens.sources.stored import written

KEY = ["key_a", "key_b"]
#: Turns of a conversation, or ids of conversations, that one task handles together.
BLOCK = 1024


def turn_order() -> list[Column]:
    """Order of the turns of a conversation: by ``turn``, null first; ties by role, then text."""
    text = F.coalesce("text", F.lit(""))
    return [F.col("turn").asc_nulls_first(), F.coalesce("role", F.lit("")).asc(), F.left(text, F.lit(32)).asc(), F.xxhash64(text).asc()]


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: the beginning's key, that of the one before it, and whether it is whole."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"), F.xxhash64(text).alias("text_hash"),
        F.xxhash64(role, text).alias("hash_a"), F.xxhash64(text, F.lit(1), role).alias("hash_b"), F.char_length(text).cast("long").alias("size"))
    numbered = renumber(written(hashed, "turn-hashes"), ["conv_id", "turn", "role", "start", "text_hash"], "number")
    extent = numbered.groupBy("conv_id").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    depth = (F.col("number") - F.col("first") + 1).alias("depth")
    placed = numbered.join(extent, "conv_id").select("conv_id", depth, "size", (F.col("number") == F.col("last")).alias("whole"), "hash_a", "hash_b")
    # the position goes into the hash, so the same turns in another order have another key
    own = {"own_a": F.xxhash64("hash_a", "hash_b", "depth"), "own_b": F.xxhash64("depth", "hash_b", "hash_a")}
    placed = written(placed.withColumns(own).withColumn("block", F.floor((F.col("depth") - 1) / BLOCK)).drop("hash_a", "hash_b"), "turns")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("conv_id", "block").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b")).select(
        "conv_id", "block", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"start_{c}") for c in "ab"))
    along = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.withColumns({f"upto_{c}": F.bit_xor(f"own_{c}").over(along) for c in "ab"}).join(starts, ["conv_id", "block"])
    for c in "ab":
        key = F.col(f"upto_{c}").bitwiseXOR(F.col(f"start_{c}"))
        keyed = keyed.withColumns({f"key_{c}": key, f"parent_{c}": key.bitwiseXOR(F.col(f"own_{c}"))})
    return keyed.select("conv_id", "depth", "size", "whole", *KEY, "parent_a", "parent_b")


def _hash_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per key: the hash of the ids in ascending order, joined by commas.

    ``ends`` has the key and a distinct ``conv_id``.  Ids are joined in
    ranges first, so the task that hashes a key reads few rows.
    """
    part = F.floor(F.col("conv_id") / BLOCK).alias("part")
    joined = F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids")
    parts = ends.groupBy(*KEY, part).agg(joined)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].tolist() for c in (*KEY, "ids")), strict=True):
                if key == current:
                    state.update(b",")
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if current:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=[*KEY, "ends_sha256"])

    ordered = parts.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids")
    return ordered.mapInPandas(digest, "key_a long, key_b long, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT_LIST) -> DataFrame:
    """All nodes of the tree of beginnings.

    ``turns`` has ``conv_id``, ``turn`` of any type that can be ordered, ``role`` and
    ``text``; null roles and texts are empty.  Repeated rows are turns of their
    own.  Rows without ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may list further ids as ``conv_id``, for conversations
    without turns; these end at the root.  Without conversations there is no
    node.  Columns of the result:

    * ``conv_id``: smallest member; with ``depth``, the number of turns, it names the node
    * ``parent_conv_id``: smallest member of the parent, null for the root
    * ``n_convs``, ``n_children``: members and children
    * ``n_leaves``: childless nodes in the subtree, the node included
    * ``saved_tokens``: characters of turns in the subtree that need not be repeated
    * ``ends_sha256``: hash of the ids of members that end here
    """
    rows = written(_beginnings(turns), "beginnings")
    whole = rows.where("whole").select("conv_id", *KEY)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    everyone = written(ids.where(F.col("conv_id").isNotNull()).distinct(), "conversations")
    turnless = everyone.join(whole, "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long").alias("key_a"), F.lit(0).cast("long").alias("key_b"))

    grouped = rows.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
                                     F.min("size").alias("size"), F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"))
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(F.lit(0).cast("long").alias(c) for c in KEY), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs",
        F.lit(0).cast("long").alias("size"), *(F.lit(None).cast("long").alias(c) for c in ("parent_a", "parent_b")))
    # ids are fixed by writing them
    nodes = written(root.unionByName(grouped).withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(parents, ["parent_a", "parent_b"], "left").drop("parent_a", "parent_b")
    tree = written(tree.withColumn("parent", F.coalesce("parent", F.lit(NONE))), "trie-links")
    children = tree.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = written(tree.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}), "trie-tree")
    sums = subtree_sums(tree.select("node", "parent", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"], short)
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (tree.drop("n_leaves", "saved_tokens").join(sums, "node").join(_hash_ends(whole.unionByName(turnless)), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
