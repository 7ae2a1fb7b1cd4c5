"""Sums over the subtrees of a very large tree, by its Euler tour.

The tour walks around the tree: it enters every node from its parent and
leaves it after its last child.  That makes two arcs per node and one long
list of arcs.  With every arc's place in the list known, the sum over a
subtree is what adds up between entering and leaving its top, so running
totals along the list give all subtrees at once, however deep the tree is and
however many children a node has.

Places are found by list ranking.  In each round, every arc with a larger
random number than both neighbours leaves the list, which takes about a third
of them, and notes how far it stood behind the one before it.  Once few arcs
are left they are numbered directly, and then those that left get their
places in reverse.  All rounds together shuffle a few times the list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatlens.sources.stored import written

NONE = -1
#: A list of this many arcs is numbered in one go.
SHORT_LIST = 1 << 14


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``, a node's neighbours among its parent's children.

    ``nodes`` has longs ``node`` and ``parent``, :data:`NONE` for a root.  Children are
    linked within hash buckets, and the buckets' ends with one another, so
    a parent of very many children is worked on by many tasks.
    """
    buckets = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = nodes.withColumn("bucket", F.pmod(F.xxhash64("node"), F.lit(buckets)))
    ends = dealt.groupBy("parent", "bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    across, inside = Window.partitionBy("parent").orderBy("bucket"), Window.partitionBy("parent", "bucket").orderBy("node")
    ends = ends.select("parent", "bucket", F.lag("last").over(across).alias("bucket_before"),
                       F.lead("first").over(across).alias("bucket_after"))
    linked = dealt.withColumns({"before": F.lag("node").over(inside), "after": F.lead("node").over(inside)})
    return linked.join(ends, ["parent", "bucket"]).select(
        *nodes.columns, F.coalesce("before", "bucket_before", F.lit(NONE)).alias("before"),
        F.coalesce("after", "bucket_after", F.lit(NONE)).alias("after"))


def tour_arcs(nodes: DataFrame) -> DataFrame:
    """The tour of a tree as a list: ``arc``, ``previous``, ``next``.

    Entering node ``n`` is arc ``2 n``, leaving it is arc ``2 n + 1``.
    """
    linked = written(with_siblings(nodes), "tree-siblings")
    children = linked.where(F.col("parent") != NONE).groupBy(F.col("parent").alias("node")).agg(
        F.max(F.when(F.col("before") == NONE, F.col("node"))).alias("first"),
        F.max(F.when(F.col("after") == NONE, F.col("node"))).alias("last"))
    enter, leave = 2 * F.col("node"), 2 * F.col("node") + 1

    def either(node: str, there: Column, otherwise: Column) -> Column:
        return F.when(F.coalesce(node, F.lit(NONE)) != NONE, there).otherwise(otherwise)

    entering = F.struct(enter.alias("arc"),
                        either("before", 2 * F.col("before") + 1, either("parent", 2 * F.col("parent"), F.lit(NONE))).alias("previous"),
                        either("first", 2 * F.col("first"), leave).alias("next"))
    leaving = F.struct(leave.alias("arc"), either("last", 2 * F.col("last") + 1, enter).alias("previous"),
                       either("after", 2 * F.col("after"), either("parent", 2 * F.col("parent") + 1, F.lit(NONE))).alias("next"))
    arcs = linked.join(children, "node", "left").select(F.explode(F.array(entering, leaving)).alias("arc"))
    return arcs.select(*(F.col(f"arc.{c}").cast("long").alias(c) for c in ("arc", "previous", "next")))


def _leaves_list(round_: int) -> Column:
    """Whether an arc leaves in a round.  Neighbours never do both, and the first arc stays."""
    def number(arc: str) -> Column:
        return F.xxhash64(arc, F.lit(round_))
    last = F.col("next") == NONE
    return (F.col("previous") != NONE) & (number("arc") > number("previous")) & (last | (number("arc") > number("next")))


def _shortened(arcs: DataFrame, round_: int) -> DataFrame:
    """The list without the arcs that leave, their neighbours linked to one another."""
    gone = arcs.where(_leaves_list(round_))
    none = F.lit(None).cast("long")
    stay = arcs.where(~_leaves_list(round_)).select("arc", "previous", "next", "distance", none.alias("new_previous"), none.alias("new_next"))
    to_previous = gone.select(F.col("previous").alias("arc"), none, none, F.lit(0), none, "next")
    to_next = gone.where(F.col("next") != NONE).select(F.col("next").alias("arc"), none, none, "distance", "previous", none)
    return stay.union(to_previous).union(to_next).groupBy("arc").agg(
        F.coalesce(F.max("new_previous"), F.max("previous")).alias("previous"),
        F.coalesce(F.max("new_next"), F.max("next")).alias("next"), F.sum("distance").alias("distance"))


def _numbered(arcs: DataFrame) -> DataFrame:
    """Places in a list of at most :data:`SHORT_LIST` arcs."""
    following = {a.previous: a for a in arcs.collect()}
    places, at, place = [], following.get(NONE), 0
    while at:
        place += at.distance
        places.append((at.arc, place))
        at = following.get(at.arc)
    return arcs.sparkSession.createDataFrame(places, "arc long, place long")


def rank_list(arcs: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """Places of the arcs of one list, from 0: ``arc``, ``place``.

    ``arcs`` has longs ``arc``, ``previous`` and ``next``, :data:`NONE` at the list's ends.
    """
    left = written(arcs.withColumn("distance", (F.col("previous") != NONE).cast("long")), "tour-list")
    rounds = []
    while left.count() > short:
        rounds.append(left)
        left = written(_shortened(left, len(rounds)), "tour-list")
    places = [_numbered(left)]
    for round_ in range(len(rounds), 0, -1):
        gone = rounds[round_ - 1].where(_leaves_list(round_)).select("arc", "previous", "distance")
        known = reduce(DataFrame.union, places).withColumnRenamed("arc", "previous")
        placed = gone.join(known, "previous").select("arc", (F.col("place") + F.col("distance")).alias("place"))
        places.append(written(placed, "tour-places"))
    return reduce(DataFrame.union, places)


def subtree_sums(nodes: DataFrame, values: list[str], short: int = SHORT_LIST) -> DataFrame:
    """Sums of ``values`` over every node and all below it, with ``node``.

    ``nodes`` is one tree: longs ``node`` (distinct, not negative) and ``parent``
    (:data:`NONE` for the root), and the long columns ``values``.  An
    empty table gives an empty result.
    """
    spark = nodes.sparkSession
    places = rank_list(tour_arcs(nodes.select("node", "parent")), short)
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = max(1, -(-2 * nodes.count() // blocks))
    leaving = F.col("arc") % 2 == 1
    placed = places.withColumns({"node": F.floor(F.col("arc") / 2), "leaving": leaving, "block": F.floor(F.col("place") / size)})
    # a node counts where it is entered
    tour = written(placed.join(nodes.select("node", *values), "node").select(
        "node", "leaving", "block", "place", *(F.when(leaving, 0).otherwise(F.col(v)).alias(v) for v in values)), "tour-values")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # one row per block
    starts = tour.groupBy("block").agg(*(F.sum(v).alias(v) for v in values)).select(
        "block", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"start_{v}") for v in values))
    along = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    totals = tour.select("node", "leaving", "block", *(F.col(v).alias(f"own_{v}") for v in values),
                         *(F.sum(v).over(along).alias(v) for v in values)).join(F.broadcast(starts), "block")
    # all entered up to the end of the subtree, less all entered before its top
    return totals.groupBy("node").agg(*(
        F.sum(F.when(F.col("leaving"), 1).otherwise(-1) * (F.col(v) + F.col(f"start_{v}")) + F.col(f"own_{v}")).alias(v) for v in values))
