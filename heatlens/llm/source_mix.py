"""Mix documents of many sources to target weights.

Each source gets a target in words.  Its documents would all be taken
``target / size`` times; whole copies are certain, and the fraction left of
each is settled by pivotal dependent rounding: two documents trade words, one
up and the other down, until one of them has a whole number of copies.  The
trade keeps the sum of words, and chance decides its direction so that every
document keeps its expected share.  The other one, still fractional, meets
the next document.

The trades run as a reduction tree.  Documents of a source are dealt by hash
into groups of a few dozen; each group settles all but one of its documents,
and the groups' leftovers are grouped again, until one is left per source.
A source with a third of all documents only has more groups.  In the end a
source misses its target by no more than one document.

Everything is built from DataFrame functions, and chance comes from hashes of
the document ids, so a rerun takes the same documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatlens.llm.storage import table, unused_name
from heatlens.sources.stored import written

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP = 48


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Targets of sources: ``source``, ``source_size``, ``documents``, ``target``.

    ``sizes`` has one row per source.  Sources ordered by code point, null
    last, take the weights in turn.  All sizes together are shared by weight,
    but no source gets more than ``most`` times its size; what is above that
    is shared again among the others.  This fills all sources to one common
    level per weight: those whose limit lies below the level stop there.  The
    windows hold one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    named = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    limit = most * F.col("source_size").cast("double")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everywhere = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = named.withColumn("level", left / open_weight)
    fits = F.col("level") <= limit / F.col("weight")
    level = F.min_by(F.when(fits, F.col("level")), F.when(fits, limit / F.col("weight"))).over(everywhere)
    return (levels.withColumn("common", level)
            .select("source", "source_size", "documents",
                    F.least(limit, F.coalesce(F.col("common") * F.col("weight"), limit)).alias("target")))


def _chance(*columns: str | Column) -> Column:
    """A number from 0 to 1 that depends only on the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _trade(state: Column, other: Column) -> Column:
    """Let the held document and the next one trade words until one is whole."""
    held = state["held"]
    ratio = other["size"] / held["size"]
    up = F.least(1 - held["share"], other["share"] * ratio)
    down = F.least(held["share"], (1 - other["share"]) * ratio)
    rises = (up + down == 0) | (other["coin"] * (up + down) < down)

    def settled(done: Column, copies: int, kept: Column, share: Column) -> Column:
        whole = F.struct(done["id"].alias("id"), F.lit(copies).alias("extra"))
        rest = F.struct(kept["id"].alias("id"), kept["coin"].alias("coin"), kept["size"].alias("size"), share.alias("share"))
        return F.struct(rest.alias("held"), F.concat(state["done"], F.array(whole)).alias("done"))

    return (F.when(held["id"].isNull(), F.struct(other.alias("held"), state["done"].alias("done")))
            .when(rises & (1 - held["share"] <= other["share"] * ratio),
                  settled(held, 1, other, other["share"] - (1 - held["share"]) / ratio))
            .when(rises, settled(other, 0, held, held["share"] + other["share"] * ratio))
            .when(held["share"] <= (1 - other["share"]) * ratio,
                  settled(held, 0, other, other["share"] + held["share"] / ratio))
            .otherwise(settled(other, 1, held, held["share"] - (1 - other["share"]) * ratio)))


def _settle(groups: DataFrame) -> DataFrame:
    """Settle all but one unit of each group: ``held`` and ``done``.

    Units meet in the order of their ids, which says nothing about their coins.
    """
    unit = "struct<id:bigint,coin:double,size:double,share:double>"
    start = F.struct(F.lit(None).cast(unit).alias("held"),
                     F.array().cast("array<struct<id:bigint,extra:int>>").alias("done"))
    return (groups.groupBy("source", "group").agg(F.sort_array(F.collect_list("unit")).alias("units"))
            .select("source", "group", F.aggregate("units", start, _trade).alias("state"))
            .select("source", "group", "state.held", "state.done"))


def round_copies(units: DataFrame, group: int = GROUP) -> DataFrame:
    """Whole extra copies for units with a fractional ``share``.

    ``units`` has ``source``, a distinct ``id`` (long), ``size`` and ``share``
    (0 to 1).  The result has ``source``, ``id`` and ``extra``, 0 or 1.
    """
    unit = F.struct("id", _chance("id", F.lit("trade")).alias("coin"), F.col("size").cast("double").alias("size"), "share")
    counts = units.groupBy("source").agg(F.ceil(F.count("*") / group).alias("groups"))
    counts = written(counts, "mix-groups")
    widest = counts.agg(F.max("groups")).first()[0] or 0
    rows = (units.join(counts, F.equal_null(units["source"], counts["source"])).drop(counts["source"])
            .select("source", F.pmod(F.xxhash64("id"), F.col("groups")).alias("group"), unit.alias("unit")))
    whole = []
    while widest:
        level = written(_settle(rows), "mix-level")
        whole.append(level.select("source", F.explode("done").alias("d")).select("source", "d.id", "d.extra"))
        last, widest = widest == 1, -(-widest // group)
        fresh = F.struct("held.id", _chance("held.id", "group", F.lit(len(whole))).alias("coin"), "held.size", "held.share")
        rows = level.select("source", F.floor(F.col("group") / group).alias("group"), fresh.alias("unit"))
        if last:
            whole.append(rows.select("source", "unit.id", (F.col("unit.coin") < F.col("unit.share")).cast("int").alias("extra")))
            break
    if not whole:
        return units.select("source", "id", F.lit(0).alias("extra"))
    return reduce(DataFrame.unionByName, whole)


def mix_sources(docs: DataFrame, size: str, source: str = "source", key: str = "doc_id",
                weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents.

    ``copies`` is how often the mix takes the document, 0 to ``most``.  A
    null source is a source of its own.  Rows that share source and key are
    taken together, null keys included.  A document without words has no
    weight in the balance; its own hash settles its fraction.  Columns of
    ``docs`` that bear one of the three names are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    mix_source, mix_id = unused_name(docs, "mix_source"), unused_name(docs, "mix_id")
    plain = docs.select(F.col(source).alias("source"), F.xxhash64(key, F.isnull(key)).alias("id"), F.col(size).alias("size"))
    units = written(plain.groupBy("source", "id").agg(F.sum("size").alias("size")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = written(source_targets(sizes, weights, most), "mix-targets")
    rate = F.least(F.lit(float(most)), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rated = (units.join(targets.withColumnRenamed("source", "s"), F.equal_null("source", "s"))
             .select("source", "id", "size", "source_size", "target", F.floor(rate).cast("int").alias("base"),
                     (rate - F.floor(rate)).alias("share")))
    extra = round_copies(rated.where("size > 0 and share > 0").select("source", "id", "size", "share"))
    extra = extra.select(F.col("source").alias("s"), F.col("id").alias("i"), "extra")
    own = F.when(F.col("size") == 0, (_chance("id", F.lit("empty")) < F.col("share")).cast("int")).otherwise(0)
    copies = (rated.join(extra, F.equal_null("source", "s") & (F.col("id") == F.col("i")), "left")
              .select(F.col("source").alias(mix_source), F.col("id").alias(mix_id), "source_size", "target",
                      (F.col("base") + F.coalesce("extra", own)).alias("copies")))
    copies = written(copies, "mix-copies")
    same = (F.xxhash64(docs[key], F.isnull(docs[key])) == F.col(mix_id)) & F.equal_null(docs[source], F.col(mix_source))
    return docs.join(copies, same).drop(mix_source, mix_id)


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(written(docs, "document-words"), "size").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
