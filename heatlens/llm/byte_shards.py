"""Cut a corpus into contiguous shards of nearly equal bytes.

Rows are put in one global order by range partitioning.  Each partition's
bytes and rows are summed, the running totals of those sums tell where each
partition starts, and a running sum inside the partition gives every row its
global byte position.  Equal cuts of the total then give contiguous shards.
No task sees more than a partition, and only one row per partition or shard
is gathered.  Equal texts are neighbours in the order, so they stay together
unless a cut falls among them.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatlens.llm.storage import table
from heatlens.sources.stored import written

SHARDS = 40
ROW_OVERHEAD = 16


def shard_by_bytes(docs: DataFrame, size: str, order: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` to rows.

    ``order`` names the columns of the global order; rows equal in all of
    them may swap places.  A row belongs to the shard in which its middle
    byte lies, so a shard differs from the equal share by less than one row
    at each end.  ``slot`` numbers the rows of a shard from 0 without gaps.
    Columns of ``docs`` that bear one of the new names are replaced.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = [f"place_{i}" for i in range(len(order))]
    # the columns of docs travel in a struct, so they may bear any names
    rows = docs.select(F.struct(*docs.drop("shard", "slot").columns).alias("doc"), F.col(size).alias("size"),
                       *(F.col(c).alias(p) for c, p in zip(order, places, strict=True)))
    dealt = rows.repartitionByRange(parts, *places).withColumn("part", F.spark_partition_id())
    dealt = written(dealt, "shard-order")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = written(totals.select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("total")), "shard-starts")
    inside = Window.partitionBy("part").orderBy(*places)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    placed = (dealt.withColumns({"row_inside": F.row_number().over(inside), "bytes_inside": F.sum("size").over(upto)})
              .join(starts, "part"))
    middle = F.col("bytes_before") + F.col("bytes_inside") - F.col("size") / 2
    shard = F.least(F.lit(shards - 1), F.floor(middle / F.col("total") * shards)).cast("int")
    placed = placed.withColumns({"shard": F.coalesce(shard, F.lit(0)), "row": F.col("rows_before") + F.col("row_inside") - 1})
    placed = placed.select("doc", "shard", "row")
    # one row per shard
    first = written(placed.groupBy("shard").agg(F.min("row").alias("first_row")), "shard-firsts")
    return placed.join(F.broadcast(first), "shard").select("doc.*", "shard", (F.col("row") - F.col("first_row")).alias("slot"))


def assign_shards(docs: DataFrame, size: str, order: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` to wide rows, without moving them.

    The shards are cut over the size and order columns alone.  Their first
    rows then tell the shard of every row, so long texts are never shuffled.
    Rows equal in all order columns stay in one shard.
    """
    placed = shard_by_bytes(docs.select(size, *order), size, order, shards)
    cuts = placed.groupBy("shard").agg(F.min(F.struct(*order)).alias("first")).orderBy("shard").collect()
    types = dict(docs.dtypes)
    own, shard = F.struct(*order), F.lit(0)
    for cut in cuts:
        first = F.struct(*(F.lit(cut["first"][c]).cast(types[c]).alias(c) for c in order))
        shard = F.when(own >= first, cut["shard"]).otherwise(shard)
    return docs.drop("shard").withColumn("shard", shard)


def sharded_documents(spark, data_dir: str) -> DataFrame:
    """The shard and slot of every document, shards being equal in bytes."""
    text = F.col("text")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    sharded = shard_by_bytes(docs, "size", ["text_hash", "text_crc32", "doc_id"])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
