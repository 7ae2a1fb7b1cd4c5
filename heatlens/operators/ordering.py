"""Consecutive row numbers in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted on the order keys; each row
gets its position inside its partition, the partition sizes (one row per
partition) give cumulative offsets, and the number is offset + position.
The numbered partitions are checkpointed first, so offsets and positions
come from the same materialised layout even if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatlens.session import checkpoint_dir
from heatlens.sources.stored import written

_POSITION_BITS = 33


def renumber(df: DataFrame, order: list[str], name: str = "row_no",
             partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0 .. n−1 following ``order`` (ties keep no fixed order).

    ``order`` should be a total order (end it with a unique key) so the
    numbering is repeatable.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    placed = ranged.withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": mid,
    }).withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS))
    placed = placed.checkpoint(eager=True)
    sizes = placed.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    # One row per partition: a proven small side.
    out = placed.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint")).drop(
        "_pid", "_mid", "_pos", "_off")


def running_totals(df: DataFrame, group: str, order: str, columns: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Replace ``columns`` by their running totals along ``order`` within each ``group``.

    ``group`` and ``order`` together must be unique.  A group may span many
    partitions: each adds up its own range of ``order``, on top of the totals
    of the ranges before it.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and group it holds.
    starts = ranged.groupBy(group, "_pid").agg(*[F.sum(c).alias(c) for c in columns]).select(
        group, "_pid", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_start_{c}") for c in columns])
    along = Window.partitionBy(group, "_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.sum(c).over(along) + F.col(f"_start_{c}") for c in columns}
    return ranged.join(starts, [group, "_pid"]).withColumns(totals).select(df.columns)


def number_in_file_order(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Add ``name`` = 0 .. n−1 in the order in which the rows are stored.

    ``df`` is a plain scan of Parquet files.  Files count by path, rows by
    their place in the file, so the numbers do not depend on how Spark splits
    the files into partitions, and no row is moved.
    """
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    lengths = df.groupBy(file.alias("file")).agg((F.max(row) + 1).alias("rows"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # one row per file
    starts = written(lengths.select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")), "file-starts")
    placed = df.select(F.struct("*").alias("own"), file.alias("file"), row.alias("row"))
    return placed.join(starts, "file").select("own.*", (F.col("start") + F.col("row")).alias(name))


def zip_by_position(left: DataFrame, right: DataFrame, name: str = "row_no") -> DataFrame:
    """Put two stored tables side by side, first row beside first row, without any common key.

    Both are plain scans of Parquet files, see :func:`number_in_file_order`.
    The result has ``name`` and the columns of both.  Where one table is
    shorter, its columns are null.  Column names that are not distinct raise
    a ``ValueError``.
    """
    names = [c.lower() for c in (name, *left.columns, *right.columns)]
    if repeated := sorted({c for c in names if names.count(c) > 1}):
        raise ValueError(f"columns on both sides: {', '.join(repeated)}")
    both = number_in_file_order(left, name).join(number_in_file_order(right, name), name, "full")
    return both.select(name, *left.columns, *right.columns)
