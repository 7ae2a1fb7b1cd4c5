"""Keep, drop or repeat rows of a stored table without moving them.

A decision about a document is small, but joining it to the document by key
would shuffle all texts.  Rows of a file have fixed positions, so decisions
are written as bitmaps by file and position: one bit per row and copy.  The
bitmaps of a billion documents fit into the memory of every executor, and
each task looks up the rows it reads.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatlens.sources.stored import written

#: Rows of one bitmap, as many as Spark's bitmap functions put in one.
ROWS = 32_768
#: Bytes of bitmaps that every executor is sent. Beyond that, Spark joins them as it does other large tables.
MOST_BYTES = 1 << 29


def with_positions(docs: DataFrame) -> DataFrame:
    """The same rows, read from files; anything but a plain scan is written first."""
    try:
        docs.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return written(docs, "positioned-rows")
    return docs


def position() -> Column:
    """File and row of a row from :func:`with_positions`."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def repeat_rows(docs: DataFrame, marks: DataFrame, most: int = 1) -> DataFrame:
    """Every row of ``docs`` as often as ``marks`` says, up to ``most`` times.

    ``docs`` comes from :func:`with_positions`.  ``marks`` has one row per kept row,
    with its :func:`position` as ``at`` and the number ``copies``; rows without one are
    dropped.  Columns may have any names.
    """
    row = F.col("at.row")
    bitmaps = written(marks.groupBy(F.col("at.file").alias("file"), F.floor(row / ROWS).alias("part")).agg(
        *(F.bitmap_construct_agg(F.when(F.col("copies") >= c, row % ROWS)).alias(f"copy_{c}") for c in range(1, most + 1))), "row-marks")
    if bitmaps.count() * most * ROWS // 8 <= MOST_BYTES:
        bitmaps = F.broadcast(bitmaps)
    at = position()
    placed = docs.select(F.struct("*").alias("doc"), at["file"].alias("file"), F.floor(at["row"] / ROWS).alias("part"), (at["row"] % ROWS).alias("bit"))

    def is_set(bitmap: str) -> Column:
        byte = F.conv(F.hex(F.substring(bitmap, F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (F.col("bit") % 8).cast("int")).cast("int")

    times = reduce(add, (is_set(f"copy_{c}") for c in range(1, most + 1)))
    return placed.join(bitmaps, ["file", "part"]).select("doc", F.explode(F.array_repeat(F.lit(1), times))).select("doc.*")
