"""Sets of positions as bitmaps, built and looked up with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Positions in one bitmap, as many as ``bitmap_construct_agg`` takes.
POSITIONS = 32_768


def part(number: Column) -> Column:
    """Which bitmap a number belongs to."""
    return F.floor(number / POSITIONS)


def bitmap_of(number: Column) -> Column:
    """Aggregate the numbers of one part into a bitmap; nulls are left out."""
    return F.bitmap_construct_agg(F.pmod(number, F.lit(POSITIONS)))


def holds(bitmap: Column, number: Column) -> Column:
    """Whether the bitmap of its part holds a number."""
    position = F.pmod(number, F.lit(POSITIONS)).cast("int")
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, position % 8) == 1
