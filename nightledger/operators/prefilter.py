"""Leaving out rows that a later join would drop, before they are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With 16 bits a key, about one row in sixteen stays although its key is not wanted.
BITS_PER_KEY = 16
# Bits in one of Spark's bitmaps.
BITS_PER_BITMAP = 1 << 15
# The bitmaps are sent to every task: 2 bytes a key, 200 MB at most.
MAX_KEYS = 100_000_000


def key_bitmaps(keys: DataFrame) -> tuple[DataFrame, int] | None:
    """Bitmaps of the hashed values of ``keys`` (one column) and their number of bits, or None for too many keys."""
    count = keys.count()
    if count > MAX_KEYS:
        return None
    bits = max(1, math.ceil(count * BITS_PER_KEY / BITS_PER_BITMAP)) * BITS_PER_BITMAP
    place = _place(F.col(keys.columns[0]), bits)
    # The keys are shuffled, not a bitmap from each task.
    dealt = keys.select(_bitmap(place).alias("_bitmap"), (place % BITS_PER_BITMAP).alias("_bit")).repartition("_bitmap")
    return dealt.groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits")), bits


def likely_matches(df: DataFrame, column: str, bitmaps: tuple[DataFrame, int] | None) -> DataFrame:
    """The rows of ``df`` whose ``column`` is one of the keys of ``bitmaps``, and few others.

    It goes before a join on ``column``, which drops the others.
    """
    if bitmaps is None:
        return df
    maps, bits = bitmaps
    place = _place(F.col(column), bits)
    byte = F.substring("_bits", F.floor(place % BITS_PER_BITMAP / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    return df.join(F.broadcast(maps), _bitmap(place) == F.col("_bitmap")).where(is_set).select(*df.columns)


def _place(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits).cast("bigint"))


def _bitmap(place: Column) -> Column:
    return F.shiftright(place, 15)
