"""The difference of two tables whose rows may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bag_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that the tables hold in different numbers, with ``copies``: how many more ``after`` has.

    NULL equals NULL and -0 equals 0. One aggregation covers both directions; equal
    rows cancel out before the shuffle where they lie together.
    """
    both = before.withColumn("copies", F.lit(-1)).unionByName(after.withColumn("copies", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def changed_keys(before: DataFrame, after: DataFrame, key: Column) -> DataFrame:
    """Distinct values of ``key`` under which the tables hold different rows, or the same rows in different numbers.

    Only each key's sums of 64-bit row hashes are shuffled, never whole rows. Different
    rows with equal sums would be missed, which for a key has a chance of about 1 in 2^64.
    """
    # A hash skips NULLs, so that it needs to be told which columns are NULL.
    row = F.xxhash64(*[part for c in before.columns for part in (F.col(c), F.col(c).isNull())])
    # Summed in halves, which do not overflow.
    halves = {"high": F.shiftright(row, 32), "low": row.bitwiseAND(F.lit(0xFFFFFFFF))}

    def signed(table: DataFrame, sign: int) -> DataFrame:
        return table.select(key.alias("key"), F.lit(sign).alias("copies"), *[(half * sign).alias(name) for name, half in halves.items()])

    sums = signed(before, -1).unionByName(signed(after, 1)).groupBy("key").agg(*[F.sum(name).alias(name) for name in ("copies", *halves)])
    return sums.where("copies <> 0 OR high <> 0 OR low <> 0").select("key")
