"""Joins on a key where one value may hold a large share of the rows.

One stock record can carry a tenth of all order lines, so a plain shuffle join
on the stock id sends that tenth to a single task. The join below finds the hot
keys first (a distributed count; at most ``1 / min_share`` keys qualify, which
bounds what is broadcast), spreads the hot keys' rows of the large side over
``fanout`` salts, and copies only the hot keys' rows of the other side once per
salt. Cold keys keep salt 0 and join as usual.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SHARE = 0.01
DEFAULT_FANOUT = 32
# Rows that one task of a large join sorts, so that its memory stays the same as tables grow.
ROWS_PER_TASK = 1_000_000


def task_count(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """Tasks for a join of ``df``, or None if it is small enough to leave that to Spark.

    Adaptive execution merges small shuffle partitions by their compressed size, and narrow
    rows take many times that in memory. It leaves a given number of partitions as it is.
    """
    rows = df.count()
    if rows <= rows_per_task:
        return None
    return max(math.ceil(rows / rows_per_task), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def hot_keys(df: DataFrame, key: str, min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Non-NULL values of ``key`` holding at least ``min_share`` of the rows of ``df``.

    The result has at most ``1 / min_share`` rows, so it is safe to broadcast.
    ``df`` should be a cheap frame (a column of a scanned table): its row count
    comes from Parquet metadata.
    """
    total = df.count()
    threshold = max(1, math.ceil(total * min_share))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") >= threshold)
        .select(key)
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: DataFrame,
    salt_columns: list[str],
    how: str = "inner",
    fanout: int = DEFAULT_FANOUT,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join ``big`` and ``small`` on the column ``key`` present in both.

    ``hot`` holds the hot values of ``key`` (see :func:`hot_keys`). The salt of a
    ``big`` row is a hash of ``salt_columns``, so it is the same on every retry.
    ``tasks`` sets the number of join tasks (see :func:`task_count`).
    """
    flag = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    salted_big = (
        big.join(flag, key, "left")
        .withColumn(
            "_salt",
            F.when(
                F.col("_hot"),
                F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.lit(fanout)).cast("int"),
            ).otherwise(F.lit(0)),
        )
        .drop("_hot")
    )
    spread_small = (
        small.join(flag, key, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(fanout - 1))).otherwise(
                    F.array(F.lit(0))
                )
            ),
        )
        .drop("_hot")
    )
    if tasks:
        spread_small = spread_small.repartition(tasks, key, "_salt")
    return salted_big.join(spread_small, [key, "_salt"], how).drop("_salt")
