"""Shared pieces: packed input rows, staged tables, and running totals without a hot task."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightledger.session import fresh_dir

# Rows that one task numbers in a running total. More rows mean more buckets, never larger ones.
ROWS_PER_BUCKET = 1_000


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: work that follows survives lost executors without
    repeating what led here.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """Put each input row into one struct column ``row``, beside ``columns``.

    The operators' own columns then never clash with the input's names.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row, however often later columns and filters use them.

    The optimizer copies a plain column's expression to each place that uses it.
    It never does so with what a generator returns.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def unpack(df: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The input's ``columns`` again, followed by ``added``, which replace input columns of their name."""
    own = {a.lower() for a in added}
    return df.select(*[F.col("row")[c].alias(c) for c in columns if c.lower() not in own], *added)


def running_total(
    df: DataFrame,
    group: str,
    value: str,
    order: str,
    per_group: Callable[[DataFrame], DataFrame] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    ``order`` names a column of well-spread hashes; its order is arbitrary but the
    same on every run, and rows equal in it follow the order of ``value``. Each
    group is cut into buckets by that hash. The buckets' sums give every bucket its
    start, so that a group with a third of all rows still spreads over many tasks.
    For an order that means something, ``bucket`` gives each row's bucket: few rows
    each, sorted like the rows themselves. ``order`` then only counts within a bucket.
    ``group`` must not be NULL. ``per_group`` gets one row per group (``group``,
    ``total``) and may return more columns for it; these are added to every row.
    """
    if bucket is None:
        bucket = F.pmod(F.col(order), F.lit(max(1, math.ceil(df.count() / rows_per_bucket))))
    bucketed = df.withColumn("bucket", bucket)
    sums = stage(bucketed.groupBy(group, "bucket").agg(F.sum(value).alias("sum")), "bucket-sums")
    totals = sums.groupBy(group).agg(F.sum("sum").alias("total"))
    earlier = F.sum("sum").over(_before(group).orderBy("bucket"))
    starts = sums.select(group, "bucket", F.coalesce(earlier, F.lit(0)).alias("start"))
    if per_group is not None:
        starts = starts.join(per_group(totals), group)
    inner = F.sum(value).over(_before(group, "bucket").orderBy(order, value))
    return (
        bucketed.join(starts, [group, "bucket"])
        .withColumn("before", F.col("start") + F.coalesce(inner, F.lit(0)))
        .drop("bucket", "start")
    )


def _before(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
