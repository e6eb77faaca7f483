"""Following return-of-return links to the original sale.

The walk advances every open path one link per round with a join against the
link table, so each round is a distributed job; the open paths are
checkpointed to the shared folder every round, which keeps the lineage short
however deep the chains are. A path that meets an id it already visited is a
cycle and stops, so the walk always ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.codes import YES, code_is
from nightledger.sources.tables import Sources

SALE_ROOT = "sale"
MISSING_PARENT = "missing_parent"
NO_PARENT = "no_parent"
CYCLE = "cycle"


def return_chain_roots(src: Sources) -> DataFrame:
    """``customerOrderId, rootOrderId, depth, outcome`` for every return id.

    ``outcome`` is ``sale`` when the root has a header row, ``missing_parent``
    when it has none, and ``no_parent`` when the path ends at a NULL parent, of the
    first return or a later one (root NULL, depth the number of parents before it).
    ``cycle`` says that a path revisits an id (root and depth NULL). An id with
    several parents, NULL among them or not, gives one row per path.
    """
    co = src.customer_order
    links = (
        co.where(code_is(co.returnOrderInd, YES))
        .select(
            F.col("customerOrderId").alias("child"),
            F.col("parentCustomerOrderId").alias("parent"),
        )
        .distinct()
    )
    known = co.select(F.col("customerOrderId").alias("_known")).distinct()
    onward = links.select(
        F.col("child").alias("current"), F.col("parent").alias("next"), F.lit(True).alias("linked")
    )

    results = [
        links.where(F.col("parent").isNull()).select(
            F.col("child").alias("customerOrderId"),
            F.lit(None).cast("bigint").alias("rootOrderId"),
            F.lit(0).alias("depth"),
            F.lit(NO_PARENT).alias("outcome"),
        )
    ]
    active = links.where(F.col("parent").isNotNull()).select(
        F.col("child").alias("customerOrderId"),
        F.col("parent").alias("current"),
        F.lit(1).alias("depth"),
        F.array(F.col("child")).alias("path"),
    ).checkpoint()

    while not active.isEmpty():
        # Written once per round; what ended, looped or goes on is read from it.
        step = active.join(onward, "current", "left").checkpoint()
        ended = step.where(F.col("linked").isNull())
        results.append(
            step.where(F.col("linked") & F.col("next").isNull()).select(
                "customerOrderId",
                F.lit(None).cast("bigint").alias("rootOrderId"),
                "depth",
                F.lit(NO_PARENT).alias("outcome"),
            )
        )
        results.append(
            ended.join(known, ended.current == known._known, "left").select(
                "customerOrderId",
                F.col("current").alias("rootOrderId"),
                "depth",
                F.when(F.col("_known").isNotNull(), F.lit(SALE_ROOT))
                .otherwise(F.lit(MISSING_PARENT))
                .alias("outcome"),
            )
        )
        visited = F.concat(F.col("path"), F.array(F.col("current")))
        moving = step.where(F.col("next").isNotNull())
        loops = moving.where(F.array_contains(visited, F.col("next")))
        results.append(
            loops.select(
                "customerOrderId",
                F.lit(None).cast("bigint").alias("rootOrderId"),
                F.lit(None).cast("int").alias("depth"),
                F.lit(CYCLE).alias("outcome"),
            )
        )
        active = (
            moving.where(~F.array_contains(visited, F.col("next")))
            .select(
                "customerOrderId",
                F.col("next").alias("current"),
                (F.col("depth") + 1).alias("depth"),
                visited.alias("path"),
            )
        )
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out.distinct()
