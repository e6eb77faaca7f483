"""Mine hard negatives: vectors of another label that score just below an anchor's own.

Scores are inner products. One more component, sqrt(M^2 - |v|^2), gives all candidates
the same length M. An anchor gets a 0 there, so that the inner product becomes a matter of
distance: |a - v|^2 = |a|^2 + M^2 - 2 a.v. Distances can be searched in a cover tree.
Each of its nodes has a centre and a covering radius. By the triangle inequality, these
bound the scores of all that lies below the node.

The candidates are dealt to blocks of one label with a tree each. Every block of anchors
meets every tree that it needs. It goes down the levels, skips nodes whose
bounds lie outside all windows, visits the leaves with the best bounds first, and verifies
their members on the exact scores. Only a tree's best few per window leave the task.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.frames import stage

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score, in hundredths of its positive's.
WINDOW = (30, 90)
# Candidates of a tree and anchors that search it at once; both bound memory.
TREE_ROWS = 1 << 14
ANCHOR_ROWS = 1 << 10
LEAF_ROWS = 512
CHILDREN = 8
# Squared length up to which scores are exact and share a 64-bit number with a place in the tree.
LARGEST = 1 << 47
NOTHING = np.iinfo(np.int64).min


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: int = SCALE,
) -> DataFrame:
    """The best-scoring ``negatives`` of each anchor and each of its ``positives``.

    ``anchors`` has a column ``key`` that names rows of ``vectors``. Components are
    floored to whole numbers after multiplying them with ``scale``, and a vector's missing
    components count as 0. A positive is one of the anchor's best-scoring other rows of its label.
    A negative has another label and a score within ``window`` percent of the positive's.
    Higher scores come first, then smaller keys. Rows with a NULL key, label, vector or
    component, or one that is not finite, take no part. Repeated keys are rows of their own.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.
    """
    values = vectors[vector].cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(values, lambda x: F.floor(x * scale))
    rows = vectors.where(vectors[key].isNotNull() & vectors[label].isNotNull() & values.isNotNull() & finite)
    rows = rows.select(vectors[key].cast("bigint").alias("id"), vectors[label].cast("bigint").alias("label"), whole.alias("vector"))
    rows = stage(rows, "vectors")
    extent = rows.agg(F.max(F.size("vector")).alias("width"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))).alias("square")).first()
    width = extent.width or 0
    if (extent.square or 0) >= LARGEST:
        raise ValueError("vectors are too long for exact scores; choose a smaller scale")

    trees = stage(_blocks(rows, TREE_ROWS, lambda block: CoverTree(block, width)), "cover-trees").withColumnRenamed("label", "other")
    asked = stage(rows.join(anchors.select(anchors[key].cast("bigint").alias("id")).distinct(), "id", "left_semi"), "anchors")

    def found(asking: DataFrame, same_label: bool, count: int) -> DataFrame:
        """The first ``count`` rows of every window, over all trees. Only whole blocks are joined, never single rows."""
        blocks = _blocks(asking, ANCHOR_ROWS, lambda block: Anchors(block, width, None if same_label else window))
        apart = F.col("label").bitwiseXOR(F.col("other"))  # an equality would send all of a label to one task
        pairs = blocks.join(trees.withColumnRenamed("block", "tree"), apart == 0 if same_label else apart != 0)
        rows = pairs.select("block", "tree").mapInArrow(lambda b: _search(b, count), FOUND)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("found_score"), "found_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = found(asked, True, positives).select(F.col("anchor_id").alias("id"), F.col("found_id").alias("positive"), F.col("found_score").alias("score"))
    windows = asked.join(near.groupBy("id").agg(F.collect_list(F.struct("positive", "score")).alias("positives")), "id")
    columns = ["anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("found_score").alias("negative_score")]
    return found(stage(windows, "anchors"), False, negatives).select(*columns)


FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, found_score bigint"


def _blocks(rows: DataFrame, size: int, make: Callable[[list[dict]], object]) -> DataFrame:
    """Rows of one ``label`` each, at most ``size`` at a time, made into an object."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in batch.to_pylist())
        for label, group in itertools.groupby(stream, lambda row: row["label"]):
            while block := list(itertools.islice(group, size)):
                data = pickle.dumps(make(block), protocol=5)
                yield pa.RecordBatch.from_arrays([pa.array([label], pa.int64()), pa.array([data], pa.binary())], ["label", "block"])

    # The key is part of the order, so that a label with very many rows spreads over many tasks.
    spread = rows.repartitionByRange("label", F.xxhash64("id")).sortWithinPartitions("label")
    return spread.mapInArrow(pack, "label bigint, block binary")


def _matrix(rows: list[dict], width: int) -> np.ndarray:
    values = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        values[i, : len(row["vector"])] = row["vector"]
    return values


class Anchors:
    """Anchors with their windows: the scores that a found row must have for one of their positives."""

    def __init__(self, rows: list[dict], width: int, window: tuple[int, int] | None):
        self.ids = np.array([r["id"] for r in rows])
        self.vectors = _matrix(rows, width)
        if window is None:  # any score will do
            self.of, self.positives = np.arange(len(rows)), [(None, None)] * len(rows)
            self.low, self.high = np.full(len(rows), -2 * LARGEST), np.full(len(rows), 2 * LARGEST)
            return
        self.of = np.array([i for i, r in enumerate(rows) for _ in r["positives"]])
        self.positives = [(p["positive"], p["score"]) for r in rows for p in r["positives"]]
        self.low = np.array([-(-window[0] * score // 100) for _, score in self.positives])
        self.high = np.array([window[1] * score // 100 for _, score in self.positives])


class CoverTree:
    """Vectors under nodes whose centres are far apart and whose radii cover all below them.

    A node's children take the farthest point as the next centre until they halve its
    radius or there are ``CHILDREN`` of them. A leaf has ``LEAF_ROWS`` members at most.
    """

    def __init__(self, rows: list[dict], width: int):
        rows = sorted(rows, key=lambda r: r["id"])
        vectors = _matrix(rows, width)
        squares = (vectors**2).sum(axis=1)
        self.square = squares.max()  # the common squared length
        points = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.levels: list[tuple[np.ndarray, np.ndarray, list]] = []  # centres, radii, and children or members
        order: list[np.ndarray] = []
        level = [np.arange(len(rows))]
        while level:
            centres, radii, below, following = [], [], [], []
            for members in level:
                centre = points[members].mean(axis=0)
                away = np.sqrt(((points[members] - centre) ** 2).sum(axis=1))
                centres.append(centre)
                radii.append(away.max())
                if len(members) <= LEAF_ROWS:
                    below.append((len(order), None))
                    order.append(members)
                else:
                    children = _divide(points, members, away)
                    below.append((len(following), len(following) + len(children)))
                    following += children
            self.levels.append((np.array(centres), np.array(radii), below))
            level = following
        self.ids = np.array([r["id"] for r in rows])
        self.leaves = [(members, vectors[members].astype(np.float32 if self.square < 1 << 48 and np.abs(vectors).max() < 1 << 24 else np.float64)) for members in order]


def _divide(points: np.ndarray, members: np.ndarray, away: np.ndarray) -> list[np.ndarray]:
    goal = away.max() / 2
    nearest, owner = np.full(len(members), np.inf), np.zeros(len(members), dtype=int)
    centre = away.argmax()
    for child in range(CHILDREN):
        distance = np.sqrt(((points[members] - points[members[centre]]) ** 2).sum(axis=1))
        owner[distance < nearest] = child
        nearest = np.minimum(nearest, distance)
        centre = nearest.argmax()
        if nearest[centre] <= goal:
            break
    parts = [members[owner == child] for child in range(owner.max() + 1)]
    if len(parts) == 1:  # all alike
        return np.array_split(members, -(-len(members) // LEAF_ROWS))
    return parts


def search(tree: CoverTree, anchors: Anchors, count: int) -> Iterator[tuple[int, int, int]]:
    """Window, place in the tree and score of the ``count`` best rows in every window."""
    if not len(anchors.of):
        return
    lengths = (anchors.vectors**2).sum(axis=1)[:, None]
    low, high = np.full(len(anchors.ids), np.inf), np.full(len(anchors.ids), -np.inf)
    np.minimum.at(low, anchors.of, anchors.low)
    np.maximum.at(high, anchors.of, anchors.high)

    # Down the levels: a node is followed for the anchors with a window that its bounds touch.
    leaves, nodes, alive = [], np.array([0]), np.ones((len(anchors.ids), 1), dtype=bool)
    for centres, radii, below in tree.levels:
        if not len(nodes):
            break
        centres, radii = centres[nodes], radii[nodes]
        squared = lengths + (centres**2).sum(axis=1) - 2 * anchors.vectors @ centres[:, :-1].T
        away = np.sqrt(np.maximum(squared, 0))
        most = (lengths + tree.square - np.maximum(away - radii, 0) ** 2) / 2 + 1  # 1 for rounding
        least = (lengths + tree.square - (away + radii) ** 2) / 2 - 1
        alive &= (most >= low[:, None]) & (least <= high[:, None])
        following, kept = [], []
        for i, node in enumerate(nodes):
            first, end = below[node]
            if not alive[:, i].any():
                continue
            if end is None:
                leaves.append((np.where(alive[:, i], most[:, i], -np.inf), first))
            else:
                following += range(first, end)
                kept += [i] * (end - first)
        nodes, alive = np.array(following, dtype=int), alive[:, kept]

    best = np.full((len(anchors.of), count), NOTHING)
    leaves.sort(key=lambda leaf: -leaf[0].max())
    for most, leaf in leaves:
        worst = best.min(axis=1)
        open_ = np.flatnonzero((most[anchors.of] >= anchors.low) & (most[anchors.of] >= worst // TREE_ROWS))
        if not len(open_):
            continue
        members, vectors = tree.leaves[leaf]
        asking, at = np.unique(anchors.of[open_], return_inverse=True)
        scores = (anchors.vectors[asking] @ vectors.T.astype(np.float64)).astype(np.int64)
        # Equal scores are told apart by the place in the tree, which follows the keys.
        places = scores * TREE_ROWS + (TREE_ROWS - 1 - members)
        places[anchors.ids[asking][:, None] == tree.ids[members]] = NOTHING
        top = (anchors.high[open_] + 1) * TREE_ROWS
        floor = np.maximum(anchors.low[open_] * TREE_ROWS, worst[open_] + 1)
        places = places[at]
        window, member = np.nonzero((places >= floor[:, None]) & (places < top[:, None]))
        _keep_best(best, open_[window], places[window, member], count)
    for window, kept in enumerate(best.tolist()):
        for place in kept:
            if place != NOTHING:
                yield window, TREE_ROWS - 1 - place % TREE_ROWS, place // TREE_ROWS


def _keep_best(best: np.ndarray, windows: np.ndarray, places: np.ndarray, count: int) -> None:
    """Put the new places into their windows' best, which stay ``count``."""
    touched = np.unique(windows)
    windows = np.concatenate([windows, np.repeat(touched, count)])
    places = np.concatenate([places, best[touched].ravel()])
    order = np.lexsort((~places, windows))  # not -places, which overflows for NOTHING
    windows, places = windows[order], places[order]
    starts = np.searchsorted(windows, touched)
    best[touched] = places[starts[:, None] + np.arange(count)]


def _search(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for asked, tree in zip(batch["block"], batch["tree"], strict=True):
            anchors, tree = pickle.loads(asked.as_buffer()), pickle.loads(tree.as_buffer())
            rows = [(int(anchors.ids[anchors.of[w]]), *anchors.positives[w], int(tree.ids[place]), score) for w, place, score in search(tree, anchors, count)]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            names = ["anchor_id", "positive_id", "positive_score", "found_id", "found_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
