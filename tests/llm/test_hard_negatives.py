"""Hard negatives against a search through all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest

from nightledger.llm import hard_negatives as hn

VECTORS = "vec_id long, embedding array<float>, label int, id string, block int"


def expected(rows, anchors, positives=5, negatives=10):
    rows = sorted((key, label, [int(np.floor(256 * x)) for x in vector]) for key, vector, label in rows)
    vectors, out = np.array([r[2] for r in rows]), []
    for i, (key, label, _) in enumerate(rows):
        if key not in anchors:
            continue
        scores = (vectors @ vectors[i]).tolist()
        order = sorted(range(len(rows)), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in order if rows[j][1] == label and j != i][:positives]:
            fit = [j for j in order if rows[j][1] != label and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            out += [(key, rows[p][0], n + 1, rows[j][0], scores[p], scores[j]) for n, j in enumerate(fit[:negatives])]
    return sorted(out)


def mined(spark, rows, anchors, **options):
    frame = spark.createDataFrame([(*r, "x", 7) for r in rows], VECTORS)
    asked = spark.createDataFrame([(a,) for a in anchors], "vec_id long")
    return sorted(map(tuple, hn.mine_hard_negatives(frame, asked, **options).collect()))


def made_up(count, seed, width=12):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, width))
    labels = np.where(draw.random(count) < 0.5, 0, draw.integers(0, 4, count))
    vectors = (centres[draw.integers(0, 6, count)] + draw.normal(scale=0.3, size=(count, width))).astype(np.float32)
    vectors[::5] = vectors[0]  # ties
    return [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]


def test_matches_all_pairs(spark):
    rows = made_up(3000, 4)
    anchors = list(range(0, 3000, 100))
    assert mined(spark, rows, anchors) == expected(rows, anchors)


def test_unusable_rows_take_no_part(spark):
    rows = made_up(60, 5, 3)
    bad = [(100, None, 1), (101, [1.0, None, 0.0], 1), (102, [float("nan"), 0.0, 0.0], 1), (103, [float("inf"), 0.0, 0.0], 1), (104, [1.0, 1.0, 1.0], None)]
    anchors = [0, 10, 100, 104, 999]
    assert mined(spark, rows + bad, anchors) == expected(rows, anchors)
    assert mined(spark, [], [0]) == [] and mined(spark, bad, anchors) == []
    with pytest.raises(ValueError, match="scale"):
        mined(spark, [(0, [1e9], 1)], [0])


def test_bounds_leave_out_nodes_and_lose_nothing():
    draw = np.random.default_rng(6)
    centres = 100 * draw.normal(size=(20, 8))
    points = (centres[np.arange(8000) % 20] + draw.normal(size=(8000, 8))).astype(int)
    tree = hn.CoverTree([{"id": i, "vector": p.tolist()} for i, p in enumerate(points)], 8)
    for centre, radius in zip(tree.levels[0][0], tree.levels[0][1], strict=True):
        lifted = np.column_stack([points, np.sqrt(tree.square - (points**2).sum(axis=1))])
        assert np.sqrt(((lifted - centre) ** 2).sum(axis=1)).max() <= radius + 1e-6
    anchors = hn.Anchors([{"id": -1, "vector": points[0].tolist()}], 8, None)
    read = []
    tree.leaves = _Counting(tree.leaves, read)
    got = [(int(tree.ids[place]), score) for _, place, score in hn.search(tree, anchors, 10)]
    scores = points @ points[0]
    order = np.lexsort((np.arange(8000), -scores))[:10]
    assert got == [(int(i), int(scores[i])) for i in order] and len(read) < len(tree.leaves) / 2


class _Counting(list):
    def __init__(self, items, read):
        super().__init__(items)
        self.read = read

    def __getitem__(self, i):
        self.read.append(i)
        return super().__getitem__(i)
