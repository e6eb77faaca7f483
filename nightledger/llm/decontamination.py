"""Find benchmark items inside documents.

An item counts as leaked when a document holds at least 80% of its five-word
shingles. A document that does holds at least one of the item's smallest hashes,
if enough of them are looked up: one more than may be missing. These MinHash
sketches are kept in partitions by item size. A partition is skipped for
documents too small to contain its items. What a sketch finds is then verified on
the shingles themselves, so nothing is missed and nothing is reported by chance.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import pack, stage, unpack

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Items searched for at once. A larger benchmark takes several passes over the documents.
ITEMS_PER_PASS = 50_000
WORD = re.compile(r"\w+")
LEAK = "array<struct<item_id:bigint,containment:double>>"
LEAK_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of five words. A shorter text is one shingle."""
    width = min(len(words), SHINGLE_WORDS)
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def _least(shingles: int) -> int:
    """How many of so many shingles a document must hold."""
    return math.ceil(round(MIN_CONTAINMENT * shingles, 6))


class ItemIndex:
    """The items' shingles and, by shingle width and size partition, their MinHash sketches."""

    def __init__(self, items: list[tuple[int, str | None]]):
        split = ((item_id, _shingles(WORD.findall((text or "").lower()))) for item_id, text in items)
        self.shingles = [(item_id, shingles) for item_id, shingles in split if shingles]
        words = sorted({w for _, shingles in self.shingles for s in shingles for w in s})
        self.numbers = {w: i for i, w in enumerate(words, 1)}
        sketches: dict[tuple[int, int], dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for at, (_, shingles) in enumerate(self.shingles):
            numbered = np.array([[self.numbers[w] for w in s] for s in shingles])
            size = len(shingles).bit_length()
            largest = (1 << size) - 1
            for h in np.unique(self._hash(numbered))[: largest - _least(largest) + 1]:
                sketches[numbered.shape[1], size][int(h)].append(at)
        #: By width: for each size the fewest shingles a document needs, the hashes in order, and each hash's items.
        self.partitions: dict[int, list] = defaultdict(list)
        for (width, size), s in sorted(sketches.items()):
            self.partitions[width].append((_least(1 << (size - 1)), np.array(sorted(s), dtype=np.uint64), s))

    @staticmethod
    def _hash(shingles: np.ndarray) -> np.ndarray:
        mixed = np.zeros(len(shingles), dtype=np.uint64)
        for word in shingles.T.astype(np.uint64):
            mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed

    def search(self, text: str | None) -> list[dict]:
        """The items that ``text`` contains, with the contained part of their shingles."""
        words = WORD.findall((text or "").lower())
        numbers = np.fromiter((self.numbers.get(w, 0) for w in words), np.int64, len(words))
        known = np.concatenate([[0], np.cumsum(numbers > 0)])
        found: set[int] = set()
        own: set[tuple[str, ...]] = set()
        for width, partitions in self.partitions.items():
            # Only where so many words in a row occur in the benchmark can one of its shingles start.
            starts = np.flatnonzero(known[width:] - known[:-width] == width)
            if not len(starts):
                continue
            hashes = np.unique(self._hash(numbers[starts[:, None] + np.arange(width)]))
            met: set[int] = set()
            for fewest, sketch, items in partitions:
                if len(hashes) >= fewest:
                    at = np.minimum(np.searchsorted(sketch, hashes), len(sketch) - 1)
                    met.update(i for h in hashes[sketch[at] == hashes] for i in items[int(h)])
            if met:
                found |= met
                own.update(tuple(words[i : i + width]) for i in starts)
        shares = ((self.shingles[i][0], len(self.shingles[i][1] & own) / len(self.shingles[i][1])) for i in sorted(found))
        return [{"item_id": item, "containment": share} for item, share in shares if share >= MIN_CONTAINMENT]


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``containment``.

    Words are runs of letters and digits, lower-cased. NULL and empty texts hold
    nothing. An item with fewer than five words is found where all its words follow
    each other. Items of a word or two also stand in ordinary text: leave them out of
    ``items`` if that should not count. Repeated documents and repeated items give repeated rows.
    """
    found = _searched(docs.select(docs[key].alias("key"), docs[text].alias("text")), items, "text")
    return found.select(F.col("row")["key"].alias(key), F.inline("leaks"))


def drop_leaking(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return unpack(_searched(docs, items, text).where(F.size("leaks") == 0), docs.columns)


def _searched(docs: DataFrame, items: DataFrame, text: str) -> DataFrame:
    """Each document as ``row``, with ``leaks``."""
    rows = pack(docs, leaks=F.array().cast(LEAK))
    passes = math.ceil(items.count() / ITEMS_PER_PASS)
    for n in range(passes):
        part = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        index = ItemIndex([(r.item_id, r.text) for r in part.collect()])
        # Written between two passes, so that the driver holds the items of one pass only.
        rows = stage(rows, "searched") if n else rows
        rows = rows.withColumn("leaks", F.concat("leaks", _search(index, F.col("row")[text])))
    return rows


def _search(index: ItemIndex, text: Column) -> Column:
    @F.arrow_udf(LEAK)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([index.search(t.as_py()) for t in texts], LEAK_TYPE)

    return search(text)
