"""SimHash near-duplicates, found through vantage-point trees.

A fingerprint has 64 bits, and two texts are linked when their fingerprints
differ in few of them. The bits are dealt to several trees. Two fingerprints at
distance d differ in at most d / trees bits of some tree (``slack``), so every
link is seen by one tree at least. A tree files fingerprints by their Hamming
distance to a row of vantage points. By the triangle inequality, fingerprints
within the slack of each other have distances that differ by the slack at most,
so all other branches are pruned. With a slack of 0 this leaves a single branch,
which is why there is one tree more than bits may differ. With fewer trees, a
fingerprint close to a branch's edge is also looked up in the neighbouring shard.
"""

from __future__ import annotations

import random
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.components import connected_components
from nightledger.llm.frames import pack, stage, unpack

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Vantage points of a tree: a branch is a number to the base 65, which fits ten into 64 bits.
LEVELS = 10
WIDE_LEVELS = 3
# Fingerprints of a larger shard are compared through their one-bit neighbours instead of pair by pair.
PAIRED_SHARD = 64
# Shingles whose bits are counted at once; bounds the memory that a very long text takes.
BLOCK = 50_000


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash: bit i is set if it is set in over half the shingles' hashes.

    A-Z are lower-cased and words end at ASCII white space. Shingles count as often
    as they occur. A text with fewer words than a shingle is one shingle; a text
    without words (or NULL) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].view(np.uint8), bitorder="little").reshape(-1, BITS)
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return simhash(text)


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, trees: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly what lies within ``max_distance`` bits (2 at most).

    ``prints`` has a column ``fingerprint`` without repeats. Pairs of a small shard
    are linked if close enough. In a large shard, where pairs would grow with its
    square, each fingerprint names itself and the 64 values one bit away. Two
    fingerprints within two bits share such a value, and at most 65 share one.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("the distance must be 0, 1 or 2 bits")
    trees = trees or max_distance + 1
    shards = F.concat(*[_shards(tree, trees, max_distance // trees) for tree in range(trees)])
    filed = prints.select("fingerprint", F.inline(shards))
    sizes = filed.groupBy("tree", "branch").agg(F.count("*").alias("members")).where("members > 1")
    filed = stage(filed.join(sizes, ["tree", "branch"]), "shards")

    small = filed.where(F.col("members") <= PAIRED_SHARD).drop("members")
    a, b = small.withColumnRenamed("fingerprint", "a"), small.withColumnRenamed("fingerprint", "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = a.join(b, (a.tree == b.tree) & (a.branch == b.branch) & (F.col("a") < F.col("b")) & (apart <= max_distance))

    large = filed.where(F.col("members") > PAIRED_SHARD).select("fingerprint").distinct()
    values = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << bit)) for bit in range(BITS)])
    around = large.select("fingerprint", F.explode(F.transform(values, lambda v: v.bitwiseXOR(F.col("fingerprint")))).alias("value"))
    # Within one bit, only the value itself links to its neighbours; within two, all neighbours link to each other.
    centre = F.min("fingerprint") if max_distance == 2 else F.max(F.when(F.col("fingerprint") == F.col("value"), F.col("value")))
    met = around.groupBy("value").agg(F.collect_list("fingerprint").alias("all"), centre.alias("b"))
    stars = met.where((F.size("all") > 1) & F.lit(max_distance > 0)).select(F.explode("all").alias("a"), "b").where("a <> b")
    return pairs.select("a", "b").unionByName(stars)


def near_duplicates(docs: DataFrame, key: str, print_: str, max_distance: int = MAX_DISTANCE, trees: int | None = None) -> DataFrame:
    """From fingerprints to groups: one row per distinct ``fingerprint`` with its ``component_id``.

    That is the smallest key among all rows that links lead to. NULL keys are
    passed over; a group with no other key has component NULL.
    """
    prints = stage(docs.groupBy(F.col(print_).alias("fingerprint")).agg(F.min(key).alias("first")), "fingerprints")
    groups = connected_components(link_fingerprints(prints, max_distance, trees)).withColumnRenamed("node", "fingerprint")
    members = prints.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return members.join(ids, "root").select("fingerprint", "component_id")


def fingerprint_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``key``, its ``fingerprint`` as 16 hex digits, and ``component_id``."""
    prints = stage(docs.select(docs[key].alias("key"), fingerprint(docs[text], shingle_words).alias("fingerprint")), "documents")
    grouped = prints.join(near_duplicates(prints, "key", "fingerprint", max_distance), "fingerprint")
    return grouped.select(F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group, whole and with all its columns: the one that was read first."""
    rows = stage(pack(docs, fingerprint=fingerprint(docs[text], shingle_words), place=F.monotonically_increasing_id()), "documents")
    kept = near_duplicates(rows, "place", "fingerprint", max_distance).select(F.col("component_id").alias("place")).distinct()
    return unpack(rows.join(kept, "place", "left_semi"), docs.columns)


def _shards(tree: int, trees: int, slack: int) -> Column:
    """The shards of one tree that hold a fingerprint, as an array of ``tree``, ``branch``.

    At each vantage point a fingerprint takes the branch of its distance. With a
    slack, branches are wider and one near an edge takes both sides.
    """
    draw = random.Random(tree)
    first, last = BITS * tree // trees, BITS * (tree + 1) // trees
    mask = (1 << last) - (1 << first)
    branches = F.array(F.lit(0).cast("long"))
    for _ in range(WIDE_LEVELS if slack else LEVELS):
        point = F.lit(_signed(draw.getrandbits(BITS) & mask))
        distance = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(point))
        if slack:
            width = 4 * slack
            taken = F.sequence(F.floor(F.greatest(distance - slack, F.lit(0)) / width), F.floor((distance + slack) / width))
            branches = _each_with_each(branches, taken)
        else:
            branches = F.array(branches[0] * (BITS + 1) + distance)
    return F.transform(branches, lambda b: F.struct(F.lit(tree).alias("tree"), b.alias("branch")))


def _each_with_each(branches: Column, taken: Column) -> Column:
    return F.flatten(F.transform(branches, lambda b: F.transform(taken, lambda x: b * (BITS + 1) + x)))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value
