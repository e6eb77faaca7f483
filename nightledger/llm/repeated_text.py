"""Remove passages that occur elsewhere, byte for byte, in any document.

Every byte position starts a suffix. A suffix repeats an earlier text if its
longest previous factor is as long as the shortest passage that counts
(``MIN_BYTES``). In suffix order, that factor belongs to the nearest suffix with a
smaller position, before or after it. Only whether it reaches ``MIN_BYTES``
matters. Suffixes are therefore sorted by their first ``MIN_BYTES`` bytes, and those that
share them by position: the nearest smaller position is then the neighbour before.

To spread this over a cluster, a suffix is sent to the task that its *anchor*
names, the smallest hash among the short strings within those first bytes. Equal
passages have equal anchors. Neighbouring suffixes mostly share one, so they
travel together as a segment. A segment whose anchor occurs nowhere else is never
sent, and equal segments are counted instead of compared. Where one passage stands in
very many surroundings, its segments are too much for one task. Their suffixes are then
sorted over the whole cluster, by a 64-bit hash of those first bytes in place of the bytes,
so that even equal ones spread over many tasks.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.frames import stage
from nightledger.session import fresh_dir

MIN_BYTES = 400
ANCHOR_BYTES = 64
STRINGS = MIN_BYTES - ANCHOR_BYTES + 1  # among the first bytes of a suffix
# Positions worked on at once, and bytes of segments compared at once; both only bound memory.
BLOCK = 1 << 20
COMPARED_BYTES = 2 << 20
# Bytes of one anchor's segments that a single task compares. The suffixes of larger ones are sorted.
ANCHOR_LIMIT = 1 << 20
FACTOR = 0x9E3779B97F4A7C15 | 5

SEGMENTS = "row long, start long, suffixes long, anchor long, inside boolean, digest binary"
SPANS = "row long, first long, last long"
SUFFIXES = "anchor long, prefix long, row long, start long"


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", keep_first: bool = True) -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    With ``keep_first``, the first of equal passages stays; else all of them go.
    Whether a passage repeats is judged on the texts as given. NULL texts are
    empty, and texts shorter than a passage stay whole. Of repeated rows all but one
    lose what is long enough.
    """
    rows = _keyed(docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).cast("binary").alias("text")))
    segments = stage(rows.select("row", "text").mapInArrow(_cut, SEGMENTS), "segments")
    place = F.struct("row", "start", "suffixes")
    kinds = segments.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.max("inside").alias("inside"), F.min(place).alias("earliest"))
    size = F.sum(F.col("earliest.suffixes") + MIN_BYTES - 1)
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), size.alias("size")).where("kinds > 1")
    kinds = kinds.join(shared, "anchor", "left").withColumn("compared", F.col("inside") | F.col("kinds").isNotNull())
    kinds = kinds.withColumn("sorted", F.coalesce(F.col("size") > ANCHOR_LIMIT, F.lit(False)))
    notable = stage(kinds.where("copies > 1 OR compared"), "shared-segments")

    copied = segments.join(notable.where("copies > 1").select("anchor", "digest", "earliest"), ["anchor", "digest"])
    if keep_first:
        copied = copied.where(F.struct("row", "start") != F.struct("earliest.row", "earliest.start"))
    whole = copied.select("row", F.col("start").alias("first"), (F.col("start") + F.col("suffixes") - 1).alias("last"))

    sent = _with_segments(rows, notable.where("compared AND NOT sorted")).mapInArrow(_fetch, "row long, start long, suffixes long, anchor long, bytes binary")
    compared = sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda b: _compare(b, keep_first), SPANS)
    suffixes = _with_segments(rows, notable.where("sorted")).mapInArrow(lambda b: _suffixes(_fetch(b)), SUFFIXES)
    in_order = _repeats_in_order(stage(suffixes, "suffixes"), keep_first)

    spans = whole.unionByName(compared).unionByName(in_order).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    stripped = rows.join(spans.hint("shuffle_hash"), "row", "left").select("key", "text", "spans")
    done = stripped.mapInArrow(_strip, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("key", key)


def _keyed(docs: DataFrame) -> DataFrame:
    """Number the rows and write them in buckets of that number: later joins on it move no text."""
    spark = docs.sparkSession
    name, buckets = f"texts_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = docs.withColumn("row", F.monotonically_increasing_id()).repartition(buckets, "row")
    numbered.write.bucketBy(buckets, "row").option("path", fresh_dir(spark, "texts")).saveAsTable(name)
    return spark.table(name)


def _with_segments(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    """The texts that hold the earliest segment of some of the ``kinds``, with these segments."""
    wanted = kinds.select("earliest.*", "anchor").groupBy("row").agg(F.collect_list(F.struct("start", "suffixes", "anchor")).alias("segments"))
    return rows.join(wanted.hint("shuffle_hash"), "row").select("row", "text", "segments")


def _repeats_in_order(suffixes: DataFrame, keep_first: bool) -> DataFrame:
    """Spans of the suffixes that equal their neighbour, with all suffixes sorted over the cluster.

    The position is part of the order, so equal suffixes may lie in several
    partitions. The outermost suffixes of the partitions are compared afterwards.
    """
    order = ["anchor", "prefix", "row", "start"]
    ranged = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stage(ranged.mapInArrow(lambda b: _neighbours(b, keep_first), f"{SUFFIXES}, repeated boolean, outermost boolean"), "repeated-suffixes")
    equal, place = Window.partitionBy("anchor", "prefix"), F.struct("row", "start")
    across = F.min(place).over(equal) < place if keep_first else F.count("*").over(equal) > 1
    outermost = found.where("outermost").withColumn("repeated", F.col("repeated") | across)
    repeated = found.where("NOT outermost").unionByName(outermost).where("repeated")
    return repeated.select("row", F.col("start").alias("first"), F.col("start").alias("last"))


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of FACTOR and of its inverse, modulo 2**64."""
    factors = np.empty((2, BLOCK + MIN_BYTES), dtype=np.uint64)
    factors[0], factors[1], factors[:, 0] = FACTOR, pow(FACTOR, -1, 1 << 64), 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    up, down = _powers()
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    found = (sums[length:] - sums[:-length]) * down[: len(data) - length + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from minima that run forward and back within blocks."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks.ravel()[: len(values)] = values
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], forward[width - 1 : width - 1 + n])


def segments_of(text: bytes) -> Iterator[tuple[int, int, int, bool, bytes]]:
    """Runs of suffixes with one anchor: first position, number, anchor, whether it occurs twice, and a digest of all bytes."""
    for at in range(0, len(text) - MIN_BYTES + 1, BLOCK):
        part = text[at : at + BLOCK + MIN_BYTES - 1]
        hashes = _hashes(np.frombuffer(part, np.uint8), ANCHOR_BYTES)
        anchors = _least(hashes, STRINGS)
        starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
        ends = np.append(starts[1:], len(anchors))
        for start, end, anchor in zip(starts.tolist(), ends.tolist(), anchors[starts], strict=True):
            inside = np.count_nonzero(hashes[start : end + STRINGS - 1] == anchor) > 1
            yield at + start, end - start, int(anchor.view(np.int64)), inside, xxhash.xxh3_128_digest(part[start : end + MIN_BYTES - 1])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            found = [(row, *s) for row, text in zip(part["row"].to_pylist(), part["text"].to_pylist(), strict=True) for s in segments_of(text)]
            names = ["row", "start", "suffixes", "anchor", "inside", "digest"]
            types = [pa.int64()] * 4 + [pa.bool_(), pa.binary()]
            columns = zip(*found, strict=True) if found else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments that must be compared."""
    types = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("suffixes", pa.int64()), ("anchor", pa.int64()), ("bytes", pa.binary())])
    for batch in batches:
        for i in range(batch.num_rows):
            row, text, segments = (batch.column(c)[i].as_py() for c in ("row", "text", "segments"))
            yield pa.RecordBatch.from_pylist(
                [{"row": row, **s, "bytes": text[s["start"] : s["start"] + s["suffixes"] + MIN_BYTES - 1]} for s in segments], types
            )


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each suffix of the segments, with the hash of its first bytes."""
    for batch in batches:
        for segment in batch.to_pylist():
            prefixes = _prefixes(segment["bytes"]).view(np.int64)
            same = lambda value: np.full(len(prefixes), value, dtype=np.int64)
            columns = [same(segment["anchor"]), prefixes, same(segment["row"]), segment["start"] + np.arange(len(prefixes))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "prefix", "row", "start"])


def _neighbours(batches: Iterator[pa.RecordBatch], keep_first: bool) -> Iterator[pa.RecordBatch]:
    """The sorted suffixes that equal the one before (or, to remove all copies, after), and the first and last of all."""

    def chosen(suffixes: np.ndarray, repeated: np.ndarray, outermost: np.ndarray) -> pa.RecordBatch:
        at = repeated | outermost
        columns = [*suffixes[:, at], repeated[at], outermost[at]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "prefix", "row", "start", "repeated", "outermost"])

    # The last suffix waits for the one after it.
    held, held_repeats, first = np.empty((4, 0), dtype=np.int64), np.zeros(0, dtype=bool), True
    for batch in batches:
        if not batch.num_rows:
            continue
        suffixes = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        same = (suffixes[:2, 1:] == suffixes[:2, :-1]).all(axis=0)
        before = np.concatenate([held_repeats if len(held_repeats) else [False], same])
        outermost = np.zeros(len(same), dtype=bool)
        if len(same):
            outermost[0], first = first, False
            yield chosen(suffixes[:, :-1], before[:-1] if keep_first else before[:-1] | same, outermost)
        held, held_repeats = suffixes[:, -1:], before[-1:]
    if len(held_repeats):
        yield chosen(held, held_repeats, np.ones(1, dtype=bool))


def _compare(batches: Iterator[pa.RecordBatch], keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Compare segments of equal anchors, which arrive together, some megabytes at a time."""
    waiting: list[dict] = []
    size = 0
    for batch in batches:
        for segment in batch.to_pylist():
            if size > COMPARED_BYTES and segment["anchor"] != waiting[-1]["anchor"]:
                yield _repeats(waiting, keep_first)
                waiting, size = [], 0
            waiting.append(segment)
            size += len(segment["bytes"])
    if waiting:
        yield _repeats(waiting, keep_first)


def _repeats(segments: list[dict], keep_first: bool) -> pa.RecordBatch:
    """Runs of suffixes whose previous (or, to remove all copies, next) factor is long enough."""
    segments.sort(key=lambda s: (s["row"], s["start"]))
    ranks = _ranks(np.frombuffer(b"".join(s["bytes"] for s in segments), np.uint8))
    starts = np.cumsum([0, *(len(s["bytes"]) for s in segments)])
    ranks = np.concatenate([ranks[start : start + s["suffixes"]] for start, s in zip(starts[:-1], segments, strict=True)])
    order = np.argsort(ranks, kind="stable")  # equal suffixes stay in the order of their positions
    same = ranks[order[1:]] == ranks[order[:-1]]
    repeated = np.zeros(len(ranks) + 1, dtype=bool)
    repeated[order[1:][same]] = True
    if not keep_first:
        repeated[order[:-1][same]] = True
    spans, at = [], 0
    for s in segments:
        marks = np.diff(repeated[at : at + s["suffixes"]].astype(np.int8), prepend=0, append=0)
        runs = zip(np.flatnonzero(marks == 1).tolist(), np.flatnonzero(marks == -1).tolist(), strict=True)
        spans += [(s["row"], s["start"] + a, s["start"] + b - 1) for a, b in runs]
        at += s["suffixes"]
    columns = zip(*spans, strict=True) if spans else [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "first", "last"])


def _ranks(data: np.ndarray) -> np.ndarray:
    """Each suffix's place in the order of their first ``MIN_BYTES`` bytes; equal ones share it.

    Known ranks of shorter strings are paired to those of strings up to twice as long.
    """
    width = 8
    first = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, width)).view(">u8").ravel().astype(np.uint64)
    ranks = np.unique(first, return_inverse=True)[1].astype(np.uint64)
    while width < MIN_BYTES:
        step = min(width, MIN_BYTES - width)
        ranks = np.unique(ranks[:-step] << np.uint64(32) | ranks[step:], return_inverse=True)[1].astype(np.uint64)
        width += step
    return ranks


def _prefixes(data: bytes) -> np.ndarray:
    parts = [data[i : i + BLOCK + MIN_BYTES - 1] for i in range(0, len(data) - MIN_BYTES + 1, BLOCK)]
    return np.concatenate([_hashes(np.frombuffer(p, np.uint8), MIN_BYTES) for p in parts])


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = pa.schema([("key", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = []
            for row in batch.slice(at, 500).to_pylist():
                text, kept, here, spans = row["text"], [], 0, 0
                for first, last in sorted((s["first"], s["last"] + MIN_BYTES) for s in row["spans"] or ()):
                    if first > here or not spans:
                        kept.append(text[here:first])
                        spans += 1
                    here = max(here, last)
                left = b"".join(kept) + text[here:]
                rows.append({"key": row["key"], "n_bytes": len(text), "n_removed": len(text) - len(left), "n_spans": spans, "kept": left})
            yield pa.RecordBatch.from_pylist(rows, types)
