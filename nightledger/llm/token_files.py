"""Token ids of documents as Parquet list columns, in document order.

Ids are dictionary-encoded, positions delta-encoded. Row groups are small enough
to fetch a few documents, and page indexes let a reader skip to them. Metadata
can be read without touching the ids.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

COLUMNS = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "compression": "zstd",
}
# Words whose ids a process remembers. When there are more, those in use move on and as many older ones are kept.
KNOWN_WORDS = 250_000
# A mark that follows an ASCII letter or digit. "Word." then needs no ids of its own beside "Word".
CLOSING_MARK = re.compile(rb"[.,;:!?*#$%&](?<=[A-Za-z0-9].)")


# Texts that show whether a tokenizer treats words alike wherever they stand, and small letters like capitals.
SAMPLES = ("The cat's hat, it.", "a\n b\t\tc 12,3. X-y (z) é, Ñ? no!! we're...", "don't | a|b || x;y: #1 $2 50% & *")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Texts encoded at once. Words that they share are looked up once.
TEXTS_AT_ONCE = 2_000
# Stands between words that are encoded together. Words that hold it are encoded apart.
BAR = b"|"
WORDS_AT_ONCE = 100


class WordEncoder:
    """Encodes texts and remembers the ids of their words.

    Words are told apart at ASCII white space and before closing marks. Where
    a tokenizer does not (it keeps blanks, say), whole texts are encoded instead.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one process per core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        letters = self._ids([CAPITALS, *CAPITALS])
        self.ignores_case = letters == self._ids([CAPITALS.lower(), *CAPITALS.lower()])
        self.bar = self._ids([BAR.decode()])[0]
        samples = [sample.encode() for sample in SAMPLES]
        self.by_word = len(self.bar) == 4 and self._splits_alike(samples)

    def encode(self, texts: list[bytes], end: bytes) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers, followed by ``end``."""
        coded = self._by_word(texts) if self.by_word else self._ids(text.decode() for text in texts)
        return [ids + end for ids in coded]

    def _splits_alike(self, samples: list[bytes]) -> bool:
        try:
            return self._by_word(samples) == self._ids(SAMPLES)
        except ValueError:  # the bar between words was joined with something else
            return False

    def _ids(self, texts: Iterable[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        if self.ignores_case:
            texts = [text.lower() for text in texts]
        marked = [CLOSING_MARK.sub(rb" \g<0>", text).strip().decode() for text in texts]
        split = pc.ascii_split_whitespace(pa.array(marked, pa.string()))
        words = split.flatten().dictionary_encode()
        distinct = [word.encode() for word in words.dictionary.to_pylist()]
        if new := {word for word in distinct if word not in self.known}:
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known, self.older, new = {}, self.known, set(distinct)
            self._learn(new)
        # Each distinct word is looked up once; its ids are then copied to all its places.
        ids = [self.known[word] for word in distinct]
        bounds = np.cumsum([0, *map(len, ids)]) // 4
        placed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<u4"))).take(words.indices)
        ends = (placed.offsets.to_numpy()[split.offsets.to_numpy()] * 4).tolist()
        data = placed.values.to_numpy().tobytes()
        return [data[a:b] for a, b in itertools.pairwise(ends)]

    def _learn(self, words: set[bytes]) -> None:
        """Add ``words``, taking from the older ones what is there."""
        seen = words & self.older.keys()
        self.known.update((word, self.older[word]) for word in seen)
        new, apart = [], []
        for word in words - seen:
            (apart if BAR in word else new).append(word)
        self.known.update(zip(apart, self._ids(word.decode() for word in apart), strict=True))
        some = [new[at : at + WORDS_AT_ONCE] for at in range(0, len(new), WORDS_AT_ONCE)]
        for words, ids in zip(some, self._ids((b" " + BAR + b" ").join(words).decode() for words in some), strict=True):
            bars = (np.flatnonzero(np.frombuffer(ids, "<u4") == int.from_bytes(self.bar, "little")) * 4).tolist()
            starts = [0, *(at + 4 for at in bars)]
            self.known.update(zip(words, map(ids.__getitem__, map(slice, starts, [*bars, len(ids)])), strict=True))


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id") -> None:
    """Write each document's ids, closed by ``end_id``, in ascending order of ``key``.

    NULL texts are empty: they have the end id alone. NULL keys come first. Rows
    equal in key follow a hash of their text. ``tokenizer`` is a path that every
    machine can read.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    rows = docs.select(docs[key].cast("long").alias("doc_id"), F.coalesce(docs[text], F.lit("")).cast("binary").alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = batch.column("text").to_pylist()
                coded = encoder.encode(texts, end)
                sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
                columns = [batch.column("doc_id"), pa.array([part] * len(coded), pa.int32()), pa.array(start + bounds[:-1]), pa.array(sizes), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                start += int(bounds[-1])

    coded = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, COLUMNS)
    coded.write.options(**WRITE_OPTIONS).parquet(folder)


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file, so small enough to broadcast
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
