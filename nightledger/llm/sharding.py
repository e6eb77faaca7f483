"""Put rows into shards by jump consistent hashing of a stable key.

The shard follows from the key and the number of shards alone. With one more
shard, only the rows that move into the new shard change their place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import ROWS_PER_BUCKET, pack, running_total, unpack

SHARDS = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, after Lamping and Veach (2014)."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    ahead = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int = SHARDS) -> Column:
    """The shard of a key column of any plain type. All NULL keys share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(zero_copy_only=False), shards), pa.int32())

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text", as_written: bool = False) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` to each row.

    ``slot`` numbers a shard's rows from 0 without gaps. ``grown_shard`` is the
    shard with one more shard in use. A NULL text counts as empty; the size is its
    bytes and one for the end. Repeated rows go to the same shard, each with a slot
    of its own. Input columns named like an added one are replaced.

    Slots follow a hash of key and text. With ``as_written``, they follow the order in
    which Spark wrote the rows: ``docs`` must then be read from its Parquet files.
    """
    data = F.coalesce(docs[text], F.lit(""))
    rows = pack(
        docs,
        size=(F.octet_length(data) + 1).cast("long"),
        text_crc32=F.crc32(data.cast("binary")),
        shard=shard_of(docs[key], shards),
        grown_shard=shard_of(docs[key], shards + 1),
        one=F.lit(1).cast("long"),
        **(_written_place(docs) if as_written else {"place": F.xxhash64(docs[key], docs[text])}),
    )
    numbered = running_total(rows, "shard", "one", "place", bucket=F.col("stretch") if as_written else None).withColumnRenamed("before", "slot")
    return unpack(numbered, docs.columns, "size", "text_crc32", "shard", "slot", "grown_shard")


def _written_place(docs: DataFrame) -> dict[str, Column]:
    """Each row's place in its file, and the stretch of the file it is in. Files are in the order of their part numbers."""
    file = docs.metadataColumn("_metadata")
    name, place = file["file_name"], file["row_index"]
    part = F.coalesce(F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long"), F.lit(0))
    return {"place": place, "stretch": F.struct(part.alias("part"), name.alias("name"), F.floor(place / ROWS_PER_BUCKET).alias("number"))}
