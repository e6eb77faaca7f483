"""The tree of shared beginnings among conversations, found by peeling turns off their ends.

Conversations that start with the same turns share a node for each of these turns.
The longest conversations come first. At each depth, those that end there join the
nodes that reach deeper; every node is then complete, loses its last turn and meets
its siblings at their parent. Counts and sums are carried along, so that one pass
both finds the nodes and fills them in.

The conversations are sorted by their turns over the cluster, and each task peels
blocks of them. Only the nodes above a block's first and last conversation can have
members in other blocks. They stay open: their path goes on to the next round with
what was counted so far. A round leaves two paths of each block, so few rounds are needed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import stage
from nightledger.operators.skew import hot_keys, salted_join

DIGEST = 16  # bytes that stand for a turn in a path
# Bytes of paths that one task peels at once.
BLOCK = 16 << 20
# Paths of a block at least, so that every round leaves far fewer.
ROWS = 100
# Conversation ids of one row while the ids of equal conversations are put in order.
IDS_PER_ROW = 1_000

PARTS = "array<struct<depth:bigint,members:bigint,least:bigint,children:bigint,leaves:bigint,saved:bigint,ends:string>>"
PATH = f"path binary, sizes array<bigint>, parts {PARTS}"
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
ROUND = f"{NODE}, node binary, parent binary, {PATH}"
NOBODY = hashlib.sha256(b"").hexdigest()


def group_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, each with ``role`` and ``text``.

    NULL turn numbers come first and equal ones follow the order of role and text.
    NULL roles and texts are empty. Rows without a conversation belong to none.
    """
    said = F.struct(turns[turn].alias("turn"), *[F.coalesce(turns[c], F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    rows = turns.where(turns[conversation].isNotNull()).groupBy(turns[conversation].alias("conv_id"))
    ordered = rows.agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def prefix_trie(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per distinct beginning of the ``conversations`` (``conv_id``, ``turns``, see :func:`group_turns`).

    ``conv_id`` is the node's smallest member, ``depth`` its number of turns and
    ``parent_conv_id`` the id of the node one turn shorter (the root has none).
    ``n_leaves`` counts the childless nodes of its subtree, itself included.
    ``saved_tokens`` sums over the subtree how many bytes of the last turn's text
    need not be processed again. ``ends_sha256`` is a digest of the members that end
    at the node, in numerical order. A conversation without turns ends at the root;
    an empty table has no nodes. A conversation's digests, 16 bytes a turn, must fit
    into one row; its texts need not. ``block`` bounds the bytes of such digests that a
    task peels at once, unless single conversations are very long.
    """
    spark = conversations.sparkSession
    key = lambda t: F.md5(F.concat(F.length(t.role).cast("string"), F.lit(" "), t.role, t.text))
    hashed = conversations.select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", key), "")).alias("path"),
        F.transform("turns", lambda t: F.octet_length(t.text).cast("bigint")).alias("sizes"),
    )
    # Equal conversations meet here. Their ids are joined some at a time, as any number may be equal.
    ids = F.sort_array(F.collect_list("conv_id"))
    some = F.floor(F.col("conv_id") / IDS_PER_ROW).alias("some")
    copies = hashed.groupBy("path", some).agg(F.first("sizes").alias("sizes"), F.count("*").alias("members"), F.min("conv_id").alias("least"), ids.alias("ids"))
    copies = stage(copies.withColumn("ids", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",")), "conversations")

    peeled = stage(copies.repartitionByRange("path").sortWithinPartitions("path", "some").mapInArrow(lambda b: _peel(_ended(b), block), ROUND), "trie-nodes")
    nodes = peeled.where("conv_id IS NOT NULL")
    while (open_ := peeled.agg(F.count("path").alias("paths"), F.sum(F.length("path")).alias("bytes")).first()).paths:
        paths = peeled.where("path IS NOT NULL").select("path", "sizes", "parts")
        tasks = min(open_.bytes // block, open_.paths // ROWS)
        last = not tasks
        ordered = paths.coalesce(1).sortWithinPartitions("path") if last else paths.repartitionByRange(tasks, "path").sortWithinPartitions("path")
        peeled = stage(ordered.mapInArrow(lambda b, last=last: _peel(_open_paths(b), block, True, last), ROUND), "trie-nodes")
        nodes = nodes.unionByName(peeled.where("conv_id IS NOT NULL"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    # Parents that were open when their children were complete. They may have very many children.
    waiting = nodes.where("parent IS NOT NULL").drop("parent_conv_id")
    parents = nodes.where("node IS NOT NULL").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = salted_join(waiting, parents, "parent", hot_keys(waiting.select("parent"), "parent"), ["conv_id", "depth"])
    return nodes.where("parent IS NULL").select(columns).unionByName(found.select(columns))


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Distinct conversations, with the digest of all ids that share each."""
    now = None
    for batch in batches:
        for path, members, least, ids, sizes in zip(*(batch[c].to_pylist() for c in ("path", "members", "least", "ids", "sizes")), strict=True):
            if now and now[0] == path:
                digest.update(b"," + ids.encode())
                part["members"] += members
                part["least"] = min(part["least"], least)
                continue
            if now:
                part["ends"] = digest.hexdigest()
                yield now
            part = {"depth": len(sizes), "members": members, "least": least, "children": 0, "leaves": 0, "saved": 0}
            now, digest = (path, sizes, [part]), hashlib.sha256(ids.encode())
    if now:
        part["ends"] = digest.hexdigest()
        yield now


def _open_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in ("path", "sizes", "parts")), strict=True)


def _peel(rows: Iterator[tuple], block_size: int, again: bool = False, last: bool = False) -> Iterator[pa.RecordBatch]:
    block, size = [], 0
    for row in rows:
        if size > block_size and len(block) >= ROWS and not last:
            yield from _batches(*peel_block(block, again, last))
            block, size = [], 0
        block.append(row)
        size += len(row[0])
    if block:
        yield from _batches(*peel_block(block, again, last))


def _batches(nodes: list[tuple], paths: list[tuple]) -> Iterator[pa.RecordBatch]:
    fields = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64())]
    fields += [("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary())]
    part = pa.struct([(n, pa.int64()) for n in ("depth", "members", "least", "children", "leaves", "saved")] + [("ends", pa.string())])
    fields += [("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("parts", pa.list_(part))]
    rows = [(*n, None, None, None) for n in nodes] + [(None,) * 10 + p for p in paths]
    for at in range(0, len(rows), 10_000):
        columns = zip(*rows[at : at + 10_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


class _Node:
    """What is known of a node so far: its own ends and its complete children."""

    __slots__ = ("members", "least", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self) -> None:
        self.members = self.children = self.leaves = self.saved = 0
        self.least = self.ends = None
        self.waiting: list[list] = []  # children that lack their parent's id

    def count(self, part: dict) -> None:
        for name in ("members", "children", "leaves", "saved"):
            setattr(self, name, getattr(self, name) + part[name])
        self.ends = part["ends"] or self.ends
        self._lower(part["least"])

    def add(self, other: _Node) -> None:
        self.members += other.members
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.waiting += other.waiting
        self._lower(other.least)

    def _lower(self, least: int | None) -> None:
        if least is not None and (self.least is None or least < self.least):
            self.least = least

    def part(self, depth: int) -> dict:
        return {"depth": depth} | {name: getattr(self, name) for name in ("members", "least", "children", "leaves", "saved", "ends")}

    def complete(self, depth: int, size: int, name: bytes | None, nodes: list[list]) -> _Node:
        """Put the node among ``nodes`` and return it as its parent's child."""
        for child in self.waiting:
            child[2] = self.least
        up = _Node()
        up.members, up.least, up.children = self.members, self.least, 1
        up.saved = self.saved + (self.members - 1) * size
        up.leaves = self.leaves if self.children else 1
        done = [self.least, depth, None, self.members, self.children, up.leaves, up.saved, self.ends or NOBODY, name, None]
        nodes.append(done)
        up.waiting.append(done)
        return up


def _shared_turns(a: bytes, b: bytes) -> int:
    at = 0
    while at < len(a) and a[at : at + DIGEST] == b[at : at + DIGEST]:
        at += DIGEST
    return at // DIGEST


def peel_block(rows: list[tuple], again: bool = False, last: bool = True) -> tuple[list[list], list[tuple]]:
    """The complete nodes of sorted, distinct paths, and the paths of the nodes still open.

    The first row that passes through a node stands for it. Row i shares ``shared[i]``
    turns with the row before. At that depth it meets the nodes of row ``leader[i]``.
    ``again`` says that nodes of earlier rounds may wait for their parent's id. With
    ``last``, no node stays open.
    """
    paths, lengths, end = [r[0] for r in rows], [len(r[0]) // DIGEST for r in rows], len(rows) - 1
    shared, leader = [-1], [-1]
    for i in range(1, len(rows)):
        shared.append(_shared_turns(paths[i - 1], paths[i]))
        before = i - 1
        while shared[before] >= shared[i]:
            before = leader[before]
        leader.append(before)

    def first_through(i: int, depth: int) -> int:
        while shared[i] >= depth:
            i = leader[i]
        return i

    names: dict[tuple[int, int], bytes] = {}  # digests of the whole path, for nodes that others may wait for
    edges = set() if last else {(first_through(i, depth), depth) for i in (0, end) for depth in range(lengths[i] + 1)}
    for i in range(len(rows)) if again else {0, end} if edges else ():
        digest = hashlib.md5()
        for depth in range(lengths[i] + 1):
            names[first_through(i, depth), depth] = digest.digest()
            digest.update(paths[i][depth * DIGEST : (depth + 1) * DIGEST])

    starts, meets, counted = defaultdict(list), defaultdict(list), defaultdict(list)
    for i, (_, _, parts) in enumerate(rows):
        starts[lengths[i]].append(i)
        meets[shared[i]].append(i)
        for part in parts:
            counted[part["depth"]].append((first_through(i, part["depth"]), part))

    nodes: list[list] = []
    left: dict[int, list[dict]] = {0: [], end: []}
    alive: dict[int, _Node] = {}
    for depth in range(max(lengths), -1, -1):
        for i in meets[depth]:
            child = alive.pop(i)
            alive.setdefault(leader[i], _Node()).add(child)
        for i in starts[depth]:
            alive.setdefault(i, _Node())
        for i, part in counted[depth]:
            alive[i].count(part)
        for i, node in alive.items():
            name = names.get((i, depth))
            if (i, depth) in edges:
                for child in node.waiting:
                    child[-1] = name
                if node.members or node.children:
                    left[0 if i == 0 else end].append(node.part(depth))
                alive[i] = _Node()
            else:
                alive[i] = node.complete(depth, rows[i][1][depth - 1] if depth else 0, name, nodes)
    return nodes, [] if last else [(paths[i], rows[i][1], parts) for i, parts in left.items()]
