"""The tree of shared beginnings, against one built from all prefixes. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from nightledger.llm.conversation_trie import group_turns, peel_block, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def expected(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children, leaves, saved, rows = defaultdict(int), defaultdict(int), defaultdict(int), []
    for path in sorted(members, key=len, reverse=True):
        inside = members[path]
        leaves[path] = leaves[path] or 1
        if path:
            saved[path] += (len(inside) - 1) * len(path[-1][1].encode())
            above = path[:-1]
            children[above], leaves[above], saved[above] = children[above] + 1, leaves[above] + leaves[path], saved[above] + saved[path]
        ends = ",".join(str(c) for c in sorted(inside) if conversations[c] == path)
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(inside), len(path), parent, len(inside), children[path], leaves[path], saved[path], digest))
    return sorted(rows, key=str)


def made_up(count, seed=1):
    draw = random.Random(seed)
    words = ["hi", "é", "", "how are you", "bye"]
    conversations = {c: tuple((draw.choice(["user", "bot"]), draw.choice(words)) for _ in range(draw.choice([0, 1, 2, 3, 9]))) for c in range(count)}
    common = (("user", "one very common start"),) * 2
    return conversations | {c: common + conversations[c] for c in range(0, count, 3)} | {c: common for c in range(1, count, 3)}


def rows_of(spark, conversations, block=1 << 20):
    frame = spark.createDataFrame(list(conversations.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    return sorted(map(tuple, prefix_trie(frame.repartition(3), block).collect()), key=str)


@pytest.mark.parametrize("block", [1 << 20, 200])
def test_tree_matches_all_prefixes(spark, block):
    conversations = made_up(2500)
    assert rows_of(spark, conversations, block) == expected(conversations)


def test_a_long_and_a_turnless_conversation(spark):
    long_one = tuple(("user", str(i)) for i in range(3000))
    conversations = {5: long_one, 7: long_one[:1500], 9: (), 1: long_one}
    assert rows_of(spark, conversations) == expected(conversations)
    assert rows_of(spark, {}) == []


def test_turns_are_put_in_order_and_nulls_are_empty(spark):
    turns = [(1, 2, "bot", "b", "x"), (1, None, None, "a", "x"), (1, 2, "bot", None, "x"), (None, 0, "user", "nobody's", "x")]
    (row,) = group_turns(spark.createDataFrame(turns, TURNS)).collect()
    assert (row.conv_id, [tuple(t) for t in row.turns]) == (1, [("", "a"), ("bot", ""), ("bot", "b")])


def test_nodes_at_a_blocks_edge_stay_open():
    turn = lambda i: bytes([i]) * 16
    part = {"members": 1, "children": 0, "leaves": 0, "saved": 0, "ends": "e"}
    rows = [(b"".join(map(turn, path)), [1] * len(path), [part | {"depth": len(path), "least": i}]) for i, path in enumerate([(1, 1), (1, 2), (1, 3), (2,)])]
    nodes, paths = peel_block(rows, last=False)
    assert [n[:2] for n in nodes] == [[1, 2], [2, 2]] and len({n[-1] for n in nodes}) == 1
    assert [p[0] for p in paths] == [rows[0][0], rows[3][0]]
    assert {p["depth"]: p["children"] for p in paths[0][2]} == {2: 0, 1: 2}
