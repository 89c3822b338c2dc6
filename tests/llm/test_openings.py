"""The prefix tree of small made-up conversations against a plain loop."""

import random
from hashlib import sha256

from gearwatch.llm import tries

SCHEMA = "conv_id long, turn long, role string, text string, depth string, n_convs int"


def plain(rows, ids):
    chats = {i: [] for i in ids}
    for conversation, turn, role, text, *_ in rows:
        chats[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {i: tuple((role, text) for *_, role, text in sorted(turns)) for i, turns in chats.items()}
    members = {}
    for i, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(i)
    found = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = {other for other in below if len(other) == len(node) + 1}
        leaves = [other for other in below if not any(len(more) > len(other) and more[:len(other)] == other for more in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(i) for i in sorted(i for i in own if len(chats[i]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def found(spark, rows, ids, parts=4):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    conversations = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted((tuple(row) for row in tries.prefix_tree(turns, conversations).collect()), key=str)


def test_the_tree_equals_a_plain_loop(spark):
    draw = random.Random(6)
    rows = []
    for i in range(-20, 5000, 41):
        for turn in range(draw.randrange(30)):
            rows.append((i, turn, "user" if turn % 2 else "assistant", draw.choice(["é", "é", "é", "é", "more text"]), "own", 1))
    rows += [(7, None, None, None, None, None), (7, 1, None, "", None, None), (7, 1, None, "", None, None), (9000, 3, "us", "er", None, None), (9001, 3, "use", "r", None, None)]
    ids = {row[0] for row in rows} | {-100, 4097, 12000}
    assert max(row[1] for row in plain(rows, ids)) > 2 * tries.BAND
    assert found(spark, rows, ids) == plain(rows, ids)


def test_one_opening_for_most_conversations(spark):
    rows = [(i, turn, "user", f"turn {turn}", None, None) for i in range(5000) for turn in range(2)]
    tree = found(spark, rows, range(5000))
    ends = sha256(",".join(map(str, range(5000))).encode()).hexdigest()
    assert [row[:4] for row in tree] == [(0, 0, None, 5000), (0, 1, 0, 5000), (0, 2, 0, 5000)]
    assert tree[2][-2:] == (4999 * 6, ends)


def test_no_conversations(spark):
    assert found(spark, [], []) == []
    assert found(spark, [], [3]) == [(3, 0, None, 1, 0, 1, 0, sha256(b"3").hexdigest())]
