"""The prefix trie of conversations, compared with one built in plain Python."""

import hashlib
from collections import defaultdict

from lobspark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, x1 string, block string"


def plain_trie(rows, ids):
    turns = {c: [] for c in ids}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, children = defaultdict(list), defaultdict(int)
    whole = {c: [(role, text) for _, _, role, text in sorted(own)] for c, own in turns.items()}
    for c, own in whole.items():
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    out = []
    for node, of_node in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(of_node) if len(whole[c]) == len(node))
        out.append((min(of_node), len(node), min(members[node[:-1]]) if node else None, len(of_node), children[node],
                    sum(children[n] == 0 for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, ids=()):
    turns = spark.createDataFrame(rows, SCHEMA)
    more = spark.createDataFrame([(c,) for c in ids], "conv_id bigint") if ids else None
    return sorted((tuple(r) for r in prefix_trie(turns, more).collect()), key=str)


def test_shared_openings_of_all_lengths(spark):
    # made-up chats: openings shared for 1 to 40 turns, so nodes lie in several blocks
    rows = [(c, t, "user" if t % 2 else "assistant", f"turn {t} é" if t <= shared else f"own {c} {t}", "x", "y")
            for c, shared, n in ((1, 40, 43), (2, 40, 41), (3, 20, 25), (4, 8, 8), (5, 8, 16), (6, 8, 16), (7, 0, 1),
                                 (8, 3, 3), (5000, 3, 3), (9000, 3, 3))
            for t in range(1, n + 1)]
    assert found(spark, rows) == plain_trie(rows, [])


def test_odd_turns(spark):
    # null numbers, roles and texts, repeated rows and turn numbers, an empty conversation
    rows = [(1, None, "user", "b", None, None), (1, -5, None, None, None, None), (1, -5, None, None, None, None),
            (2, None, "user", "b", None, None), (2, 7, "", "", None, None), (3, 1, "user", "long " * 200000, None, None),
            (None, 1, "user", "b", None, None), (4, 1, "user", "b", None, None), (4, 1, "user", "a", None, None)]
    assert found(spark, rows, [1, 9, 9]) == plain_trie(rows, [9])


def test_without_conversations(spark):
    assert found(spark, []) == []
