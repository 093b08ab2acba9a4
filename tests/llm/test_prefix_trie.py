"""The prefix trie against sets of prefixes, on small made-up conversations with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cohortlake.llm import jobs, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, shared string, id string"
RANDOM = random.Random(2)
OPENINGS = ["hi there", "good morning to you", "", None, "help me"]


def made_up() -> list[tuple]:
    """Chat turns made up for the test: many copies of one conversation, shared openings, long ones and odd rows."""
    rows = [(c, t, "user", text) for c in range(100, 190) for t, text in enumerate(["hi there", "hello", "bye now then"])]
    for c in range(60):
        rows += [(c, t, RANDOM.choice(["user", None]), RANDOM.choice(OPENINGS)) for t in range(RANDOM.randint(1, 6))]
    rows += [(c, t, "user", f"turn {t % 7}") for c in (200, 201) for t in range(300 + c)]
    rows += [(300, None, "user", "first"), (300, 0, "user", "second"), (301, 5, "user", "first"), (301, 9, "user", "second")]
    rows += [(302, 0, "user", "twice"), (302, 0, "user", "twice"), (None, 0, "user", "nobody"), (303, 0, "us", "er"), (304, 0, "user", "")]
    return rows


def plain_trie(rows: list[tuple], more: list[int]) -> list[tuple]:
    turns = defaultdict(list, {c: [] for c in more})
    for c, t, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        turns[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            members[tuple(turns[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * words
    found = []
    for node, inside in members.items():
        ends = ",".join(str(c) for c in inside if len(turns[c]) == len(node))
        above = members[node[:-1]][0] if node else None
        found.append((inside[0], len(node), above, len(inside), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_trie_matches_sets_of_prefixes(spark):
    rows = made_up()
    turns = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(4)
    more = [1, 5, 400, 401]
    got = jobs.conversation_openings(turns, spark.createDataFrame([(c,) for c in more], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain_trie(rows, more), key=repr)


def test_no_conversations_give_no_nodes(spark):
    assert jobs.conversation_openings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ids_of_a_common_conversation_come_in_several_rows(monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_A_ROW", 4)
    turn = bytes(16) + (3).to_bytes(4, "big")
    skeleton = prefix_trie.Skeleton([turn])
    rows = list(prefix_trie.trie_rows(iter([(k, turn) for k in range(10)]), skeleton))
    ends = [r[8] for r in rows if r[9] == 1]
    assert ends == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


def test_digests_of_parts_follow_their_order(spark):
    parts = spark.createDataFrame([(1, 5, "5,6"), (1, 2, "2,3"), (2, 1, "1"), (1, 9, "9")], "shared int, first long, ids string")
    got = {r.shared: r.digest for r in jobs.joined_digests(parts, "shared", "first", "ids").collect()}
    assert got == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in ((1, "2,3,5,6,9"), (2, "1"))}
