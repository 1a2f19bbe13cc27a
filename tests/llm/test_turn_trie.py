"""The conversation trie against a brute-force trie of whole prefixes."""

from __future__ import annotations

import random
from collections import defaultdict

from sparkboard.llm import turn_trie

TURNS = "conv_id long, turn long, role string, text string, node string, position int"


def made_up(spark, rows):
    """Turns with two more columns named like the operator's own."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)


def expected_nodes(rows, ids=()):
    """(smallest member, depth, parent, members, children, leaves, saved bytes, ends) of every distinct prefix."""
    convs = {c: [] for c in ids}
    for c, turn, role, text in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members = defaultdict(list)
    for c, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                    sum(m[:-1] == node for m in members if m), len(leaves), saved,
                    tuple(sorted(c for c in own if len(convs[c]) == len(node)))))
    return sorted(out, key=str)


def found_nodes(trie, ends):
    ending = defaultdict(list)
    for row in ends.collect():
        ending[row.node].append(row.conv_id)
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                    tuple(sorted(ending[r.node]))) for r in trie.collect()), key=str)


def test_random_tries_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(turn_trie, "BAND", 2)
    monkeypatch.setattr(turn_trie, "PART_TURNS", 3)
    # Invented turns over three texts, so that many beginnings are shared; depth 11 needs three levels of bands.
    pick = random.Random(4)
    rows = [(c, t, pick.choice(["user", None]), pick.choice(["a", "é", "a", None]))
            for c in range(40) for t in range(pick.choice([1, 2, 5, 11]))]
    rows += [(50, t, "user", "same") for t in range(9)] + [(51, t, "user", "same") for t in range(9)]
    assert found_nodes(*turn_trie.turn_trie(made_up(spark, rows))) == expected_nodes(rows)


def test_odd_turns(spark):
    # Invented turns: ties, repeated rows, null turn numbers, roles, texts and ids, and an id without turns.
    rows = [(1, None, "user", "late"), (1, 0, None, None), (1, 0, None, None), (2, 5, "b", "x"), (2, 5, "a", "y"),
            (None, 0, "user", "nobody"), (3, 0, "user", "long " * 30_000)]
    ids = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    assert found_nodes(*turn_trie.turn_trie(made_up(spark, rows), ids)) == expected_nodes(rows, [9])
    trie, ends = turn_trie.turn_trie(made_up(spark, rows).limit(0))
    assert trie.count() == ends.count() == 0
