"""The prefix trie against a walk over every prefix, on conversations made up for the tests."""

import hashlib
import random

import pytest

from pitchline.llm import prefix_trie

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>"


def _brute(convs: dict) -> list[tuple]:
    nodes: dict = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for opening, members in nodes.items():
        below = [x for x in nodes if x[:len(opening)] == opening]
        leaves = [x for x in below if all(y[:-1] != x for y in below if y)]
        ends = ",".join(map(str, sorted(c for c in members if len(convs[c]) == len(opening))))
        out.append((min(members), len(opening), min(nodes[opening[:-1]]) if opening else None, len(members),
                    sum(len(x) == len(opening) + 1 for x in below), len(leaves),
                    sum((len(nodes[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _found(spark, convs: dict, **options) -> list[tuple]:
    rows = [(c, [{"role": r, "text": t} for r, t in turns]) for c, turns in convs.items()]
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, CONVERSATIONS), **options).collect()), key=str)


@pytest.mark.parametrize("block_turns", [60, 10**6])
def test_trie_matches_a_walk_over_all_prefixes(spark, block_turns):
    r = random.Random(block_turns)
    convs = {7 * i - 30: [(r.choice("ua"), r.choice(["x", "yy", "zzé", ""])) for _ in range(r.choice([0, 1, 2, 3, 6]))] for i in range(120)}
    convs |= {10**17 + i: convs[5] for i in range(60)}  # a group of copies that spans blocks
    assert _found(spark, convs, block_turns=block_turns) == _brute(convs)


def test_odd_conversations(spark):
    assert _found(spark, {}) == []
    assert _found(spark, {3: [], 1: []}) == _brute({3: [], 1: []})
    long = {1: [("u", "t")] * 3000, 2: [("u", "t")] * 2999 + [("u", "x" * 100_000)]}
    rows = _found(spark, long)
    assert len(rows) == 3002 and sum(r[3] == 2 for r in rows) == 3000
    assert _found(spark, {1: [("ab", "c")], 2: [("a", "bc")]}) == _brute({1: [("ab", "c")], 2: [("a", "bc")]})


def test_turns_are_gathered_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "a", "c", 0), (1, None, None, "x", 0), (1, 0, "u", None, 0), (1, 0, "u", None, 0), (2, 5, "u", "b", 0)],
                                  "conv_id long, turn long, role string, text string, turns int")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gathered(turns, "conv_id").collect()}
    assert got == {1: [("", "x"), ("u", ""), ("u", ""), ("a", "c")], 2: [("u", "b")]}
