"""Prefix trees of made-up conversations against one built turn by turn, over one and many ranges."""

import random
from collections import defaultdict

import pytest

from rillet.llm import conversation_trie
from rillet.llm.conversation_trie import endings, prefix_trie, turn_sequences

SCHEMA = "conv_id bigint, turns array<struct<role string, text string>>, depth string"


def made_up(n: int) -> list[tuple]:
    """Short conversations over few turns, so that many begin alike and some are equal."""
    rng = random.Random(4)
    turns = [("user", "a b"), ("user", "a"), ("assistant", "b c d"), ("user", None), (None, "a"), ("", "é  x\n\ty")]
    rows = [(i, rng.choices(turns, k=rng.choice([0, 1, 2, 3, 5, 8])), "x") for i in rng.sample(range(10 * n), n)]
    return [*rows, (-5, [turns[0]] * 300, "x"), (-4, None, "x"), (None, [turns[0]], "x"), *rows[:3]]


def plain_tree(rows: list[tuple]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns, _ in rows:
        if conv_id is not None:
            turns = tuple((role or "", text or "") for role, text in turns or [])
            ends[turns].append(conv_id)
            for d in range(len(turns) + 1):
                members[turns[:d]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            n_words = len([w for w in node[-1][1].replace("\n", " ").replace("\t", " ").split(" ") if w])
            saved[node] += (len(members[node]) - 1) * n_words
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return [
        (min(own), len(n), min(members[n[:-1]]) if n else None, min(ends[n]) if ends[n] else None,
         len(own), children[n], leaves[n], saved[n])
        for n, own in members.items()
    ]


def order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, v) for v in r))


@pytest.mark.parametrize(("turns_per_range", "merged"), [(500_000, 500), (150, 500), (150, 3)])
def test_trie_equals_a_plain_tree(spark, monkeypatch, turns_per_range, merged):
    monkeypatch.setattr(conversation_trie, "RANGE_TURNS", turns_per_range)
    monkeypatch.setattr(conversation_trie, "MERGED_RANGES", merged)
    rows = made_up(500)
    nodes = prefix_trie(turn_sequences(spark.createDataFrame(rows, SCHEMA)))
    assert order(nodes.collect()) == order(plain_tree(rows))


def test_endings_list_equal_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK_IDS", 100)
    rows = made_up(300)
    listed = defaultdict(list)
    for r in endings(turn_sequences(spark.createDataFrame(rows, SCHEMA))).orderBy("sequence", "block").collect():
        listed[r.sequence] += r.conv_ids
    ends = defaultdict(list)
    for conv_id, turns, _ in rows:
        if conv_id is not None:
            ends[tuple((role or "", text or "") for role, text in turns or [])].append(conv_id)
    assert sorted(listed.values()) == sorted(map(sorted, ends.values()))


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie(turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0


def test_middles_come_first():
    assert list(conversation_trie.middle_first(7)) == [3, 1, 5, 0, 2, 4, 6]
    assert sorted(conversation_trie.middle_first(100)) == list(range(100))
