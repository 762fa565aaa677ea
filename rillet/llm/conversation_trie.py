"""The prefix tree of conversations: which begin alike, for how long, and what sharing their beginnings saves.

A node is a distinct sequence of first turns. Conversations are sorted by their turns
and dealt to tasks as ranges of that order, so that nearly every node lies in one task:

1. Each turn becomes a fixed-size digest of role and text; equal conversations become
   one row with their number.
2. Each range numbers its distinct turns and puts its sequences into a ternary search
   tree, the middle one first and then the middle of each half, which keeps it balanced.
3. A walk through the tree lists the nodes in order. Counts, leaves and savings are
   added up from the last node to the first, and nodes whose conversations all lie
   in this range are done.
4. Only the beginnings of a range's first and last conversation can go on in a
   neighbouring range. Such boundary nodes are merged over neighbouring ranges,
   again and again until one range is left.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.joins import sendable, stored

# Turns of distinct conversations in one range.
RANGE_TURNS = 500_000
# Neighbouring ranges whose boundary nodes are merged in one task.
MERGED_RANGES = 500
# Conversation ids whose endings are listed in one row.
BLOCK_IDS = 10_000

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = (
    "range bigint, place bigint, depth bigint, turn binary, n_words bigint, conv_id bigint, end_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
    "done boolean, ref binary, parent_id bigint, parent_ref binary"
)
FIELDS = [field.split()[0] for field in NODE.split(", ")]


def _digest(*parts: Column) -> Column:
    """Sixteen bytes that tell apart any two lists of texts."""
    sized = [p for part in parts for p in (F.length(part).cast("string"), F.lit(":"), part)]
    return F.substring(F.unhex(F.sha2(F.concat(*sized), 256)), 1, 16)


def turn_sequences(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Each conversation's id, the digests of its turns, their numbers of words, and a digest of the whole.

    ``turns`` is an array of structs with ``role`` and ``text``; a null array is empty, a
    null role or text is empty text. Conversations without an id are left out.
    """

    def text(turn: Column, name: str) -> Column:
        return F.coalesce(turn[name], F.lit(""))

    every = F.coalesce(F.col(turns), F.array().cast(conversations.schema[turns].dataType))
    known = conversations.filter(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("bigint").alias("conv_id"),
        F.transform(every, lambda t: _digest(text(t, "role"), text(t, "text"))).alias("turns"),
        F.transform(every, lambda t: F.regexp_count(text(t, "text"), F.lit(r"[^ \t-\r]+")).cast("bigint")).alias("words"),
    )
    return known.withColumn("sequence", F.sha2(F.array_join(F.transform("turns", F.hex), ""), 256))


def endings(sequences: DataFrame) -> DataFrame:
    """The ids of equal conversations in ascending order, in rows of at most ``BLOCK_IDS`` different ones.

    Rows of one ``sequence`` are in order of ``block``.
    """
    block = F.expr(f"conv_id div {BLOCK_IDS}").alias("block")
    return sequences.groupBy("sequence", block).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))


class SearchTree:
    """A ternary search tree: each node holds a number, the next one's node, and nodes of smaller and larger ones."""

    def __init__(self):
        self.symbol, self.less, self.next, self.more = [-1], [0], [0], [0]
        self.ending: dict[int, int] = {}  # the sequence that ends at a node

    def insert(self, symbols: list[int], sequence: int) -> None:
        node = 0
        for symbol in symbols:
            branch, at = self.next, node
            while (found := branch[at]) and self.symbol[found] != symbol:
                branch, at = (self.less if symbol < self.symbol[found] else self.more), found
            if not found:
                found = branch[at] = len(self.symbol)
                self.symbol.append(symbol)
                for links in (self.less, self.next, self.more):
                    links.append(0)
            node = found
        self.ending[node] = sequence

    def walk(self) -> Iterator[tuple[int, int]]:
        """Depth and node of every sequence of first symbols, in the order of the sequences."""
        yield 0, 0
        waiting = [(1, self.next[0], False)]
        while waiting:
            depth, node, seen = waiting.pop()
            if not node:
                continue
            if seen:
                yield depth, node
                waiting += [(depth, self.more[node], False), (depth + 1, self.next[node], False)]
            else:
                waiting += [(depth, node, True), (depth, self.less[node], False)]


def middle_first(n: int) -> Iterator[int]:
    """The numbers below ``n``: the middle, then the middles of both halves, and so on."""
    halves = [(0, n)]
    for low, high in halves:
        if low < high:
            middle = (low + high) // 2
            yield middle
            halves += [(low, middle), (middle + 1, high)]


def _range_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """All nodes of a range's distinct conversations, in order; only what ends at each node is counted yet."""
    sizes = rows["turns"].map(len).to_numpy()
    turns = np.array([t for own in rows["turns"] for t in own], dtype=object)
    words = np.array([w for own in rows["words"] for w in own], dtype=np.int64)
    distinct, first, symbols = np.unique(turns, return_index=True, return_inverse=True)
    starts, symbols = np.cumsum(sizes) - sizes, symbols.tolist()
    tree = SearchTree()
    for i in middle_first(len(rows)):
        tree.insert(symbols[starts[i] : starts[i] + sizes[i]], i)
    depths, places = zip(*tree.walk(), strict=True)
    symbol = np.array([tree.symbol[node] for node in places])
    end = np.array([tree.ending.get(node, -1) for node in places])
    ids = rows["conv_id"].astype("Int64").take(end).mask(end < 0).to_numpy()
    nodes = pd.DataFrame({"depth": depths, "conv_id": ids, "end_id": ids})
    nodes["turn"] = [distinct[s] if s >= 0 else b"" for s in symbol]
    nodes["n_words"] = np.where(symbol >= 0, np.append(words[first], 0)[symbol], 0)
    nodes["n_convs"] = np.where(end >= 0, rows["n_convs"].to_numpy()[end], 0)
    return nodes.assign(n_children=0, n_leaves=0, saved_tokens=0, ref=None)


def _add_up(nodes: pd.DataFrame, number: int, alone: bool) -> pd.DataFrame:
    """Add up nodes, which come in order, from the last to the first, and mark those that no other range can hold.

    Unless the range is ``alone``, the way to its last node and its first nodes, down to
    the first without children, stay open: their sums lack what other ranges hold.
    """
    depth, turn, ref, n_words, ids = (nodes[c].tolist() for c in ("depth", "turn", "ref", "n_words", "conv_id"))
    convs, children, leaves, saved = (nodes[c].tolist() for c in SUMS)
    parent, way = [], []
    for i, d in enumerate(depth):
        parent.append(way[d - 1] if d else -1)
        way[d:] = [i]
    to_merge = set() if alone else {*way, *itertools.takewhile(lambda i: depth[i] == i, range(len(depth)))}
    for i in sorted(to_merge):
        ref[i] = ref[i] or hashlib.blake2b((ref[parent[i]] if i else b"") + turn[i], digest_size=16).digest()
    for i in range(len(depth) - 1, -1, -1):
        if i in to_merge:
            continue
        leaves[i] = leaves[i] or 1
        saved[i] += (convs[i] - 1) * n_words[i]
        if (p := parent[i]) >= 0:
            convs[p] += convs[i]
            children[p] += 1
            leaves[p] += leaves[i]
            saved[p] += saved[i]
            ids[p] = ids[i] if pd.isna(ids[p]) else min(ids[p], ids[i])
    nodes = nodes.assign(**dict(zip(SUMS, (convs, children, leaves, saved), strict=True)), ref=ref, range=number)
    return nodes.assign(
        place=range(len(depth)),
        conv_id=pd.array(ids, "Int64"),
        end_id=nodes["end_id"].astype("Int64"),
        done=[i not in to_merge for i in range(len(depth))],
        parent_id=pd.array([ids[p] if p >= 0 and p not in to_merge else None for p in parent], "Int64"),
        parent_ref=[ref[p] if p in to_merge else None for p in parent],
    )[FIELDS]


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = [batch for batch in batches if len(batch)]
    if rows:
        nodes = _range_nodes(pd.concat(rows, ignore_index=True))
        yield _add_up(nodes, TaskContext.get().partitionId(), alone=False)


def _merge(alone: bool):
    def merge(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        """One row per node of neighbouring ranges; the first of each comes in the tree's order."""
        same = nodes.sort_values(["range", "place"]).groupby("ref", sort=False)
        least = same[["conv_id", "end_id"]].min().astype("Int64")
        merged = same[["depth", "turn", "n_words"]].first().join(least).join(same[SUMS].sum())
        return _add_up(merged.reset_index(), int(key[0]), alone)

    return merge


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``sequences``.

    ``sequences`` comes from :func:`turn_sequences`; rows that repeat an id count each.

    * ``conv_id``, ``depth``: the smallest conversation that begins with the sequence, and its number of turns;
    * ``parent_id``: the parent's ``conv_id``; null for the root, the sequence without turns;
    * ``end_id``: the smallest conversation that ends there, if any;
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin with it, next
      nodes, and nodes without a next one from here on;
    * ``saved_tokens``: words that needn't be stored or computed again from here on when
      conversations that begin alike share their beginning.

    Without conversations there are no nodes. A range's distinct conversations must fit in a task's
    memory; a conversation counts with 16 bytes per turn, whatever its text.
    """
    equal = stored(
        sequences.groupBy("sequence").agg(
            F.first("turns").alias("turns"),
            F.first("words").alias("words"),
            F.min("conv_id").alias("conv_id"),
            F.count("conv_id").alias("n_convs"),
        ),
        "conversations",
    )
    n_turns = equal.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    dealt = equal.drop("sequence").repartitionByRange(max(1, -(-n_turns // RANGE_TURNS)), "turns")
    level = stored(dealt.sortWithinPartitions("turns").mapInPandas(_build, NODE), "trie")
    nodes, last = level.filter("done"), level.agg(F.max("range")).first()[0] or 0
    while True:
        last //= MERGED_RANGES
        own = level.filter("not done").groupBy(F.expr(f"range div {MERGED_RANGES}"))
        level = stored(own.applyInPandas(_merge(last == 0), NODE), "trie")
        nodes = nodes.unionByName(level.filter("done"))
        if last == 0:
            break
    merged = nodes.filter("ref is not null").select(F.col("ref").alias("parent_ref"), F.col("conv_id").alias("merged_id"))
    return nodes.join(sendable(merged), "parent_ref", "left").select(
        "conv_id", "depth", F.coalesce("parent_id", "merged_id").alias("parent_id"), "end_id", *SUMS
    )
