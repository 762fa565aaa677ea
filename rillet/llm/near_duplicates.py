"""Find near-duplicate documents: a similarity join on word shingles.

Two documents are linked when the Jaccard similarity of their sets of ``width``
consecutive words is at least ``threshold``. Candidates come from MinHash
signatures cut into bands: band and row counts are chosen so that a pair at the
threshold meets in some band with the wanted ``recall``. The shuffle on band
hashes brings candidates together, and every link is verified on the full
shingle sets.

Copies never multiply the work: documents with equal shingle sets form a class,
and only one document of it takes part. Bands that hold the same documents are
compared once. Pairs are counted inside the tasks and never become rows: each
document gets its number of links, and links become classes through one row per
document and band. A band with many documents is cut into blocks of a bounded
number of documents and shingles, and each pair of blocks is a task of its own.

Words are runs of ASCII letters and digits (A-Z in lower case) and non-ASCII
characters. A text with fewer words than ``width`` has one shingle of them all.
Null texts and texts without words are linked to nothing. An empty table gives an
empty result.

Ids may be missing or repeat. A row is told from others by its id and text, for
which hashes of 128 bits stand, so rows with both equal are one document. Missing
ids come after all others: they name a class only if it has no other id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.textmap import map_texts
from rillet.llm.words import ALNUM, mix, split_words
from rillet.session import ensure_checkpoint_dir

WIDTH = 5
THRESHOLD = 0.8
RECALL = 0.999
MOST_HASHES = 128
# Documents and shingles of one block; a task compares two blocks.
BLOCK_DOCS = 1000
BLOCK_SHINGLES = 2_000_000


def choose_bands(threshold: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows: the most selective bands that reach the recall within ``most`` hashes."""
    for rows in range(most, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows <= most:
            return bands, rows
    raise ValueError("no choice of bands reaches this recall")


def _shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles."""
    words = split_words(texts, ALNUM, lower=True)
    grams, at = words.ngrams(width)
    cuts = np.searchsorted(at, words.first)
    found = []
    for k, n in enumerate(words.counts):
        if 0 < n < width:
            own = words.hash[words.first[k] : words.first[k + 1]]
            turned = own * np.arange(3, 2 * n + 3, 2, dtype=np.uint64)
            found.append(mix(turned.sum(keepdims=True) + np.uint64(n)))
        else:
            found.append(np.unique(grams[cuts[k] : cuts[k + 1]]))
    return found


def _sign(width: int, bands: int, rows: int):
    multipliers = np.random.default_rng(8).integers(1, 2**63, bands * rows).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    weights = np.arange(3, 2 * rows + 3, 2, dtype=np.uint64)

    def sign(texts: pa.Array) -> list[pa.Array]:
        sets = _shingles(texts, width)
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        hashes = np.zeros((len(sets), bands * rows), np.uint64)
        check = np.zeros((len(sets), 2), np.uint64)
        if len(full):
            flat, starts = np.concatenate(sets), np.cumsum(sizes[full]) - sizes[full]
            for k, m in enumerate(multipliers):
                hashes[full, k] = np.minimum.reduceat(flat * m, starts)
            check[full, 0] = np.add.reduceat(flat, starts)
            check[full, 1] = np.add.reduceat(mix(flat), starts)
        keys = mix((hashes.reshape(len(sets), bands, rows) * weights).sum(axis=2, dtype=np.uint64))
        offsets = pa.array(np.arange(0, bands * len(sets) + 1, bands, dtype=np.int32))
        return [
            pa.array(sizes.astype(np.int64)),
            pa.array(check[:, 0].view(np.int64)),
            pa.array(check[:, 1].view(np.int64)),
            pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))),
        ]

    return sign


def _pack_sets(width: int):
    return lambda texts: [pa.array([s.tobytes() for s in _shingles(texts, width)], pa.binary())]


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by products of 0/1 matrices over the shared shingles."""
    sizes = [len(s) for s in sets]
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.append(True, flat[1:] != flat[:-1])
    often = np.diff(np.append(np.flatnonzero(new), len(flat)))
    shared = np.repeat(often > 1, often)
    column, owner = np.cumsum(new[shared]) - 1, owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, (at, at + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[lo:hi], column[lo:hi] - at] = 1
        common += has @ has.T
    return common


def _links(threshold: float):
    """Verify the pairs of a band's block, or of two blocks."""

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets], float)
        common = _common(sets)
        linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
        block, other = rows["block"].to_numpy(), rows["other"].iloc[0]
        if rows["first_block"].iloc[0] != other:
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        # A pair that meets in several bands counts in the first of them.
        earlier = np.array(rows["bands"].tolist(), np.int64).reshape(len(rows), -1)[:, : rows["band"].iloc[0]]
        counted = linked.copy()
        for keys in earlier.T:
            counted &= keys[:, None] != keys
        # The smallest node that links reach in this block.
        ids = rows["node"].to_numpy()
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(linked, before, np.iinfo(np.int64).max).min(axis=1))
        return pd.DataFrame({"node": ids, "n_links": counted.sum(axis=1), "root": root})[linked.any(axis=1)]

    return verify


def _classes(links: DataFrame) -> DataFrame:
    """Smallest node of each node's connected class, from links (node, root)."""
    both = links.select("node", "root").filter("node != root").distinct()
    both = both.union(both.select("root", "node")).checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("root")).alias("class")).checkpoint()
    while True:
        # Take the smallest class of all neighbours, then that class's own class.
        near = both.join(labels.withColumnRenamed("node", "root"), "root").select("node", "class")
        near = near.union(labels).groupBy("node").agg(F.min("class").alias("class"))
        jump = labels.select(F.col("node").alias("class"), F.col("class").alias("further"))
        near = near.join(jump, "class", "left")
        near = near.select("node", F.least("class", "further").alias("class")).checkpoint()
        moved = near.join(labels.withColumnRenamed("class", "old"), "node").filter("class != old")
        labels = near
        if moved.isEmpty():
            return labels


def _row_names(doc_id: str, text: str) -> list[Column]:
    """Two hashes, ``row_a`` and ``row_b``, that stand for a row's id and text."""
    own = [F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`")]
    return [F.xxhash64(*own).alias("row_a"), F.xxhash64(F.lit(1), *own).alias("row_b")]


def _classified(docs: DataFrame, width: int, threshold: float, recall: float, doc_id: str, text: str) -> DataFrame:
    """One row per document: ``own``, ``copy`` and ``best`` name it, the first with its shingles and the first of its class."""
    ensure_checkpoint_dir(docs.sparkSession)
    bands, rows = choose_bands(threshold, recall)
    ids = F.col(f"`{doc_id}`").cast("long")
    own = F.struct(ids.isNull().alias("unnamed"), ids.alias("doc_id"), *_row_names(doc_id, text)).alias("own")
    texts = docs.select(own, F.col(f"`{text}`").alias("text"))
    signed = map_texts(texts, lambda: _sign(width, bands, rows), "n bigint, a bigint, b bigint, bands array<bigint>")
    signed = signed.select("row.own", "found.*").checkpoint()

    sets = signed.filter("n > 0").groupBy("n", "a", "b").agg(F.min(F.struct("own", "bands")).alias("first"))
    sets = sets.select("n", "a", "b", F.col("first.own").alias("copy"), "first.bands")
    sets = sets.withColumn("node", F.monotonically_increasing_id()).checkpoint()  # numbers hold from here on
    banded = sets.select("node", "n", "bands", F.posexplode("bands").alias("band", "key"))
    held = banded.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum("n").alias("shingles"),
        F.bit_xor(F.xxhash64("node")).alias("c"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("d"),
    )
    held = held.filter("docs > 1").groupBy("docs", "shingles", "c", "d").agg(F.min(F.struct("band", "key")).alias("place"))
    parts = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    members = banded.join(held.select("place.*", parts.alias("parts")), ["band", "key"])
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("parts")))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    members = members.select(
        "node", "band", "key", "bands", "block",
        F.least("block", "with").alias("first_block"), F.greatest("block", "with").alias("other"),
    ).checkpoint()

    # Rows that are stored repeatedly give their shingles once.
    wanted = sets.join(members.select("node").distinct(), "node", "left_semi").select("node", "copy.row_a", "copy.row_b")
    needed = texts.select("own.row_a", "own.row_b", "text").join(wanted, ["row_a", "row_b"]).select("node", "text")
    full = map_texts(needed, lambda: _pack_sets(width), "shingles binary").select("row.node", "found.shingles")
    together = members.join(full.dropDuplicates(["node"]), "node").groupBy("band", "key", "first_block", "other")
    links = together.applyInPandas(_links(threshold), "node bigint, n_links bigint, root bigint").checkpoint()

    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    classes = _classes(links)
    best = sets.join(classes, "node").groupBy("class").agg(F.min("copy").alias("best"))
    known = sets.join(classes.join(best, "class"), "node", "left").join(counts, "node", "left")
    known = known.select("n", "a", "b", "copy", "best", "n_links")
    return signed.join(known, ["n", "a", "b"], "left").select(
        "own",
        F.coalesce("copy", "own").alias("copy"),
        F.coalesce("best", "copy", "own").alias("best"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def near_duplicates(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: doc_id, class_id, copy_of and n_links.

    ``class_id`` is the smallest id among all documents that links connect,
    ``copy_of`` the smallest id with the same shingles, and ``n_links`` the
    number of different shingle sets linked to the document's own.
    """
    found = _classified(docs, width, threshold, recall, doc_id, text)
    return found.select(
        "own.doc_id", F.col("best.doc_id").alias("class_id"), F.col("copy.doc_id").alias("copy_of"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row of each class: that with the smallest id, or any if all ids are missing."""
    kept = _classified(docs, width, threshold, recall, doc_id, text).filter("own = best").select("own.row_a", "own.row_b")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *_row_names(doc_id, text))
    return rows.dropDuplicates(["row_a", "row_b"]).join(kept, ["row_a", "row_b"], "left_semi").select("row.*")
