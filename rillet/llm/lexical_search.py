"""Rank all documents for many text queries at once, sharing the work that queries have in common.

Queries name the same common words again and again, so a document's score for one
query is largely made of sums that other queries need as well:

1. The items' terms are cut into blocks of bounded size. For each block, terms that
   occur in exactly the same items become one group, and groups that follow each
   other in several items, most widespread first, are joined pair by pair. This gives
   a graph of partial sums in which each sum is made of two others (:func:`share_terms`).
2. One pass over the texts notes each document's length and its counts of the block's terms.
3. A second pass, over those counts alone, adds up every partial sum once per document
   and combines them to one score per item. Each task keeps its best documents per item.

Scores are a BM25 form in whole numbers, so they don't depend on the order of addition.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.joins import stored
from rillet.llm.words import ALNUM, blocks, split_words

# Terms of items, counted per item, that are sent to the tasks at once: a few hundred kB.
BLOCK_TERMS = 20_000
# Partial sums held at once in a task: 16 MB.
MOST_SUMS = 1 << 21


@dataclass
class SharedSums:
    """How the items' scores are put together from groups of terms."""

    group: np.ndarray  # of each term
    n_groups: int
    sums: list[tuple[int, int]]  # sum n_groups + i adds these two
    parts: list[list[int]]  # what each item adds

    def scores(self, amounts: np.ndarray) -> np.ndarray:
        """Scores (items by documents) from the groups' amounts (groups by documents)."""
        held = np.concatenate([amounts, np.empty((len(self.sums), amounts.shape[1]), np.int64)])
        for i, (a, b) in enumerate(self.sums, self.n_groups):
            np.add(held[a], held[b], out=held[i])
        return np.stack([held[own].sum(axis=0) for own in self.parts])


def share_terms(items: list[list[int]]) -> SharedSums:
    """Find the sums that several items share; ``items`` lists each item's distinct terms."""
    found_in = defaultdict(list)
    for i, terms in enumerate(items):
        for term in terms:
            found_in[term].append(i)
    groups: dict[tuple[int, ...], int] = {}
    group = np.zeros(len(found_in), np.int64)
    for term, own in found_in.items():
        group[term] = groups.setdefault(tuple(own), len(groups))
    parts: list[list[int]] = [[] for _ in items]
    for own in sorted(groups, key=lambda own: (-len(own), own)):
        for i in own:
            parts[i].append(groups[own])
    sums: list[tuple[int, int]] = []
    while True:
        pairs = Counter(pair for own in parts for pair in zip(own, own[1:]))
        shared: dict[tuple[int, int], int] = {}
        for own in parts:
            at = 0
            while at + 1 < len(own):
                pair = (own[at], own[at + 1])
                if pairs[pair] > 1:
                    if pair not in shared:
                        shared[pair] = len(groups) + len(sums)
                        sums.append(pair)
                    own[at : at + 2] = [shared[pair]]
                at += 1
        if not shared:
            return SharedSums(group, len(groups), sums, parts)


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All terms of the texts, the text of each, and the number of terms per text."""
    words = split_words(texts, ALNUM, lower=True)
    return words.texts(), words.text_of(), words.counts


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            terms, text, _ = _terms(part["text"])
            yield pa.RecordBatch.from_arrays([part["item"].take(pa.array(text)), terms.cast(pa.binary())], ["item", "term"])


def _count_terms(wanted: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Length of each document and how often it holds each wanted term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                terms, text, counts = _terms(part["text"])
                found = pc.index_in(terms, value_set=wanted)
                hit = np.asarray(found.is_valid())
                key = text[hit] * len(wanted) + np.asarray(found.drop_null(), dtype=np.int64)
                key, times = np.unique(key, return_counts=True)
                ends = np.searchsorted(key, np.arange(len(part) + 1) * len(wanted)).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32)))
                    for v in (key % len(wanted), times)
                ]
                yield pa.RecordBatch.from_arrays([part["doc"], pa.array(counts), *lists], ["doc", "n", "terms", "times"])

    return run


def _best(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each item: highest score, then smallest document id, null ids last."""
    order = pc.sort_indices(found, [("item", "ascending"), ("score", "descending"), ("doc", "ascending")], null_placement="at_end")
    found = found.take(order)
    item = np.asarray(found["item"])
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def _score(shared: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int, k: int, ids: pa.Array):
    """The best documents of a task for each item."""
    most = max(16, MOST_SUMS // (shared.n_groups + len(shared.sums) + len(ids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = None, np.ones(len(ids), np.int64)
        for whole in batches:
            for at in range(0, len(whole), most):
                batch = whole.slice(at, most)
                doc = np.asarray(pc.list_parent_indices(batch["terms"]), dtype=np.int64)
                term, times = (np.asarray(pc.list_flatten(batch[c]), dtype=np.int64) for c in ("terms", "times"))
                length = 10 + 90 * np.asarray(batch["n"]) * n_docs // n_terms
                amounts = np.zeros((shared.n_groups, len(batch)), np.int64)
                share = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
                np.add.at(amounts, (shared.group[term], doc), weights[term] * share)
                scores = shared.scores(amounts)
                bar = least
                if len(batch) > k:
                    bar = np.maximum(least, np.partition(scores, len(batch) - k, axis=1)[:, len(batch) - k])
                item, doc = np.nonzero(scores >= bar[:, None])
                if not len(item):
                    continue
                own = pa.table({"item": item, "score": scores[item, doc], "doc": batch["doc"].take(pa.array(doc))})
                best = _best(own if best is None else pa.concat_tables([best, own]), k)
                full, size = np.unique(np.asarray(best["item"]), return_counts=True)
                last = np.cumsum(size) - 1
                least[full[size == k]] = np.asarray(best["score"])[last[size == k]]
        if best is not None:
            best = best.set_column(0, "item", pa.chunked_array([ids.take(best["item"].combine_chunks())]))
            yield from best.combine_chunks().to_batches()

    return run


def _field(df: DataFrame, column: str, name: str) -> T.StructField:
    return T.StructField(name, df.schema[column].dataType)


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII, in lower case for A to Z. With N documents that have a term, L terms in them and
    df documents that hold a term, the term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
    Occurring tf times in a document of n terms it adds that weight times
    ``10**9 * tf div (1000 * tf + 8 * m)``, where m is ``10 + 90 * n * N div L``.

    Returns the item's and the document's id under their own names, ``rank`` from 1 and
    ``score``; equal scores are ranked by document id. Other columns of the inputs are
    ignored. Rows of ``items`` with the same id, null included, make one item with the terms of all.
    Every row of ``docs`` is a document of its own, also under a repeated or null id; null
    ids come last among equal scores. Null texts have no terms. Items without any
    match, and empty tables, give no rows.
    """
    schema = T.StructType([_field(items, item_id, "item"), T.StructField("score", T.LongType()), _field(docs, doc_id, "doc")])
    given = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    best = docs.sparkSession.createDataFrame([], schema)
    for own in _item_blocks(items, item_id, text):
        best = best.unionByName(_search_block(given, own, k, schema))
    # Tasks send their best rows; slices of them are ranked first, so no item's rows of all tasks meet in one.
    ranked = [F.desc("score"), F.asc_nulls_last("doc")]
    for keys in (["item", "slice"], ["item"]):
        best = best.withColumn("slice", F.pmod(F.spark_partition_id(), F.lit(16))) if "slice" in keys else best
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*ranked))).filter(F.col("rank") <= k)
    return best.select(F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[pa.Table]:
    """Distinct terms of the items, in blocks of whole items with about ``BLOCK_TERMS`` rows."""
    given = items.select(F.col(item_id).alias("item"), F.col(text).alias("text"))
    schema = T.StructType([_field(items, item_id, "item"), T.StructField("term", T.BinaryType())])
    terms = stored(given.mapInArrow(_item_terms, schema).distinct(), "search-terms")
    n_blocks = -(-terms.count() // BLOCK_TERMS)
    for i in range(n_blocks):
        yield terms.filter(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == i).toArrow()


def _search_block(docs: DataFrame, own: pa.Table, k: int, schema: T.StructType) -> DataFrame:
    """The best documents of each task for the items of one block."""
    item, term = (own[c].combine_chunks().dictionary_encode("encode") for c in ("item", "term"))
    terms_of: list[list[int]] = [[] for _ in item.dictionary]
    for i, t in sorted(zip(item.indices.to_pylist(), term.indices.to_pylist(), strict=True)):
        terms_of[i].append(t)
    wanted = term.dictionary.cast(pa.large_binary())

    counted = T.StructType([schema["doc"], *T.StructType.fromDDL("n bigint, terms array<int>, times array<int>")])
    counts = stored(docs.mapInArrow(_count_terms(wanted), counted), "search-counts").filter("n > 0")
    n_docs, n_terms = counts.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(wanted))])
    scoring = _score(share_terms(terms_of), weights, n_docs, n_terms, k, item.dictionary)
    return counts.filter(F.size("terms") > 0).mapInArrow(scoring, schema)
