"""Pack tokenised documents into sequences of a fixed capacity with little padding.

Documents end with a separator id. One that is longer than the capacity is cut
into full pieces and a rest. Pieces are packed by their length histogram,
shortest pack first: lengths are placed longest first, each on the packs that
are emptiest so far, and all packs that look alike are kept as one pattern with
a count. So packing takes one pass over at most ``capacity`` lengths, whatever
the number of documents. Each placement says which ranks of a length go to which
sequences; pieces are ranked within their length and joined to it.

Ranks come from per-bucket counts: pieces are dealt into buckets by a hash,
ranked in their bucket, and moved up by the pieces in earlier buckets, so a
length that a third of all pieces share isn't sorted in one task.

Null and empty texts give one piece with only the separator. Each (doc_id,
start) must be unique; repeated texts under different ids are packed
separately. An empty table gives no pieces.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.textmap import map_texts
from rillet.llm.tokens import encoder, vocabulary_path
from rillet.session import ensure_checkpoint_dir

CAPACITY = 2048
SEPARATOR = 1
RANK_BUCKETS = 1024


def _cut(path: str, capacity: int, separator: int):
    encode = encoder(path)

    def cut(texts: pa.Array) -> list[pa.Array]:
        pieces, n_tokens = [], []
        for text in texts.to_pylist():
            ids = np.array([*encode(text or ""), separator], "<u4")
            cuts = range(0, len(ids), capacity)
            pieces.append([(at, len(ids[at : at + capacity]), ids[at : at + capacity].tobytes()) for at in cuts])
            n_tokens.append(len(ids))
        flat = [p for own in pieces for p in own]
        offsets = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
        columns = [pa.array([p[k] for p in flat], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        made = pa.StructArray.from_arrays(columns, ["start", "length", "ids"])
        return [pa.array(n_tokens, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), made)]

    return cut


def tokenized_pieces(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = CAPACITY,
    separator: int = SEPARATOR,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: doc_id, doc_tokens, start, length and ids (little-endian 32-bit unsigned)."""
    path = vocabulary or vocabulary_path()
    result = "doc_tokens bigint, pieces array<struct<start: bigint, length: bigint, ids: binary>>"
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = map_texts(rows, lambda: _cut(path, capacity, separator), result)
    return found.select("row.doc_id", "found.doc_tokens", F.inline("found.pieces"))


def plan_packs(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place all lengths; returns (length, first rank, pieces, first sequence, offset) per placement.

    Sequences that hold the same lengths are one pattern: a range of sequence
    ids. Ranks and sequences advance together within a placement.
    """
    placed = []
    patterns: list[tuple[int, int, int]] = []  # (filled, first sequence, how many), emptiest first
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if not patterns or patterns[0][0] + length > capacity:
                # Just as many new sequences as the rest of this length fills.
                opened = -(-left // (capacity // length))
                heapq.heappush(patterns, (0, sequences, opened))
                sequences += opened
            filled, first, count = heapq.heappop(patterns)
            if count > left:
                heapq.heappush(patterns, (filled, first + left, count - left))
                count = left
            placed.append((length, rank, count, first, filled))
            heapq.heappush(patterns, (filled + length, first, count))
            rank, left = rank + count, left - count
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, start and length.

    All other columns are kept and cross two shuffles, so pass only what the
    result needs.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    bucket = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_BUCKETS))
    pieces = pieces.withColumn("_bucket", bucket).checkpoint()
    counts = pieces.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).checkpoint()
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    schema = "length bigint, _rank bigint, _count bigint, _first bigint, _offset bigint"
    placed = spark.createDataFrame(plan_packs(histogram, capacity), schema)

    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start")
    ranked = pieces.withColumn("_own", F.row_number().over(order) - 1)
    ranked = ranked.join(counts.drop("_n"), ["length", "_bucket"]).withColumn("_at", F.col("_own") + F.col("_before"))
    p = F.broadcast(placed.withColumnRenamed("length", "_length"))  # at most a few thousand rows per length
    here = (F.col("length") == p["_length"]) & (F.col("_at") >= p["_rank"]) & (F.col("_at") < p["_rank"] + p["_count"])
    return ranked.join(p, here).select(
        *(c for c in pieces.columns if c != "_bucket"),
        (F.col("_first") + F.col("_at") - F.col("_rank")).alias("sequence_id"),
        F.col("_offset").alias("offset"),
    )
