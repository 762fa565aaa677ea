"""Find benchmark passages in training documents.

Texts are compared by their words: runs of ASCII letters and digits, with A-Z
in lower case, and of non-ASCII characters. A benchmark item gives every run
of ``window`` consecutive words; an item with fewer words gives one window of
all its words. A document word inside any occurrence of such a window is hit.

The windows are kept as a hash set that is sent to all tasks, which scan the
word windows of every document and compare the words of each hit, so a hash
that happens to agree does no harm. The set's size is checked first: a
benchmark above ``most_chars`` characters is split into parts below it, and
the documents pass through one scan per part inside the same stage. No text is
shuffled.

Null and empty texts have no words and are never hit. Repeated benchmark rows
count as one item; a row without an id still hits words, but is not reported.
An empty benchmark hits nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.textmap import map_texts
from rillet.llm.words import ALNUM, Words, split_words

RESULT = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"


def _windows(items: list[tuple[str | None, str]], window: int) -> dict[int, dict[int, dict[tuple, set]]]:
    """Length of window -> its hash -> its words -> ids of the items that have it."""
    found: dict[int, dict[int, dict[tuple, set]]] = {}
    words = split_words(pa.array([text for _, text in items], pa.large_string()), ALNUM, lower=True)
    for (item, _), lo, hi in zip(items, words.first[:-1], words.first[1:], strict=True):
        n = min(window, int(hi - lo))
        if n:
            own = Words(words.data, words.start[lo:hi], words.end[lo:hi], np.array([0, hi - lo]), words.hash[lo:hi])
            for h, at in zip(*own.ngrams(n), strict=True):
                ids = found.setdefault(n, {}).setdefault(int(h), {}).setdefault(own.run(at, n), set())
                if item is not None:
                    ids.add(item)
    return found


def _scan(shared):
    """A function that finds the shared windows in a batch of texts."""
    windows = shared.value
    known = {n: np.sort(np.fromiter(by_hash, np.uint64, len(by_hash))) for n, by_hash in windows.items()}

    def scan(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, ALNUM, lower=True)
        texts_n = len(texts)
        covers = np.zeros(len(words.hash) + 1, dtype=np.int64)
        items: list[set] = [set() for _ in range(texts_n)]
        for n, hashes in known.items():
            grams, at = words.ngrams(n)
            place = np.minimum(np.searchsorted(hashes, grams), len(hashes) - 1)
            hits = np.flatnonzero(hashes[place] == grams)
            for k, text in zip(hits, np.searchsorted(words.first, at[hits], side="right") - 1, strict=True):
                ids = windows[n][int(grams[k])].get(words.run(at[k], n))
                if ids is not None:
                    covers[at[k]] += 1
                    covers[at[k] + n] -= 1
                    items[text] |= ids
        hit = np.cumsum(covers[:-1]) > 0
        # Spans are the runs of hit words of one text, as word positions in it.
        text = words.text_of()
        joined = np.zeros(len(hit), dtype=bool)
        joined[1:] = hit[1:] & hit[:-1] & (text[1:] == text[:-1])
        begins = np.flatnonzero(hit & ~joined)
        ends = np.flatnonzero(hit & ~np.append(joined, False)[1:]) + 1
        owner = text[begins]
        spans = pa.StructArray.from_arrays(
            [pa.array(begins - words.first[owner]), pa.array(ends - words.first[owner])], ["start", "end"]
        )
        offsets = pa.array(np.searchsorted(owner, np.arange(texts_n + 1)).astype(np.int32))
        return [
            pa.array(words.counts.astype(np.int64)),
            pa.ListArray.from_arrays(offsets, spans),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        ]

    return scan


def _covered(spans):
    """Number of words in a sorted array of spans that may overlap."""

    def step(acc, s):
        more = F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(acc["to"], s["start"]))
        return F.struct((acc["n"] + more).alias("n"), F.greatest(acc["to"], s["end"]).alias("to"))

    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    return F.aggregate(F.array_sort(spans), zero, step, lambda acc: acc["n"])


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    most_chars: int = 2_000_000,
) -> DataFrame:
    """Scan whole documents for benchmark windows.

    Returns ``row`` (all columns of ``docs``), ``n_words``, ``spans`` (hit runs
    as word positions, end exclusive), ``n_hit`` (words in them) and ``items``
    (ids of the items found, as sorted strings).
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    items = items.filter("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // most_chars
    out = None
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast(_windows([(r.id, r.text) for r in own.toLocalIterator()], window))
        if out is None:
            scanned = map_texts(docs, lambda shared=shared: _scan(shared), RESULT, text)
            out = scanned.select("row", "found.*")
            continue
        nested = out.select("*", F.col(f"row.`{text}`").alias("_text"))
        scanned = map_texts(nested, lambda shared=shared: _scan(shared), RESULT, "_text")
        out = scanned.select(
            "row.row",
            "row.n_words",
            F.concat("row.spans", "found.spans").alias("spans"),
            F.array_sort(F.array_union("row.items", "found.items")).alias("items"),
        )
    return out.select("row", "n_words", "spans", _covered(F.col("spans")).alias("n_hit"), "items")


def is_contaminated(n_hit="n_hit", n_words="n_words"):
    """True if at least a twentieth of the words are hit."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Documents without those of which benchmark passages make up a twentieth or more."""
    return find_benchmark(docs, benchmark, **options).filter(~is_contaminated()).select("row.*")
