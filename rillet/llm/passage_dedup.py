"""Remove passages that repeat an earlier passage of the corpus, word by word.

A window is ``width`` consecutive words of one document. A word goes if a window
that covers it has the same words as one that starts earlier (smaller doc_id, or
the same document and an earlier start). Windows are judged on the input, not on
what is left. Words are runs of anything but ASCII white space, unchanged.

1. Whole copies of an earlier document are set aside by a hash of the text: all
   their windows repeat, and none of them is ever the first.
2. Each window chooses one short phrase in it, the one with the smallest hash.
   Equal windows choose the same phrase, so a phrase that is chosen only once
   lies in no repeated window. Counting the chosen phrases, about one for nine
   words, confirms the recurring ones.
3. Documents are dealt into blocks of bounded size. Each block gets the recurring
   phrases that occur in it, compiles them into an Aho-Corasick automaton (one
   character stands for a word) and streams its documents through it. So each
   automaton is small however large the corpus, and every document is read by
   one automaton only.
4. Windows that contain a located phrase are compared across blocks by hashes of
   128 bits; all but the first of equal ones mark their words. A block sends only
   its first occurrence of a window, so frequent passages don't pile up.

Null and empty texts have no words. Texts shorter than a window stay whole. A row
stored twice is one document: its copies get the same result and don't repeat each
other. Different texts need different ids. Documents without an id stay whole, and no
other loses words to them. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.joins import sendable
from rillet.llm.textmap import map_texts
from rillet.llm.words import PRINTED, Words, blocks, mix, split_words
from rillet.session import ensure_checkpoint_dir

WIDTH = 20
PHRASE = 5
BLOCK_BYTES = 8_000_000

_OTHER_STEP = np.uint64(0xA24BAED4963EE407)


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The chosen value of each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = choose(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return choose(values[:-rest], values[rest:]) if rest else values


def _as_characters(words: Words) -> str:
    """One character per word; rarely, two words share one."""
    codes = (words.hash % np.uint64(0x10F7FE)).astype(np.uint32) + np.uint32(1)
    codes += (codes >= 0xD800) * np.uint32(0x800)
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def _chosen(words: Words, width: int) -> np.ndarray:
    """Places of the phrases that some window chooses."""
    total = len(words.hash)
    if total < width:
        return np.zeros(0, np.int64)
    hashes, at = words.ngrams(PHRASE)
    phrases = np.full(total - PHRASE + 1, np.iinfo(np.uint64).max)
    phrases[at] = hashes
    _, windows = words.ngrams(width)
    least = np.zeros(total - width + 1, np.uint64)
    span = width - PHRASE + 1
    least[windows] = _slide(phrases, span, np.minimum)[windows]
    edge = np.zeros(span - 1, np.uint64)
    highest = _slide(np.concatenate([edge, least, edge]), span, np.maximum)
    return np.flatnonzero((highest == phrases) & (highest > 0))


def _choose_phrases(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                words = split_words(part["text"], PRINTED)
                at, text = _chosen(words, width), _as_characters(words)
                block = np.asarray(part["block"])[np.searchsorted(words.first, at, side="right") - 1]
                found = pa.table({"block": block, "phrase": pa.array([text[i : i + PHRASE] for i in at], pa.string())})
                counted = found.group_by(["block", "phrase"]).aggregate([([], "count_all")])
                yield from counted.select(["block", "phrase", "count_all"]).rename_columns(["block", "phrase", "n"]).to_batches()

    return run


def _locate(width: int):
    """Hashes of a block's windows that contain one of its recurring phrases."""

    def located(texts: pa.Table, phrases: pa.Table) -> pa.Table:
        doc = np.asarray(texts["doc_id"].combine_chunks())
        words = split_words(texts["text"].combine_chunks(), PRINTED)
        marks = np.zeros(len(words.hash) + 1, np.int64)
        if len(phrases) and len(doc):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for phrase in phrases["phrase"].to_pylist():
                automaton.add_word(phrase)
            automaton.make_automaton()
            last = np.fromiter((end for end, _ in automaton.iter(_as_characters(words))), np.int64)
            np.add.at(marks, np.maximum(last - width + 1, 0), 1)
            np.add.at(marks, last - PHRASE + 2, -1)
        a, at = words.ngrams(width)
        b, _ = words.ngrams(width, _OTHER_STEP)
        chosen = np.cumsum(marks)[at] > 0
        a, b, at = a[chosen], b[chosen], at[chosen]
        text = np.searchsorted(words.first, at, side="right") - 1
        place, doc = at - words.first[text], doc[text]
        order = np.lexsort((place, doc, b, a))
        again = np.zeros(len(a), bool)
        one, two = order[:-1], order[1:]
        again[two] = (a[two] == a[one]) & (b[two] == b[one]) & ((doc[two] != doc[one]) | (place[two] != place[one]))
        # What is known to repeat is spread evenly.
        a[again] = mix(a[again] + place[again].astype(np.uint64) + mix(doc[again].astype(np.uint64)))
        columns = {"a": a.view(np.int64), "b": b.view(np.int64), "doc_id": doc, "place": place, "again": again}
        return pa.table(columns)

    return located


def repeated_passages(docs: DataFrame, width: int = WIDTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of words to remove: doc_id, start and end (exclusive); the end of a whole copy is null."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).dropna()
    seen = texts.select("doc_id", F.md5("text").alias("copy"))
    firsts = seen.groupBy("copy").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = seen.join(firsts, "copy").filter("doc_id > first").select("doc_id").checkpoint()

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // BLOCK_BYTES))
    dealt = texts.join(sendable(copies), "doc_id", "left_anti").withColumn("block", block)
    phrases = dealt.select("block", "text").mapInArrow(_choose_phrases(width), "block bigint, phrase string, n bigint")
    everywhere = F.sum("n").over(Window.partitionBy("phrase"))
    recurring = phrases.withColumn("total", everywhere).filter("total > 1").select("block", "phrase")
    windows = dealt.groupBy("block").cogroup(recurring.groupBy("block"))
    windows = windows.applyInArrow(_locate(width), "a bigint, b bigint, doc_id bigint, place bigint, again boolean")

    place = F.rank().over(Window.partitionBy("a", "b", "again").orderBy("doc_id", "place"))
    later = windows.withColumn("k", place).filter("again or k > 1").select("doc_id", "place")
    own = Window.partitionBy("doc_id").orderBy("place")
    apart = (F.col("place") > F.lag("place").over(own) + width).cast("int")
    runs = later.withColumn("apart", apart).withColumn("run", F.sum(F.coalesce("apart", F.lit(0))).over(own))
    runs = runs.groupBy("doc_id", "run").agg(F.min("place").alias("start"), (F.max("place") + width).alias("end"))
    whole = copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("end"))
    return runs.select("doc_id", "start", "end").union(whole)


def _keep(width: int):
    def keep(texts: pa.Array, runs: pa.Array) -> list[pa.Array]:
        kept, counts, gone = [], [], []
        for text, spans in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
            # Without an argument, bytes are split at ASCII white space.
            words = (text or "").encode().split()
            n = len(words)
            if spans and n >= width:
                left = np.ones(n, bool)
                for span in spans:
                    left[span["start"] : span["end"]] = False
                words = [words[i] for i in np.flatnonzero(left)]
            counts.append(n)
            gone.append(n - len(words))
            kept.append(b" ".join(words))
        return [pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]

    return keep


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``row`` (all columns of ``docs``), ``n_words``, ``n_removed`` and ``kept_text`` (words joined by a space)."""
    runs = repeated_passages(docs, width, doc_id, text).checkpoint()
    by_doc = runs.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "end")).alias("_runs"))
    by_doc = F.broadcast(by_doc) if sendable(runs) is not runs else by_doc
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text).alias("_text"))
    rows = rows.join(by_doc, F.col(f"row.`{doc_id}`") == F.col("_doc"), "left").drop("_doc")
    result = "n_words bigint, n_removed bigint, kept_text string"
    found = map_texts(rows, lambda: _keep(width), result, "_text", "_runs")
    return found.select("row.row", "found.*")
