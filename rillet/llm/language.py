"""Identify the language of texts by rank-order profiles of character n-grams.

A profile lists the most frequent runs of one to three letters (word borders
count as a letter) of a language's labelled documents, most frequent first. A
text's own most frequent n-grams are compared with each profile by the
out-of-place distance: the sum of the differences in rank, where an n-gram
missing from the profile counts as far as possible. The nearest profile wins;
equal distances go to the language that sorts first.

Training counts n-grams of all labelled documents: tasks add up their own
counts before the shuffle, and only the top of each language's ranking reaches
the driver (``depth`` numbers per language).

Every language takes the nearest profile's name, even if no profile covers it. To
tell such texts apart, ``score_bounds`` learns from the labelled documents how low
the score of a text in each language can be; texts below that become ``und``.

Null texts and texts without a letter get the language ``und`` and score 0.
Rows with a null language aren't trained on. Without any labelled text every
text is ``und``. N-grams are counted by 32-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.textmap import map_texts, release_memory
from rillet.llm.words import blocks

UNKNOWN = "und"
DEPTH = 400
# Labelled documents score this many standard deviations below their mean at the lowest. Of 10,000 none
# did, and over nine in ten of them fell below the other languages' bounds without their own profile.
DEVIATIONS = 4.5
# With fewer labelled documents of a language, nothing nearest to it is rejected.
LEAST_LABELLED = 10

# Characters counted at once; a longer text is counted in pieces of this length.
_PIECE = 1 << 20
_STEP = np.uint32(0x9E3779B1)
# N-gram counts that a training task holds before it passes them on.
_HELD = 4_000_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _ngrams(text: str) -> np.ndarray:
    """Hashes of all runs of one to three letters of a text, in no order."""
    found = []
    for at in range(0, len(text), _PIECE):
        chars = np.frombuffer(text[at : at + _PIECE].lower().encode("utf-32-le"), np.uint32)
        kept = np.zeros(len(chars) + 2, np.uint32)
        kept[1:-1] = chars * _letters()[chars]
        border = kept == 0
        border[1:] &= kept[:-1] == 0
        border[0] = False
        kept = kept[~border]
        if len(kept) > 1:
            two = kept[:-1] * _STEP + kept[1:]
            three = two[:-1] * _STEP + kept[2:]
            found += [kept[kept > 0], two ^ np.uint32(1 << 30), three ^ np.uint32(1 << 31)]
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _tally(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams.sort()
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[first], np.diff(np.append(first, len(grams)))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(tallies: list) -> tuple[np.ndarray, np.ndarray]:
        grams, back = np.unique(np.concatenate([g for g, _ in tallies]), return_inverse=True)
        return grams, np.bincount(back, np.concatenate([n for _, n in tallies])).astype(np.int64)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, tallies in held.items():
            grams, n = merged(tallies)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                ["lang", "gram", "n"],
            )
        held.clear()

    for batch in batches:
        for part in blocks(batch):
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                texts.setdefault(lang, []).append(_ngrams(text))
            for lang, grams in texts.items():
                held[lang] = [merged([*held.get(lang, []), _tally(np.concatenate(grams))])]
            if sum(len(g) for tallies in held.values() for g, _ in tallies) > _HELD:
                yield from flush()
    yield from flush()
    release_memory()


def learn_profiles(labelled: DataFrame, depth: int = DEPTH, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The ``depth`` most frequent n-grams of each language, most frequent first."""
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInArrow(_count_by_language, "lang string, gram bigint, n bigint")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).filter(F.col("place") <= depth)
    profiles: dict[str, list[tuple[int, int]]] = {}
    for r in top.select("lang", "place", "gram").toLocalIterator():
        profiles.setdefault(r.lang, []).append((r.place, r.gram))
    return {k: np.array([g for _, g in sorted(v)], np.uint32) for k, v in sorted(profiles.items())}


def _nearest(profiles: dict[str, np.ndarray], depth: int, bounds: dict[str, float]):
    names = list(profiles)
    known = np.unique(np.concatenate([np.zeros(1, np.uint32), *profiles.values()]))
    ranks = np.full((len(known), max(1, len(names))), -1, np.int64)
    for k, grams in enumerate(profiles.values()):
        ranks[np.searchsorted(known, grams), k] = np.arange(len(grams))

    def identify(texts: pa.Array) -> list[pa.Array]:
        langs, scores = [], []
        for text in texts.to_pylist():
            grams, n = _tally(_ngrams(text or ""))
            if not len(grams) or not names:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            top = grams[np.argsort(-n, kind="stable")[:depth]]
            place = np.minimum(np.searchsorted(known, top), len(known) - 1)
            there = ranks[place]
            missing = (there < 0) | (known[place] != top)[:, None]
            away = np.where(missing, depth, np.abs(there - np.arange(len(top))[:, None])).sum(axis=0)
            best = int(np.argmin(away))
            score = 1.0 - float(away[best]) / (depth * len(top))
            langs.append(names[best] if score >= bounds.get(names[best], 0.0) else UNKNOWN)
            scores.append(score)
        return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

    return identify


def identify_language(
    docs: DataFrame,
    profiles: dict[str, np.ndarray],
    depth: int = DEPTH,
    text: str = "text",
    bounds: dict[str, float] | None = None,
) -> DataFrame:
    """Return ``row`` (all columns of ``docs``), ``lang_pred`` and ``score`` (1: the profile itself, 0: nothing in common).

    With ``bounds``, a text that scores below the bound of its nearest language is ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((profiles, bounds or {}))
    found = map_texts(docs, lambda: _nearest(shared.value[0], depth, shared.value[1]), "lang_pred string, score double", text)
    return found.select("row", "found.*")


def score_bounds(
    labelled: DataFrame, profiles: dict[str, np.ndarray], depth: int = DEPTH, text: str = "text", lang: str = "lang"
) -> dict[str, float]:
    """The lowest score that a text of each language can be expected to have, from all labelled documents."""
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    found = identify_language(rows, profiles, depth).filter("row.lang = lang_pred").groupBy("lang_pred")
    spread = found.agg(F.count("score").alias("n"), F.avg("score").alias("mean"), F.stddev_pop("score").alias("deviation"))
    return {r.lang_pred: r.mean - DEVIATIONS * r.deviation for r in spread.collect() if r.n >= LEAST_LABELLED}
