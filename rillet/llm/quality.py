"""Reject documents whose text statistics are far from their language and source.

Each whole text gives a vector of transformed statistics. For every language
and source a minimum-covariance-determinant (MCD) estimate of location and
spread is fitted to all of its documents: concentration steps start from
medians and absolute deviations, and each refits mean and covariance on the
``core`` share of rows that are nearest so far. A document is rejected when its
squared Mahalanobis distance exceeds ``cutoff``.

The steps are aggregates with partial sums over a narrow statistics table, and the
few numbers of each group are sent to the rows, so a source with a third of all
documents is no task's burden. Documents of a group with fewer than ``least``
are judged by the estimate over their whole language, and those of a language that
is as small by the one over the whole corpus. Variances have a
floor per statistic, so that one that is nearly constant in a group (no repeated
lines at all, say) doesn't reject every document that differs a little.

Words are runs of anything but ASCII white space. Null and empty texts have no
words and fail the base rules. Null languages and sources form groups of their
own. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.joins import sendable
from rillet.llm.textmap import map_texts
from rillet.llm.words import PRINTED, mix, split_words
from rillet.session import ensure_checkpoint_dir

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

_LINE = np.ones(256, dtype=bool)
_LINE[ord("\n")] = False
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

# Transformed statistics and the smallest standard deviation that each may have.
VECTOR = {
    "ln(n_words + 1)": 0.5,
    "ln(word_chars / greatest(n_words, 1) + 1)": 0.05,
    "sqrt(n_symbols / greatest(word_chars, 1))": 0.03,
    "sqrt(n_dup_lines / greatest(n_lines, 1))": 0.15,
    "sqrt(n_repeat_words / greatest(n_words, 1))": 0.15,
}


# The group of all documents; the others are JSON objects.
CORPUS = "all"


def _repeats(keys: np.ndarray) -> np.ndarray:
    """True where a value stands twice or more."""
    _, back, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[back] > 1


def _count(texts: pa.Array) -> list[pa.Array]:
    words, lines = split_words(texts, PRINTED), split_words(texts, _LINE)
    n = len(texts)

    def per_text(flags: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner[flags], minlength=n)

    # Code points are bytes that don't continue a character.
    sums = np.zeros(len(words.data) + 1, dtype=np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=sums[1:])
    owner = words.text_of()
    chars = np.zeros(len(owner) + 1, dtype=np.int64)
    np.cumsum(sums[words.end] - sums[words.start], out=chars[1:])
    np.cumsum(_SYMBOL[words.data], out=sums[1:])
    symbols = np.zeros(len(owner) + 1, dtype=np.int64)
    np.cumsum(sums[words.end] - sums[words.start], out=symbols[1:])

    grams, at = words.ngrams(3)
    again = at[_repeats(mix(grams ^ owner[at].astype(np.uint64)))] if len(at) else at
    covered = np.zeros(len(owner), dtype=bool)
    for k in range(3):
        covered[again + k] = True

    line_owner = lines.text_of()
    has_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    own = line_owner[has_word]
    _, first = np.unique(mix(lines.hash[has_word] ^ own.astype(np.uint64)), return_index=True)
    n_lines = np.bincount(own, minlength=n)
    columns = [
        words.counts,
        np.diff(chars[words.first]),
        np.diff(symbols[words.first]),
        n_lines,
        n_lines - np.bincount(own[first], minlength=n),
        per_text(covered, owner),
    ]
    return [pa.array(c.astype(np.int64)) for c in columns]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns of ``docs`` in ``row`` and the counts of each whole text."""
    return map_texts(docs, lambda: _count, ", ".join(f"{c} bigint" for c in COUNTS), text).select("row", "found.*")


def fails_base_rules():
    """Fewer than 50 words, or over half of them in repeated three-word phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _precision(floors: list[float], scale: float):
    """Invert each group's covariance, with the variance floors added on its diagonal."""

    def invert(cov: pd.Series) -> pd.Series:
        d = len(floors)
        spread = [scale * np.asarray(c, float).reshape(d, d) + np.diag(np.square(floors)) for c in cov]
        return pd.Series([np.linalg.inv(s).ravel().tolist() for s in spread])

    return F.pandas_udf(invert, "array<double>")


def _distance(n: int):
    def x(i: int):
        return F.col(f"x{i}") - F.col("centre")[i]

    return sum(
        (F.col("precision")[i * n + j] * x(i) * x(j) * (1 if i == j else 2) for i in range(n) for j in range(i, n)),
        F.lit(0.0),
    )


def reject_outliers(
    stats: DataFrame,
    groups: list[str],
    vector: dict | None = None,
    core: float = 0.75,
    cutoff: float = 40.0,
    steps: int = 4,
    least: int = 100,
) -> DataFrame:
    """Add ``distance`` (squared) and ``outlier`` to rows with text counts.

    ``groups`` are one or more columns from the broadest to the finest (language,
    then source). ``vector`` maps SQL expressions to their smallest deviation. For a
    normal core, squared distances above 40 with five statistics are expected
    for about one document in five million.
    """
    spark, vector = stats.sparkSession, vector or VECTOR
    ensure_checkpoint_dir(spark)
    n = len(vector)
    xs = [f"x{i}" for i in range(n)]

    def key(cols: list[str]):
        return F.to_json(F.struct(*(F.col(c).alias(f"k{i}") for i, c in enumerate(cols))), {"ignoreNullFields": "false"})

    rows = stats.select("*", key(groups).alias("fine"), key(groups[:1]).alias("broad"))
    rows = rows.select("*", *(F.expr(e).alias(x) for x, e in zip(xs, vector, strict=True))).checkpoint()
    sizes = rows.groupBy("fine", "broad").count()
    broad = sizes.groupBy("broad").agg(F.sum("count").alias("in_broad"), F.min("count").alias("smallest"))
    sizes = sizes.join(broad, "broad").checkpoint()
    small, small_broad = F.col("count") < least, F.col("in_broad") < least
    judge = F.when(~small, F.col("fine")).when(~small_broad, F.col("broad")).otherwise(CORPUS)
    of = sizes.select("fine", judge.alias("group")).checkpoint()
    # An estimate takes in all documents of its group, language or corpus, also those with one of their own.
    corpus = F.lit(not sizes.filter(small_broad).isEmpty())
    taken = F.array(F.when(~small, F.col("fine")), F.when(~small_broad & (F.col("smallest") < least), F.col("broad")), F.when(corpus, CORPUS))
    estimates = sizes.select("fine", F.explode(F.array_compact(taken)).alias("group")).checkpoint()
    judged = rows.join(sendable(estimates), "fine").select("group", *xs)

    floors = list(vector.values())
    centre = judged.groupBy("group").agg(F.array(*(F.percentile_approx(x, 0.5, 1000) for x in xs)).alias("centre"))
    spread = judged.join(sendable(centre.checkpoint()), "group").groupBy("group", "centre")
    spread = spread.agg(*(F.percentile_approx(F.abs(F.col(x) - F.col("centre")[i]), 0.5, 1000).alias(x) for i, x in enumerate(xs)))
    cells = [F.pow(1.4826 * F.col(xs[i]), F.lit(2)) if i == j else F.lit(0.0) for i in range(n) for j in range(n)]
    model = spread.select("group", "centre", _precision(floors, 1.0)(F.array(*cells)).alias("precision")).checkpoint()
    for _ in range(steps):
        near = judged.join(sendable(model), "group").select("group", *xs, _distance(n).alias("distance"))
        edge = near.groupBy("group").agg(F.percentile_approx("distance", core, 1000).alias("edge"))
        kept = near.join(sendable(edge.checkpoint()), "group").filter("distance <= edge")
        pairs = [F.covar_pop(a, b) for a in xs for b in xs]
        fit = kept.groupBy("group").agg(F.array(*(F.avg(x) for x in xs)).alias("centre"), F.array(*pairs).alias("cov"))
        # The core of a normal sample spreads less than the whole; 1.6 restores five dimensions at 0.75.
        model = fit.select("group", "centre", _precision(floors, 1.6)(F.col("cov")).alias("precision")).checkpoint()
    fits = sendable(of.join(model, "group").checkpoint())
    scored = rows.join(fits, "fine", "left").withColumn("distance", _distance(n))
    return scored.select(*stats.columns, "distance", F.coalesce(F.col("distance") > cutoff, F.lit(False)).alias("outlier"))
