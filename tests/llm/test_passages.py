"""Passages, benchmark windows and text statistics against plain Python over all words."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rillet.llm import decontamination, passage_dedup, quality
from tests.llm.texts import DOCS, random_docs

PRINTED = re.compile("[^ \t-\r]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_passages_that_start_earlier_are_removed(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "BLOCK_BYTES", 4000)
    docs = random_docs(150, vocabulary=8) + [(9001, "a b c d e f g h " * 9), (9002, "Z " * 70)]
    seen, expected = set(), {}
    for doc_id, text in sorted(docs):
        words = PRINTED.findall(text or "")
        gone = set()
        for i in range(len(words) - 7):
            window = tuple(words[i : i + 8])
            if window in seen:
                gone |= set(range(i, i + 8))
            seen.add(window)
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = passage_dedup.remove_repeated_passages(spark.createDataFrame(docs, DOCS).repartition(4), width=8)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.select("row.doc_id", "*").collect()}
    assert got == expected
    assert sum(n for _, n, _ in expected.values()) > 100


def test_benchmark_windows_are_found_and_large_benchmarks_are_split(spark):
    docs = random_docs(120, vocabulary=6)
    items = [(i, text) for i, (_, text) in enumerate(random_docs(14, vocabulary=6, longest=9, seed=5))]
    items += [(3, items[3][1]), (None, "w1 w2 w0 w1"), (77, "never seen words")]
    windows = {}
    for item, text in items:
        words = ALNUM.findall(_lower(text))
        n = min(5, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).update([] if item is None else [str(item)])
    expected = {}
    for doc_id, text in docs:
        words, hit, ids = ALNUM.findall(_lower(text)), set(), set()
        for window, own in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= own
        expected[doc_id] = (len(words), len(hit), sorted(ids))
    tables = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    for most in (10**6, 2000):
        found = decontamination.find_benchmark(*tables, window=5, most_chars=most)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.select("row.doc_id", "*").collect()}
        assert got == expected
    assert any(n for _, n, _ in expected.values())


def test_text_statistics_match_a_count_by_hand(spark):
    docs = random_docs(100, vocabulary=5) + [(9001, "é # a\né # a\n\n \n |a|\n \n　x 𝒳"), (9002, "a b c\na b c\nb c")]
    found = quality.text_statistics(spark.createDataFrame(docs, DOCS))
    for r in found.select("row.*", *quality.COUNTS).collect():
        words = PRINTED.findall(r.text or "")
        grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if grams[tuple(words[i : i + 3])] > 1}
        lines = [x for x in (r.text or "").split("\n") if PRINTED.search(x)]
        assert r[2:] == (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", r.text or "")),
            len(lines),
            len(lines) - len(set(lines)),
            len(covered),
        ), r.text


def test_outliers_are_judged_within_their_group(spark):
    # Made-up documents of two sources with word lengths that are usual in one and odd in the other.
    rows = [(i, "l", "s" if i % 3 else None, " ".join(("ab" if i % 3 else "abcdefgh") + str(k % 7 + i % 5) for k in range(90 + i % 40))) for i in range(900)]
    rows += [(1000, "l", "s", "abcdefghijklmnop " * 100), (1001, "l", "tiny", "abc " * 100), (1002, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, text string")
    stats = quality.text_statistics(docs).select("row.*", *quality.COUNTS)
    found = quality.reject_outliers(stats, ["lang", "source"])
    # The text without words is judged by the whole corpus, where it is far from all others.
    assert {r.doc_id for r in found.filter("outlier").collect()} == {1000, 1002}
    assert found.filter("distance is null").isEmpty()
    assert quality.reject_outliers(stats.limit(0), ["lang", "source"]).count() == 0


def _distances(rows: np.ndarray, own: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Squared distances of ``own`` from the estimate over ``rows``, one step at a time."""

    def middle(x):
        return np.sort(x, axis=0)[(len(x) + 1) // 2 - 1]

    centre = middle(rows)
    inverse = np.linalg.inv(np.diag((1.4826 * middle(np.abs(rows - centre))) ** 2 + floors**2))
    for _ in range(4):
        far = np.einsum("ni,ij,nj->n", rows - centre, inverse, rows - centre)
        core = rows[far <= np.sort(far)[math.ceil(0.75 * len(far)) - 1]]
        centre = core.mean(axis=0)
        inverse = np.linalg.inv(1.6 * np.cov(core.T, bias=True) + np.diag(floors**2))
    return np.einsum("ni,ij,nj->n", own - centre, inverse, own - centre)


def test_outlier_verdicts_match_estimates_by_hand(spark):
    """A large source, a small one, a small language, and rows without either: each has its estimate."""
    rng = np.random.default_rng(3)
    groups = [("a", "x")] * 150 + [("a", "y")] * 20 + [("b", "x")] * 30 + [(None, None)] * 5
    values = rng.normal(size=(len(groups), 2)) * [1, 3] + [[len(g[0] or ""), len(g[1] or "")] for g in groups]
    values[::40] += 25
    table = spark.createDataFrame([(i, *g, *map(float, v)) for i, (g, v) in enumerate(zip(groups, values))], "id int, lang string, source string, u double, v double")
    found = quality.reject_outliers(table, ["lang", "source"], {"u": 0.1, "v": 0.1}).collect()
    large, language = np.array([g == ("a", "x") for g in groups]), np.array([g[0] == "a" for g in groups])
    floors = np.array([0.1, 0.1])
    want = np.where(
        large,
        _distances(values[large], values, floors),
        np.where(language, _distances(values[language], values, floors), _distances(values, values, floors)),
    )
    got = np.array([r.distance for r in sorted(found)])
    assert np.allclose(got, want) and [r.outlier for r in sorted(found)] == list(want > 40) and 3 <= sum(want > 40) < 20


def test_repeated_rows_and_null_ids_keep_their_words(spark):
    """A row stored twice is one document; documents without an id stay whole and aren't earlier than others."""
    passage = " ".join(f"w{i}" for i in range(40))
    docs = [(5, passage), (5, passage), (7, f"own {passage}"), (None, passage), (None, f"x {passage}")]
    for parts in (1, 4):
        found = passage_dedup.remove_repeated_passages(spark.createDataFrame(docs, DOCS).repartition(parts))
        got = sorted((r.row.doc_id or 0, r.n_words, r.n_removed) for r in found.collect())
        assert got == [(0, 40, 0), (0, 41, 0), (5, 40, 0), (5, 40, 0), (7, 41, 40)]


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "kept", 5)], "doc_id bigint, text string, row string, n_words int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.collect() == docs.collect()
    assert passage_dedup.remove_repeated_passages(docs).select("row.*").collect() == docs.collect()
    none = docs.filter(F.lit(False))
    assert passage_dedup.remove_repeated_passages(none).count() == 0
    assert decontamination.find_benchmark(none, items).count() == 0
