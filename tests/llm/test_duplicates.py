"""Near-duplicate documents and lines against comparisons of all pairs."""

import re
from collections import Counter

from rillet.llm import line_dedup, near_duplicates
from tests.llm.texts import DOCS, random_docs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_links_and_classes_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 7)
    docs = random_docs(160, vocabulary=40, longest=120)
    # One hot group: made-up copies that differ in a word each.
    base = [f"b{i}" for i in range(90)]
    docs += [(5000 + i, " ".join([*base[:i], "edited", *base[i + 1 :]])) for i in range(40)]
    sets = {d: _shingles(t) for d, t in docs}
    distinct = {s: min(d for d in sets if sets[d] == s) for s in sets.values() if s}
    links = {s: [o for o in distinct if o != s and len(s & o) >= 0.8 * len(s | o)] for s in distinct}
    classes = {s: d for s, d in distinct.items()}
    for _ in distinct:
        classes = {s: min([classes[s], *(classes[o] for o in links[s])]) for s in distinct}
    expected = {d: (classes[s], distinct[s], len(links[s])) if s else (d, d, 0) for d, s in sets.items()}
    table = spark.createDataFrame(docs, DOCS)
    got = {r.doc_id: (r.class_id, r.copy_of, r.n_links) for r in near_duplicates.near_duplicates(table).collect()}
    assert got == expected
    kept = near_duplicates.drop_near_duplicates(table)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, (c, _, _) in expected.items() if c == d)
    assert near_duplicates.near_duplicates(table.limit(0)).count() == 0


def test_one_row_stays_of_repeated_rows_and_missing_ids(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(40)) for k in "abc")
    near = a + " more"
    docs = [(None, a), (5, a), (5, a), (3, near), (7, a), (None, b), (None, b), (None, b + " more"), (5, c), (9, c)]
    docs += [(None, None), (None, "--"), (4, None), (4, None)]
    table = spark.createDataFrame(docs, DOCS)
    found = near_duplicates.near_duplicates(table).collect()
    assert len(found) == len(docs)
    assert Counter((r.doc_id, r.class_id, r.copy_of, r.n_links) for r in found) == Counter(
        {(None, 3, 5, 1): 1, (5, 3, 5, 1): 2, (3, 3, 3, 1): 1, (7, 3, 5, 1): 1, (None, None, None, 1): 3}
        | {(5, 5, 5, 0): 1, (9, 5, 5, 0): 1, (None, None, None, 0): 2, (4, 4, 4, 0): 2}
    )
    kept = Counter(map(tuple, near_duplicates.drop_near_duplicates(table).collect()))
    (unnamed,) = [row for row in kept if row in ((None, b), (None, b + " more"))]
    assert kept == Counter([(3, near), unnamed, (5, c), (None, None), (None, "--"), (4, None)])


def test_band_choice_reaches_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999)
    assert bands * rows <= near_duplicates.MOST_HASHES and 1 - (1 - 0.8**rows) ** bands >= 0.999


def _within_one(a, b):
    if a == b:
        return True
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_repeated_lines_match_all_pairs(spark):
    docs = random_docs(70, vocabulary=5, longest=60, seed=3)
    line = "the quick brown fox jumps over the lazy dog"
    docs += [(2000, line), (2001, f"{line} again"), (2002, line.replace("quick ", "")), (2003, line.upper()), (2004, "fox " + line + " x")]
    lines, expected = [], set()
    for doc_id, text in sorted(docs):
        for i, raw in enumerate((text or "").split("\n")):
            words = raw.lower().split()
            if words and any(w == words or min(len(w), len(words)) >= 4 and _within_one(w, words) for w in lines):
                expected.add((doc_id, i))
            if words:
                lines.append(words)
    table = spark.createDataFrame(docs, DOCS)
    assert {tuple(r) for r in line_dedup.repeated_lines(table, least_words=4).collect()} == expected
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table, least_words=4).collect()}
    for doc_id, text in docs:
        left = [x for i, x in enumerate((text or "").split("\n")) if (doc_id, i) not in expected]
        gone = any(d == doc_id for d, _ in expected)
        assert kept.get(doc_id, "gone") == ("gone" if gone and not "".join(left).strip() else text and "\n".join(left))
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0


def test_one_edit_in_very_long_lines(spark):
    words = [f"w{i}" for i in range(700)]
    lines = [words, [*words[:300], "new", *words[301:]], [*words[:128], *words[129:]], [*words[:640], "more", *words[640:]]]
    lines.append([*words[:200], "two", *words[201:500], "edits", *words[501:]])
    docs = spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(lines)], DOCS)
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == {1, 2, 3}
