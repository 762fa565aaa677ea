"""Token counts against the tokenizer library, and ranked search against scoring one pair at a time."""

import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from rillet.llm import lexical_search, queries, token_counts
from tests.conftest import data_dir
from tests.llm.texts import DOCS, random_docs

# Made up for the tests: letters whose case or accents change, signs, and pieces of control strings.
SIGNS = [*"abAÉéΣςß1²'<|> \n\t…_漢😀́ \x00", "'RE", "<|endoftext|>", "<|startoftext|>"]


def odd_texts(n: int) -> list[str | None]:
    rng = random.Random(5)
    long_words = ["x" * 3000, "ab" * 1500 + "a", "漢字仮名" * 900, "".join(rng.choices("abcdefgh", k=4000))]
    return [None, "", " ", *long_words, *("".join(rng.choices(SIGNS, k=rng.randrange(40))) for _ in range(n))]


def library_count(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_token_counts_equal_the_library(spark):
    texts = odd_texts(2000)
    # Repeated and null ids, and columns with the names of results.
    rows = [(i % 50 or None, t, "n", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string, row bigint")
    counted = {r.row.row: r.n_tokens for r in token_counts.count_tokens(docs).collect()}
    assert [counted[i] for i in range(len(texts))] == library_count(texts)
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


def test_token_count_query(spark, small_dir):
    rows = queries.document_token_counts(spark, small_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    counts = dict(zip(texts, library_count(list(texts.values())), strict=True))
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        i: (len((t or "").encode()), counts[i], counts[i] > 2048) for i, t in texts.items()
    }


def test_vocabulary_without_word_ends_is_refused():
    with pytest.raises((ValueError, KeyError)):
        token_counts.WordVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def ranked(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    """Score every item against every document."""
    own = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [c.total() for _, c in own]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(t for _, c in own for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, asked in wanted.items():
        scores = []
        for (doc, counts), n in zip(own, sizes, strict=True):
            score = 0
            for t in asked & set(counts):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 8 * (10 + 90 * n * n_docs // n_terms)))
            if score:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return out


def key(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0], r[1]))


@pytest.mark.parametrize("block", [lexical_search.BLOCK_TERMS, 40])
def test_search_equals_scoring_each_pair(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    docs = random_docs(400, vocabulary=60)
    docs += docs[10:40] + [(None, "w1 w2 w3 É1"), (None, "w1 w2 w3 É1")]
    items = [(i, t) for i, t in enumerate(t for _, t in random_docs(40, vocabulary=60, longest=12, seed=2))]
    items += [(3, "w5 w6"), (None, "w7"), (None, "W8 w7"), (99, "nowhere")]
    found = lexical_search.search(
        spark.createDataFrame(docs, DOCS).repartition(7).selectExpr("*", "1 AS score", "2 AS item"),
        spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "'x' AS doc_id"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert key(found.collect()) == key(ranked(docs, items))


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs.selectExpr("doc_id", "string(null) AS text"), items).count() == 0


def test_shared_sums_are_made_once():
    items = [[0, 1, 2, 3], [0, 1, 2, 4], [0, 1, 2], [5]]
    shared = lexical_search.share_terms(items)
    assert shared.group[0] == shared.group[1] == shared.group[2] and shared.n_groups == 4
    many = [sorted(random.Random(i).sample(range(60), 25)) for i in range(50)]
    shared = lexical_search.share_terms(many)
    assert len(shared.sums) + sum(map(len, shared.parts)) < sum(map(len, many))


def test_search_query(spark):
    folder = data_dir("sf0.001")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert key(queries.documents_for_benchmark(spark, folder).collect()) == key(ranked(docs, items))
