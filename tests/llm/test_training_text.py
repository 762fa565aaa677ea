"""Packing, chat formatting, licences, languages and model scores."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rillet.llm import chat, language, license_scan, lm_scoring, packing
from tests.conftest import data_dir
from tests.llm.texts import DOCS, random_docs


def test_packs_hold_every_token_once(spark):
    docs = random_docs(80) + [(9001, " " * 60_000 + "x"), (9002, "<|endoftext|> 漢字\n\n\n  a" * 300)]
    pieces = packing.tokenized_pieces(spark.createDataFrame(docs, DOCS), capacity=256)
    rows = packing.pack(pieces, capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in docs:
        assert sum((ids for _, ids in sorted(by_doc[doc_id])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for own in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(own))]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack(pieces.limit(0)).count() == 0


def test_pack_plan_fills_sequences():
    lengths = random.Random(1).choices(range(1, 2049), [1 / n for n in range(1, 2049)], k=5000)
    placed = packing.plan_packs(Counter(lengths), 2048)
    filled = defaultdict(int)
    for length, _, count, first, offset in placed:
        for k in range(first, first + count):
            assert filled[k] == offset
            filled[k] += length
    assert max(filled.values()) <= 2048 and sum(filled.values()) > 0.97 * 2048 * len(filled)


def test_pieces_of_one_length_share_sequences():
    varied = Counter(random.Random(2).choices(range(1, 2049), [1 / n for n in range(1, 2049)], k=10_000))
    for histogram, least in (({301: 5000}, 834), ({1: 5000}, 3), ({2048: 7}, 7), (varied + Counter({301: 5000}), None)):
        filled, ranks = Counter(), Counter()
        for length, rank, count, first, offset in packing.plan_packs(histogram, 2048):
            assert rank == ranks[length]
            ranks[length] += count
            for k in range(first, first + count):
                assert filled[k] == offset
                filled[k] += length
        assert ranks == histogram and max(filled.values()) <= 2048
        assert len(filled) == least if least else sum(filled.values()) > 0.97 * 2048 * len(filled)


def test_conversations_can_be_read_back(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEGMENT", 3)
    # Made-up chat turns, some of which imitate the template.
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", r"<\|x|> <\\| \n", None, "", "a" * 3000, "é" * 40]
    turns = [(c, t, ("system", "user", "assistant")[1 + t % 2 if t else 0], f"{odd[(c + t) % 6] or ''} {t}") for c in range(8) for t in range(3 * c * c)]
    turns += [(50, None, None, None), (50, 1, "a\\\nb<|", "x"), (50, 1, "a\\\nb<|", "x"), (None, 0, "assistant", "lone")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.format_conversations(table, budget=120, history=40).orderBy("conv_id", "part", "window").collect()
    read, learnt = defaultdict(list), defaultdict(list)
    for w in windows:
        own = chat.parse_turns(w.formatted[w.fresh_from :])
        read[w.conv_id] += own
        learnt[w.conv_id] += [chat.unescape(w.formatted[s.start : s.end]) for s in w.loss_spans]
        assert w.n_tokens <= 120 or len(own) == 1
        repeated = chat.parse_turns(w.formatted[: w.fresh_from])
        if repeated or w.part or w.window:
            assert w.formatted.startswith("<|im_start|>system\n")
    expected = defaultdict(list)
    for conv, _, role, text in sorted(turns, key=lambda t: (t[0] is None, t[0], t[1] is not None, t[1])):
        expected[conv].append((role or "", text or ""))
    assert read == expected
    assert {c: t for c, t in learnt.items() if t} == {
        c: own for c, t in expected.items() if (own := [text for role, text in t if role == "assistant"])
    }
    assert max(w.part for w in windows) > 2
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_licence_places(spark):
    docs = [
        (1, "Released under the MIT License. under-the mit  license"),
        (2, "APACHE license, Version 2.0; cc by nc / CC-BY-NC"),
        (3, "under the GNU General Public License, version 3"),
        (4, "mit dem apache und cc by"), (5, None), (6, ""), (7, "cc by nc"),
        (8, "Permission is hereby granted, free of charge, to any person obtaining a copy of the program"),
    ]
    found = license_scan.find_licenses(spark.createDataFrame(docs, DOCS)).select("row.*", "n_words", "places").collect()
    places = {r.doc_id: sorted((p.label, p.start) for p in r.places) for r in found}
    assert places == {
        1: [("mit", 1), ("mit", 5)], 2: [("apache-2", 0), ("cc-by-nc", 5), ("cc-by-nc", 8)],
        3: [("gpl-3", 0)], 4: [], 5: [], 6: [], 7: [("cc-by-nc", 0)], 8: [("mit", 0)],
    }
    assert [r.n_words for r in found] == [len(re.findall(r"[A-Za-z0-9]+", t or "")) for _, t in docs]


def test_gpl_titles_and_headers(spark):
    header = (
        "/* This program is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {} Public License"
        " as published by\n * the Free Software Foundation{} version {}"
    )
    docs = [
        (1, "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n"),
        (2, "\t\t    GNU GENERAL PUBLIC LICENSE\n\t\t       Version 2, June 1991\n"),
        (3, header.format(":", "General", ", either", "3 of the License, or\n * (at your option) any later version.")),
        (4, header.format(";", "General", "; either", "2 of the License, or\n * (at your option) any later version.")),
        (5, header.format(";", "General", ";", "2 of the License.")),
        (6, "it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
        (7, header.format(":", "Lesser General", ", either", "3 of the License, or\n * (at your option) any later version.")),
        (8, header.format(":", "Affero General", ", either", "3 of the License, or\n * (at your option) any later version.")),
    ]
    found = license_scan.find_licenses(spark.createDataFrame(docs, DOCS)).select("row.doc_id", "places.label").collect()
    assert {r.doc_id: r.label for r in found} == {
        1: ["gpl-3"], 2: ["gpl-2"], 3: ["gpl-3"], 4: ["gpl-2"], 5: ["gpl-2"], 6: ["gpl-2"], 7: ["lgpl"], 8: [],
    }


def test_licence_index_equals_search_at_every_word(spark):
    rng = random.Random(5)
    vocabulary = list("abcdef")
    rows = [(f"l{k}", " ".join(rng.choices(vocabulary, k=rng.randint(3, 9)))) for k in range(300)]
    table = spark.createDataFrame([*rows, rows[0], ("none", None), (None, "a b c")], "label string, text string")
    table = table.selectExpr("*", "substring_index(text, ' ', 3) key", "0.6D least")
    templates = license_scan.templates_from(table)
    assert {(t.label, t.text) for t in templates} == set(rows)

    docs = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for k in range(40)]
    docs = [*docs, docs[0], (None, None)]
    table = spark.createDataFrame(docs, DOCS)
    found = license_scan.find_licenses(table, notices=templates).select("row.*", "places").collect()

    def expected(text):
        words = (text or "").split()
        for t in templates:
            for start in range(len(words)):
                same = sum(a == b for a, b in zip(words[start:], t.words))
                if words[start : start + 3] == t.words[:3] and same / len(t.words) >= 0.6:
                    yield t.label, start, round(same / len(t.words), 9)

    assert len(found) == len(docs)
    for row in found:
        assert sorted((p.label, p.start, round(p.score, 9)) for p in row.places) == sorted(expected(row.text))
    assert license_scan.find_licenses(table.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(docs.filter("doc_id % 4 != 0"))
    found = language.identify_language(docs.filter("doc_id % 4 = 0"), profiles).select("row.lang", "lang_pred")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !?"), (4, "und der die " * 200_000)], DOCS)
    assert [r.lang_pred for r in language.identify_language(odd, profiles).collect()] == ["und", "und", "und", "de"]
    assert language.identify_language(odd, {}).select("lang_pred").distinct().collect()[0][0] == "und"


def test_documents_in_unknown_languages_are_dropped(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text", "lang")
    # Made-up documents: two in languages without labels, one without letters.
    odd = [
        (-1, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem. " * 5, None),
        (-2, "Все люди рождаются свободными и равными в своем достоинстве и правах.", None),
        (-3, "12 34", None),
    ]
    both = docs.union(spark.createDataFrame(odd, docs.schema))
    kept = corpus_pipeline.keep_known_languages(spark, both, "")
    assert sorted(kept.collect()) == sorted(docs.collect())
    unlabelled = both.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.filter("doc_id < 0").count() == 2 and kept.count() == docs.count() + 2


def test_texts_like_the_target_score_lower(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 4000)
    # Made-up texts of two topics; only some of the first topic are labelled.
    def topic(i, word):
        return " ".join(f"{word}{k}" for k in random.Random(i).choices(range(30), k=60))

    docs = [(i, topic(i, "good" if i % 2 else "bad")) for i in range(1, 200)] + [(900, None), (901, "--")]
    table = spark.createDataFrame(docs, DOCS)
    scored = lm_scoring.score_documents(table, table.filter("doc_id % 4 = 1 and doc_id < 200").select("doc_id"))
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert max(s for d, s in scores.items() if d % 2 and d < 200) < min(s for d, s in scores.items() if not d % 2 and d < 200)
    assert scores[900] is None and scores[901] is None
    assert lm_scoring.score_documents(table, table.limit(0)).filter(F.col("score").isNotNull()).count() == 0


def test_scores_match_a_plain_count_of_words_and_pairs():
    trained, scored = random_docs(60), [(0, "w1 w2 never w2 seen seen"), *random_docs(30, seed=4)]
    n, good = Counter(), Counter()
    for i, text in trained:
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        for counts in (n, good) if i % 3 == 0 else (n,):
            counts.update([*words, *zip(words, words[1:], strict=False)])
            counts[None] += len(words)

    def loss(words, i):
        word, pair, before = words[i], tuple(words[i - 1 : i + 1]), words[i - 1]
        common = (n[word] or 0.5) / (n[None] + 0.5)
        usual = (n[pair] + 20 * common) / (n[before] + 20) if i else common
        wanted = (good[word] + 1000 * common) / (good[None] + 1000)
        if i:
            wanted = (good[pair] + 10 * (usual + wanted)) / (good[before] + 20)
        return np.log(usual) - np.log(wanted)

    def block(k, docs):
        ids, texts = zip(*docs, strict=True)
        good = [k == 1 and i % 3 == 0 for i in ids]
        return pa.table({"doc_id": ids, "block": [k] * len(ids), "text": pa.array(texts, pa.string()), "target": good})

    texts = [text for _, text in scored]
    sent = pa.concat_tables(lm_scoring._count(1)(block(k, docs)) for k, docs in ((1, trained), (2, scored)))
    answers = lm_scoring._other_fold(sent)
    found = lm_scoring._score(block(2, scored), answers.filter(pc.field("block") == 2))
    for text, score in zip(texts, found["score"].to_pylist(), strict=True):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        assert score is None if not words else abs(score - np.mean([loss(words, i) for i in range(len(words))])) < 1e-9
