"""Corpus operators against brute-force versions, on small made-up rows with odd cases."""

from __future__ import annotations

import re
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from sparkboard.llm import (decontaminate, hamming_search, language_id, licenses, mixing, pii, simhash, token_counts,
                            toxicity, url_filter)

DOCS = "doc_id long, text string, lang string, source string, code string"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven grey geese cross a frozen lake at dawn"


def documents(spark, texts, **columns):
    """Rows with a column that clashes with the operators' own names."""
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_close_groups_match_brute_force():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([base] + [base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(9)]))
    found, label = simhash.close_groups(codes, 4)
    near = np.bitwise_count(found[:, None] ^ found) <= 4
    expected = np.arange(len(found))
    while not np.array_equal(expected, low := np.where(near, expected, len(found)).min(axis=1)):
        expected = low
    assert np.array_equal(label, expected)


def test_near_duplicates_keep_one_of_each_group(spark):
    docs = documents(spark, [PASSAGE, PASSAGE.upper(), None, "", "alone here", "Other words stand in this one"])
    docs = docs.unionByName(docs.where("doc_id = 0"))
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(0, 0), (1, 0), (2, 2), (3, 2), (4, 4), (5, 5)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, 5]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_columns_may_have_any_name(spark):
    docs = documents(spark, [PASSAGE, PASSAGE, "alone here"]).selectExpr("*", *[f"1 as {c}" for c in (
        "number", "fingerprint", "row", "root", "kept_id", "component_id")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_different_texts_under_one_id_are_kept(spark):
    other = "Other words stand in this one"
    docs = documents(spark, [PASSAGE, other, PASSAGE.upper(), PASSAGE, "alone here"]).withColumn(
        "doc_id", F.when(F.col("doc_id") == 1, 0).when(F.col("doc_id") == 3, 0).otherwise(F.col("doc_id")))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(0, other), (0, PASSAGE), (4, "alone here")]


def test_edited_passages_are_found(spark):
    benchmark = spark.createDataFrame([(7, PASSAGE), (8, None), (9, "")], "item_id long, text string")
    docs = documents(spark, [f"Intro. {PASSAGE.title()}! End", "x " * 50 + PASSAGE.replace("lazy", "lax").replace("grey", "gray"),
                             "the quick brown fox sleeps", None, ""])
    found = docs.select("doc_id", F.explode(decontaminate.leaks(F.col("text"), benchmark)).alias("l")).select("doc_id", "l.*")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(0, 7, 0), (1, 7, 3)]
    assert decontaminate.drop_leaks(docs, benchmark).count() == 3
    assert decontaminate.drop_leaks(docs, benchmark.limit(0)).count() == 5


def test_personal_data_is_found_and_redacted(spark):
    # Made-up addresses and numbers.
    docs = documents(spark, ["é a@b.example and 10.0.0.1, 999.1.1.1", "card 4111 1111 1111 1111 tel +1 (555) 010-9999.", None, ""])
    spans = {r.doc_id: r.s for r in pii.find_personal_data(docs).select("doc_id", pii.spelled(F.col("base")).alias("s")).collect()}
    assert spans == {0: "email:2:13,ip:18:26", 1: "card:5:24,phone:29:46", 2: "", 3: ""}
    clean = pii.redact(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [
        "é <EMAIL> and <IP>, 999.1.1.1", "card <CARD> tel <PHONE>.", None, ""]


def test_obfuscated_addresses_need_no_cue_word(spark):
    # Made-up addresses and numbers.
    docs = documents(spark, ["Mail user@example.com now. " * 100] * 100 + ["Seen: jane [at] example [dot] com today. " * 100] * 10
                     + ["sizes 200 300 4000 fit"])
    assert [r.text for r in pii.redact(docs).where("doc_id >= 99").orderBy("doc_id").collect()] == [
        "Mail <EMAIL> now. " * 100, *["Seen: <EMAIL> today. " * 100] * 10, "sizes 200 300 4000 fit"]


def test_places_of_many_finds_match_python(spark):
    # Made-up addresses, more than one slice of them.
    text = " ".join(f"é{'x' * (i % 7)} u{i}@host{i % 13}.example," for i in range(1500))
    found = pii.find_personal_data(documents(spark, [text])).first().spans
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer(r"u\d+@host\d+\.example", text)]
    assert pii.redact(documents(spark, [text])).first().text == re.sub(r"u\d+@host\d+\.example", "<EMAIL>", text)


def test_a_labeler_that_contradicts_the_others_loses_its_say():
    # Three labelers agree; the fourth votes for half of what they reject and against half of what they take.
    votes = np.array([(v, v, v, w) for v in (1, -1) for w in (1, -1)] + [(-1, -1, 0, 1)])
    right, belief = pii.reliabilities(votes, np.array([500.0, 500, 500, 500, 20]))
    assert right[3] < 0.6 < 0.9 < min(right[:3])
    assert (belief > 0.5).tolist() == [True, True, False, False, False]


def test_candidates_are_judged_by_all_labelers(spark):
    # Made-up numbers and secrets.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = [f'token = "{key}" here', f"see commit {key} here", "Call (030) 555 0199 now", "call 200 300 400 kg of it", "sizes 200 300 4000 fit",
             "a-long-page-name-of-2024 is a slug", None, ""]
    docs = documents(spark, texts * 20)
    assert [r.text for r in pii.redact(docs).orderBy("doc_id").collect()][:8] == [
        'token = "<SECRET>" here', texts[1], "Call <PHONE> now", *texts[3:]]
    assert pii.redact(docs.limit(0)).count() == 0


def test_mix_reaches_its_targets(spark):
    texts = ["word " * (50 + 37 * i % 400) for i in range(60)] + [None, ""]
    rows = mixing.mix(documents(spark, texts, source=[["a", "b", None][i % 3] for i in range(62)])).toPandas()
    assert len(rows) == 62 and (rows.taken <= 2 * rows["size"]).all()
    assert (rows.groupby(["source_size", "target"]).taken.sum().reset_index().eval("abs(taken - target)") <= 1).all()
    assert rows.taken.sum() == pytest.approx(1.5 * rows["size"].sum(), abs=3)
    assert mixing.mix(documents(spark, texts).limit(0)).count() == 0


def test_every_stretch_of_the_mix_holds_the_sources_in_proportion(spark):
    texts = ["word " * (300 + 37 * i % 400) for i in range(240)]
    docs = documents(spark, texts, source=["abc"[i % 3] for i in range(240)])
    plan = mixing.plan_mix(docs)
    pieces = plan.pieces.join(plan.rows, "row").toPandas()
    assert (pieces.end_word <= pieces["size"]).all() and (pieces.first_word >= 0).all()
    slots = (pieces.doc_id % 3).groupby(pieces.slot).agg(["min", "max"]).sort_index()
    assert (slots["min"] == slots["max"]).all()
    served = slots["min"].to_numpy()
    for source in range(3):
        share = (served == source).mean()
        for at in range(0, len(served) - 60, 20):
            assert abs((served[at:at + 60] == source).sum() - 60 * share) <= 4
    rows = mixing.mix(docs, with_text=True).toPandas()
    assert rows.text.map(len).sum() == sum(map(len, texts))
    assert ((rows.taken > 0) == rows.first_slot.notna()).all()
    assert len(set(rows.sort_values("first_slot").doc_id[:12] % 3)) == 3


def test_the_slots_of_the_mix_are_not_broadcast(spark):
    pieces = mixing.plan_mix(documents(spark, ["word " * 300] * 9)).pieces
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[place#\d+, block#\d+L?\]", plan)


def test_toxic_words_of_a_rare_language_count(spark):
    # Invented insults stand for toxic language; many frequent words compete with the rare one.
    texts = [f"Line {i} is here." + (" " + " ".join(f"zor{chr(97 + j // 20)}{chr(97 + j % 20)}" for j in range(300)) if i % 4 == 0 else "")
             for i in range(400)] + ["Это грубиян." if i % 2 else "Это дом." for i in range(24)]
    docs = documents(spark, texts)
    toxic = F.col("text").contains("zor") | F.col("text").contains("груб")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", toxic.cast("int").alias("toxic")))
    assert model.judge("Он грубиян.")[0] >= 0.5 > model.judge("Он дом.")[0]


def test_toxic_words_are_learned_from_document_labels(spark):
    # Invented insults stand for toxic language.
    texts = [f"Plain line {i}. Another one." + (" You are a zorgle today." if i % 3 == 0 else "") for i in range(90)] + [None]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")).where("doc_id < 60")
    model = toxicity.fit_toxicity(docs, labels)
    assert [model.judge(t)[0] >= 0.5 for t in texts[60:]] == [i % 3 == 0 for i in range(60, 90)] + [False]
    start, end, _ = max(model.judge(texts[0])[1], key=lambda s: s[2])
    assert "zorgle" in texts[0][start:end]
    assert toxicity.fit_toxicity(docs, labels.limit(0)).judge("zorgle") == (0.0, [])


def test_languages_of_new_texts(spark):
    english, german = "the thing that they think is with them ", "der schnee ist nicht schwer und die nacht "
    docs = documents(spark, [english * 5, german * 5, None, "12 34"], lang=["en", "de", "en", None])
    model = language_id.fit_languages(docs)
    asked = documents(spark, ["they think that", "die schwere nacht", None, "", "123"])
    assert [r.lang_pred for r in language_id.identify(asked, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    assert language_id.fit_languages(docs.limit(0)) is None


def test_close_languages_and_a_rare_one(spark):
    russian, ukrainian = "это был хороший день и мы пошли домой ", "це був гарний день і ми пішли додому "
    docs = documents(spark, [russian * 50] * 20 + [ukrainian * 2, "the day was good and we went home " * 200],
                     lang=["ru"] * 20 + ["uk", "en"])
    model = language_id.fit_languages(docs, max_contexts=40)
    assert [model.predict(t)[0] for t in ("хороший день", "гарний день", "good day", "пішли", "пошли")] == ["ru", "uk", "en", "uk", "ru"]


def test_code_lengths_are_those_of_a_probability(spark):
    model = language_id.fit_languages(documents(spark, ["abracadabra " * 3, "банан"], lang=["a", "b"]))
    for context in (b"abr", b"\xd0\xb0\xd0", b"zzz", b"  a"):
        codes = np.uint32(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint32)
        bits = np.zeros((256, 2))
        for at, part in language_id.code_lengths(model.levels, codes):
            bits[at] += part
        assert np.exp2(-bits).sum(axis=0) == pytest.approx([1, 1], abs=1e-3)


def test_license_places(spark):
    docs = documents(spark, ["All rights reserved. ALL RIGHTS, reserved", "Released under the MIT License.", None, "rights reserved"])
    rows = [(r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert rows == [(6, 2, 0, 3, "reserved"), (5, 0, None, None, "mit"), (0, 0, None, None, ""), (2, 0, None, None, "")]


def test_license_notices_with_added_words(spark):
    docs = documents(spark, ["Licensed under the terms of the Apache License, Version 2.0", "Released under the terms of the MIT License.",
                             "Released under the terms and conditions of the MIT License", "MIT License: the MIT was released under the",
                             "Released under the rule that nobody here may ever use the MIT License"])
    rows = [(r.labels, r.score) for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert rows == [("apache", 1.0), ("mit", 1.0), ("mit", 1.0), ("", 0.5), ("", 0.5)]


def test_url_rules(spark):
    urls = ["http://Example.ORG/es/1", "http://a.example.org/x", "https://b.com/de/1?q=1", "no scheme", None, "http://x.com/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert rows[0] == ("example.org", "/es/1", "example.org/es/", "block")
    assert rows[1][2:] == ("org/", "allow") and rows[2][2:] == ("com/de/", "block") and rows[5][2:] == ("com/fr/", "allow")
    assert rows[3][:3] == rows[4][:3] == ("", "", None)


def test_nearest_codes_match_brute_force():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    query, row, distance = hamming_search.SegmentTables(codes).nearest(codes[:9], 5)
    for q in range(9):
        true = np.sort(np.bitwise_count(codes ^ codes[q]))[:5]
        assert np.array_equal(np.sort(distance[query == q])[:5], true)


def test_memory_of_a_search_does_not_grow_with_the_queries(monkeypatch):
    # All codes share a segment, so every query meets every row.
    monkeypatch.setattr(hamming_search, "PAIRS", 1 << 18)
    codes = np.unique(np.random.default_rng(6).integers(0, 1 << 47, 20_000)) << 16
    tracemalloc.start()
    found = hamming_search.nearest_codes(codes[:1000], codes, np.arange(len(codes)), 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3000 and (found.groupby("asked").distance.min() == 0).all()
    assert peak < 60e6


def test_nearest_among_many_ties_are_the_first_ones():
    rng = np.random.default_rng(8)
    near = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(0, 64, 2), n)]
    codes = rng.permutation(np.array(near, np.uint64)).view(np.int64)
    first = rng.permutation(len(codes))
    found = hamming_search.nearest_codes(codes[:20], codes, first, 50)
    assert len(codes) > hamming_search.SAMPLE and len(found) == 20 * 50
    for code in codes[:20]:
        distance = np.bitwise_count((codes ^ code).view(np.uint64))
        order = np.lexsort((first, distance))[:50]
        own = found[found.asked == code]
        assert list(own["first"]) == list(first[order]) and list(own.distance) == list(distance[order])


def test_few_copies_of_the_known_codes_are_shuffled():
    for known in (600_000, 3_000_000, 20_000_000):
        blocks, parts = hamming_search.blocks_and_parts(known, known // 20, 200)
        assert parts <= 16 and blocks * parts >= 16
        assert known / blocks <= 1 << 19 and known / 20 / parts <= 1 << 16


def test_neighbours_among_many_copies_match_brute_force(spark):
    rng = np.random.default_rng(7)
    codes = [int(c) for c in rng.integers(-1 << 63, 1 << 63 - 1, 40)]
    rows = [(i, codes[0] if i % 3 == 0 else codes[i % 40] ^ (1 << i % 5)) for i in range(200)]
    known = dict(rows)
    frame = spark.createDataFrame(rows + [rows[9], (None, 5), (500, None)], "id long, code long")
    found = hamming_search.top_k(frame, frame.where("id % 20 = 0"), k=6).collect()
    expected = set()
    for q in range(0, 200, 20):
        near = sorted((((known[q] ^ c) & (1 << 64) - 1).bit_count(), i) for i, c in rows if i != q)[:6]
        expected |= {(q, i, d, rank) for rank, (d, i) in enumerate(near, 1)}
    assert len(found) == 60 and {tuple(r) for r in found} == expected


def test_token_counts_match_the_tokenizer_library():
    vocabulary = [("▁", -3.0), ("▁a", -2.0), ("a", -2.5), ("b", -2.5), ("ab", -5.0), ("▁ab", -4.5), ("ba", -4.0)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0)] + vocabulary, 0))
    counter = token_counts.TokenCounter(vocabulary)
    for word in ["ab", "abba", "xxyb", "baxab", "a", "aaab"]:
        assert counter.count(word) == len(library.encode("▁" + word).ids)
    assert counter.count(None) == counter.count(" \n") == 0
