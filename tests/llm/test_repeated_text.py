"""Removal of repeated bytes against a look-up of every string."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from sparkboard.llm import repeated_text

DOCS = "doc_id long, text string, block long, kept string"


def expected_rows(docs):
    """(doc_id, n_bytes, n_removed, n_spans, kept) with every string of LENGTH bytes looked up."""
    size, last = repeated_text.LENGTH, repeated_text.LAST
    first = {}
    texts = [(last if i is None else i, (t or "").encode()) for i, t in docs]
    for i, text in texts:
        for start in range(len(text) - size + 1):
            key = text[start:start + size]
            first[key] = min(first.get(key, last), i)
    rows = []
    for i, text in texts:
        gone = set()
        for start in range(len(text) - size + 1):
            if first[text[start:start + size]] < i:
                gone.update(range(start, start + size))
        spans = sum(at - 1 not in gone for at in gone)
        rows.append((None if i == last else i, len(text), len(gone), spans, bytes(b for at, b in enumerate(text) if at not in gone)))
    return sorted(rows, key=str)


def found_rows(spark, docs, partitions=6):
    frame = spark.createDataFrame([(i, t, 7, "x") for i, t in docs], DOCS).repartition(partitions)
    found = repeated_text.remove_repeated_text(frame)
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()), key=str)


def test_repeats_match_brute_force(spark):
    pick = random.Random(8)
    words = ["stone", "größer", "river", "ab", "lantern", "of", "日本", "quiet"]
    passages = [" ".join(pick.choices(words, k=pick.choice([8, 12, 30, 60]))) for _ in range(12)]
    docs = [(i, " ".join(pick.choice(passages)[pick.randrange(9):] for _ in range(pick.randrange(5)))) for i in range(60)]
    docs += [(70, "a" * 400), (71, "b" + "a" * 120), (72, "ab" * 60), (73, "ab" * 40), (3, docs[5][1]), (3, docs[5][1]),
             (None, docs[9][1]), (None, "only here " * 9), (80, None), (81, ""), (82, "a" * 49), (-4, passages[3])]
    assert found_rows(spark, docs) == expected_rows(docs)
    assert repeated_text.remove_repeated_text(spark.createDataFrame([], DOCS)).count() == 0


def test_one_passage_between_many_different_texts(spark):
    pick = random.Random(2)
    passage = "this very sentence stands in each of the documents of this test, word for word"
    docs = [(i, f"{pick.random()} {passage} {pick.random()}") for i in range(90)]
    assert found_rows(spark, docs, 3) == expected_rows(docs)


def test_short_texts_alone_have_nothing_to_compare(spark):
    docs = [(1, "short"), (2, "short"), (3, None)]
    assert found_rows(spark, docs, 1) == expected_rows(docs)


def test_texts_are_not_shuffled(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        done = repeated_text.remove_repeated_text(spark.createDataFrame([(1, "text " * 40)], "doc_id long, text string"))
        assert "Bucketed: true" in done._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)


def test_very_long_texts(spark):
    pick = random.Random(1)
    text = "".join(pick.choices("abcdefgh ", k=repeated_text.SLICE + 5000))
    edge = text[repeated_text.SLICE - 70:repeated_text.SLICE + 70]
    found = {r[0]: r[1:4] for r in found_rows(spark, [(1, text), (2, f"<{edge}>"), (3, text[:-9] + "END")], 2)}
    assert found == {1: (len(text), 0, 0), 2: (142, 140, 1), 3: (len(text) - 6, len(text) - 9, 1)}


def test_texts_longer_than_a_block(spark):
    pick = random.Random(4)
    text = "".join(pick.choices("abcdefgh ", k=repeated_text.BLOCK_BYTES + 5000))
    edge = text[40 * repeated_text.SLICE - 70:40 * repeated_text.SLICE + 70]
    found = {r[0]: r[1:4] for r in found_rows(spark, [(1, text), (2, f"<{edge}>"), (3, text[:-9] + "END")], 2)}
    assert found == {1: (len(text), 0, 0), 2: (142, 140, 1), 3: (len(text) - 6, len(text) - 9, 1)}


def test_one_short_string_in_very_many_surroundings(spark):
    pick = random.Random(6)
    filler = ["".join(pick.choices("abcdefghijklmnop", k=40)) for _ in range(120)]
    common = "=" * 30
    docs = [(i, common.join(pick.choices(filler, k=40))) for i in range(30)]
    assert found_rows(spark, docs, 3) == expected_rows(docs)


def test_runs_need_little_memory_beside_the_text():
    text = np.random.default_rng(3).integers(97, 123, 1 << 20, np.uint8).tobytes()
    tracemalloc.start()
    try:
        repeated_text.runs(text, np.array([len(text)]))
        assert tracemalloc.get_traced_memory()[1] < 16 * len(text)
    finally:
        tracemalloc.stop()


def test_equal_runs_lie_together_though_others_share_their_key():
    run = np.array([1, 2, 1, 3, 2, 1] * 50)
    order, new = repeated_text.side_by_side(np.full(len(run), 7 << 32), run)
    assert run[order][new].tolist() == [1, 2, 3]
