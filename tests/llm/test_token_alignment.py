"""Token alignment against a walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from sparkboard.llm import token_alignment


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return token_alignment.Aligner(f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")


def spans(side, text):
    """(id, start, end) of each token, or None if the bytes differ from the text's."""
    ids = [int(i) for i in side.encode([text])[0]]
    found, at = [], 0
    for i in ids:
        found.append((i, at, at := at + len(side.spelled[i])))
    return found if b"".join(side.spelled[i] for i in ids) == b" " + text.encode() else None


def expected_rows(aligner, docs):
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of each (doc_id, text)."""
    aligned = []
    for _, text in docs:
        a, b = [spans(s, text) for s in aligner.sides] if text else (None, None)
        if not a or not b:
            aligned.append(None)
            continue
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if before < e <= cut) for side in (a, b))
                  for before, cut in zip([0, *cuts], cuts)]
        aligned.append((len(a), len(b), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(pair for one in aligned if one for pair in set(one[3]))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return sorted((i, *one[:3], len(one[3]), sum(count[p] == most[p[0]] for p in one[3]), sum(count[p] for p in one[3]), one[4])
                  if one else (i, 0, 0, 0, 0, 0, 0, "") for (i, _), one in zip(docs, aligned))


@pytest.mark.parametrize("pairs", [2_000_000, 40])
def test_alignment_matches_brute_force(spark, aligner, monkeypatch, pairs):
    monkeypatch.setattr(token_alignment, "COUNTED_PAIRS", pairs)
    texts = ["The tokenisers don't agree", "Größe über 12345 日本語 🙂", None, "", " ", "  two  spaces ", "line\nbreak\r\n\tend",
             "<|endoftext|> </s> stay text", "a ▁ mark is not a space", "x" * 3000, "The tokenisers don't agree", "it's", "1 2 3"]
    docs = [(i % 11, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, row int, pairs string")
    aligner.load()
    found = token_alignment.align_tokens(frame, aligner)
    assert sorted(tuple(r) for r in found.collect()) == expected_rows(aligner, docs)
    assert token_alignment.align_tokens(frame.limit(0), aligner).count() == 0


def test_long_texts_are_cut_without_a_trace(aligner, monkeypatch):
    text = "Some words, don't cut  these; größer 12 99 als\n alles andere hier " * 9
    aligner.load()
    [whole] = aligner.align([text])
    monkeypatch.setattr(token_alignment, "SLICE_CHARS", 40)
    pieces = token_alignment.parts(text)
    assert len(pieces) > 5 and " ".join(pieces) == text
    joined = token_alignment.Alignment.joined(aligner.align(pieces))
    assert joined[:3] == whole[:3] and joined.digest == hashlib.sha256(whole.groups.encode()).hexdigest()
    assert dict(zip(joined.pairs, joined.times)) == dict(zip(whole.pairs, whole.times))
