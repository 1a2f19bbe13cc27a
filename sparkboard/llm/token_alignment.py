"""Two tokenizers compared token by token.

Both tokenizations of a text cover the same bytes. A token's start lies in one
token of the other side, found by an as-of merge of the sorted starts within
each document; the finds of both directions together are all overlapping pairs.
Where tokens of both sides end at the same byte, they are cut into groups.

Texts are cut at single spaces between word characters, which no token of
either side crosses, so memory stays bounded for long texts too.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.llm.tables import saved, table

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "▁"
CUT = re.compile(r"(?<=\w) (?=\w)")
SLICE_CHARS = 1 << 19
COUNTED_PAIRS = 2_000_000
PAIR = 1 << 32
NOTHING = np.empty(0, np.int64)
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<int>")


def parts(text: str) -> list[str]:
    """``text`` cut at spaces into parts of about ``SLICE_CHARS``; joined by spaces they give it back."""
    found, start = [], 0
    while len(text) - start > SLICE_CHARS and (cut := CUT.search(text, start + SLICE_CHARS)):
        found.append(text[start:cut.start()])
        start = cut.end()
    return [*found, text[start:]]


@dataclass
class Side:
    """One tokenizer: ``encode`` gives the ids of a text with a space before it, ``spelled`` the bytes of each id."""

    spelled: np.ndarray
    encode: object

    def __post_init__(self):
        self.sizes = np.array([len(s) for s in self.spelled], np.int64)

    def tokens(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, or none if their bytes differ from the text's."""
        ids = [np.asarray(i, np.int64) for i in self.encode(texts)]
        same = [b"".join(self.spelled[i].tolist()) == b" " + t.encode() for i, t in zip(ids, texts)]
        return [i if s else None for i, s in zip(ids, same)]


def byte_side(rank_file: str) -> Side:
    """A byte-level BPE from a file of base64 tokens and their ids; special tokens are plain text."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    model = tiktoken.Encoding("byte", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    spelled = np.full(max(ranks.values()) + 1, b"", object)
    for token, rank in ranks.items():
        spelled[rank] = token
    return Side(spelled, lambda texts: [model.encode_to_numpy(" " + t, disallowed_special=()) for t in texts])


def piece_side(model_file: str) -> Side:
    """A SentencePiece model, which adds the space before a text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    spelled = np.full(model.get_piece_size(), b"", object)
    for i in range(len(spelled)):
        piece = model.id_to_piece(i)
        spelled[i] = bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode()
    return Side(spelled, lambda texts: model.encode(texts, num_threads=1))


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The (a, b) places of all overlapping tokens; both frames have doc, start and their own place, in order."""
    of_a = pd.merge_asof(a, b, on="start", by="doc")
    of_b = pd.merge_asof(b, a, on="start", by="doc")
    both = pd.concat([of_a[["a", "b"]], of_b.loc[~b["start"].isin(a["start"]), ["a", "b"]]])
    return both["a"].to_numpy(), both["b"].to_numpy()


def counted(doc: np.ndarray, pair: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """The distinct (document, pair), in order, and how often each occurs."""
    order = np.lexsort((pair, doc))
    doc, pair = doc[order], pair[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1])]))
    return (doc[new], pair[new]), np.diff(np.concatenate([new, [len(doc)]]))


class Alignment(NamedTuple):
    """One text's numbers of tokens and groups, its groups as ``a,a|b;a|b,b``, and its links counted by pair."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = NOTHING
    times: np.ndarray = NOTHING
    digest: str = ""

    @classmethod
    def joined(cls, parts: list[Alignment | None]) -> Alignment:
        """The alignment of a whole text from those of its parts, with a digest in place of the groups."""
        if not parts or None in parts:
            return cls()
        digest = hashlib.sha256(";".join(p.groups for p in parts).encode()).hexdigest()
        first = parts[0]
        if len(parts) > 1:
            pairs, place = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
            times = np.bincount(place, np.concatenate([p.times for p in parts])).astype(np.int64)
            first = cls(*[sum(getattr(p, n) for p in parts) for n in ("n_a", "n_b", "n_groups")], "", pairs, times)
        return cls(first.n_a, first.n_b, first.n_groups, "", first.pairs, first.times, digest)


class Aligner:
    """Aligns texts; the tokenizers are loaded once in each Python process."""

    def __init__(self, rank_file: str, model_file: str):
        self.files = (rank_file, model_file)
        self.sides = None

    def __getstate__(self):
        return {"files": self.files, "sides": None}

    def load(self) -> None:
        self.sides = byte_side(self.files[0]), piece_side(self.files[1])
        self.names = [np.array([f"{i}{end}" for end in ends for i in range(len(s.spelled))], object)
                      for s, ends in zip(self.sides, (",|", ",;"))]

    def align(self, texts: list[str]) -> list[Alignment | None]:
        """The alignment of each text, or None where the tokens spell other bytes."""
        both = [side.tokens(texts) for side in self.sides]
        kept = [i for i, (a, b) in enumerate(zip(*both)) if a is not None and b is not None]
        done: list[Alignment | None] = [None] * len(texts)
        if not kept:
            return done
        ids = [np.concatenate([side[i] for i in kept]) for side in both]
        docs = [np.repeat(np.arange(len(kept)), [len(side[i]) for i in kept]) for side in both]
        ends = [np.cumsum(s.sizes[i]) for s, i in zip(self.sides, ids)]
        frames = [pd.DataFrame({"doc": d, "start": e - s.sizes[i], n: np.arange(len(i))})
                  for n, s, i, d, e in zip("ab", self.sides, ids, docs, ends)]
        a, b = overlaps(*frames)
        pairs, times = counted(docs[0][a], ids[0][a] * PAIR + ids[1][b])
        # Tokens of a group are written side by side: those before a token are all earlier ones of
        # its own side and those of the other side up to the group's start or end.
        last = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
        group = [np.cumsum(x) - x for x in last]
        upto = [np.concatenate([[0], np.flatnonzero(x) + 1]) for x in last]
        text = np.empty(len(ids[0]) + len(ids[1]), object)
        for own, shift in ((0, 0), (1, 1)):
            at = np.arange(len(ids[own])) + upto[1 - own][group[own] + shift]
            text[at] = self.names[own][ids[own] + last[own] * len(self.sides[own].spelled)]
        text = text.tolist()
        many = [np.bincount(d, minlength=len(kept)) for d in docs]
        groups = np.bincount(docs[0][last[0]], minlength=len(kept))
        stops, cuts = np.cumsum(many[0] + many[1]), np.searchsorted(pairs[0], np.arange(len(kept) + 1))
        for n, i in enumerate(kept):
            start = stops[n] - many[0][n] - many[1][n]
            own = slice(cuts[n], cuts[n + 1])
            done[i] = Alignment(many[0][n], many[1][n], groups[n], "".join(text[start:stops[n]])[:-1], pairs[1][own], times[own])
        return done

    def documents(self, batches):
        """Batches of (doc_id, text) as batches of ALIGNED; a text's parts are put together again."""
        if self.sides is None:
            self.load()
        for batch in batches:
            found: list[list] = [[] for _ in range(len(batch))]
            waiting, size = [], 0
            for row, text in enumerate(batch["text"].to_pylist()):
                for part in parts(text) if text else []:
                    waiting.append((row, part))
                    size += len(part)
                    if size >= SLICE_CHARS:
                        self.finish(waiting, found)
                        waiting, size = [], 0
            self.finish(waiting, found)
            yield self.record(batch["doc_id"], [Alignment.joined(f) for f in found])

    def finish(self, waiting: list[tuple[int, str]], found: list[list]) -> None:
        for (row, _), one in zip(waiting, self.align([t for _, t in waiting])):
            found[row].append(one)

    @staticmethod
    def record(doc_ids: pa.Array, rows: list[Alignment]) -> pa.RecordBatch:
        offsets = np.concatenate([[0], np.cumsum([len(r.pairs) for r in rows])]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(offsets, np.concatenate([getattr(r, n) for r in rows]).astype(t))
                 for n, t in (("pairs", np.int64), ("times", np.int32))]
        numbers = [pa.array([int(getattr(r, n)) for r in rows], pa.int64()) for n in ("n_a", "n_b", "n_groups")]
        links = pa.array([int(r.times.sum()) for r in rows], pa.int64())
        return pa.RecordBatch.from_arrays([doc_ids, *numbers, links, pa.array([r.digest for r in rows]), *lists],
                                          ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def align_tokens(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """How two tokenizers cut each text, and how usual each link between their tokens is.

    For every row: doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping
    token pairs), groups_sha256, n_best (links whose pair is in more rows than any
    other pair of its first token, ties included) and count_sum (over the links,
    the number of rows that hold the same pair). Null and empty texts, and those
    whose tokens spell other bytes, have zeros. Repeated rows count singly.
    """
    rows = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(aligner.documents, ALIGNED)
                 .withColumn("row", F.monotonically_increasing_id()), "alignment")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = saved(counts, "alignment").withColumn("a", F.expr(f"pair div {PAIR}"))
    counts = saved(counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a")
                   .select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "alignment")
    # The number of pairs is bounded by the vocabularies; a slice of them is small enough to send to every task.
    slices = counts.count() // COUNTED_PAIRS + 1
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", F.col("l.pairs").alias("pair"), "l.times")
    sums = None
    for i in range(slices):
        known = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i)
        part = links.join(F.broadcast(known), "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
        sums = part if sums is None else sums.unionByName(part)
    if slices > 1:
        sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document under the byte-level and the piece vocabulary in ``tokenizers`` (default: TOKENIZER_DIR)."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    aligner = Aligner(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    return align_tokens(table(spark, folder, "documents"), aligner)
