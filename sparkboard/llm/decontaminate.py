"""Benchmark passages inside documents, edited ones included.

A passage of n characters with at most e edits shares at least n - q + 1 - q*e
of its q-grams with the place it was copied to, on diagonals at most e apart.
Shared q-grams are counted in overlapping diagonal bands; bands that reach this
bound are verified by a banded alignment. Case and punctuation don't count.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.llm.tables import table

GAP = re.compile(r"[\W_]+")
Q = 8
BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 22
BLOCK_CHARS = 4_000_000
FOUND = "array<struct<item_id: bigint, edits: int, start: int>>"


def plain(text: str | None) -> str:
    """Lower-case words with a space around each."""
    return f" {GAP.sub(' ', (text or '').lower()).strip()} "


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)


def grams(chars: np.ndarray) -> np.ndarray:
    """The hash of every q-gram, built from those of half its length."""
    hashed, width = chars, 1
    while width < Q:
        step = np.uint64(pow(BASE, width, 1 << 64))
        hashed = hashed[:max(0, len(hashed) - width)] * step + hashed[width:]
        width *= 2
    return hashed


def slot(hashed: np.ndarray) -> np.ndarray:
    return (hashed * np.uint64(BASE)) >> np.uint64(64 - FILTER_BITS)


def alignment(item: np.ndarray, chars: np.ndarray, low: int, high: int, budget: int) -> int | None:
    """The fewest edits that turn ``item`` into a piece of ``chars`` on diagonals low to high, if within budget."""
    diagonals = np.arange(low, high + 1)
    steps = np.arange(len(diagonals))
    padded = np.concatenate([np.zeros(max(0, -low), np.uint64), chars,
                             np.zeros(max(0, high + len(item) - len(chars)), np.uint64)])
    at = low + max(0, -low)
    cost = np.where((diagonals >= 0) & (diagonals <= len(chars)), 0, len(item) + 1)
    for i, char in enumerate(item):
        step = cost + (padded[at + i:at + i + len(steps)] != char)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - steps) + steps
        if cost.min() > budget:
            return None
    return int(cost.min())


class PassageIndex:
    """Q-gram positions of a bounded block of benchmark passages."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.ids = [i for i, _ in items]
        self.texts = [plain(t) for _, t in items]
        self.items = [codes(t) for t in self.texts]
        sizes = np.array([len(t) for t in self.items])
        self.budget = np.maximum(0, np.minimum(sizes * edit_share, (sizes - Q) // Q)).astype(np.int64)
        self.least = sizes - Q + 1 - Q * self.budget
        hashed = [grams(t) for t in self.items]
        self.hashes = np.concatenate(hashed)
        self.item = np.repeat(np.arange(len(items)), [len(h) for h in hashed])
        self.place = np.concatenate([np.arange(len(h)) for h in hashed])
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.item, self.place = self.hashes[order], self.item[order], self.place[order]
        self.short = [i for i, t in enumerate(self.texts) if len(t) < Q and t.strip()]
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[slot(self.hashes)] = True

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item id, edits, start in the plain text) of each passage found, once per passage."""
        text = plain(text)
        found = {i: (0, text.index(self.texts[i])) for i in self.short if self.texts[i] in text}
        chars = codes(text)
        hashed = grams(chars)
        at = np.flatnonzero(self.known[slot(hashed)])
        left = np.searchsorted(self.hashes, hashed[at], "left")
        many = np.searchsorted(self.hashes, hashed[at], "right") - left
        total = int(many.sum())
        if total:
            entry = np.arange(total) - np.repeat(np.cumsum(many) - many, many) + np.repeat(left, many)
            item = self.item[entry]
            width = self.budget[item] + 1
            band = (np.repeat(at, many) - self.place[entry]) // width
            keys = np.concatenate([(item << 40) + band + (1 << 39), (item << 40) + band - 1 + (1 << 39)])
            keys, shared = np.unique(keys, return_counts=True)
            enough = shared >= self.least[keys >> 40]
            for key in keys[enough].tolist():
                i, band = key >> 40, (key & ((1 << 40) - 1)) - (1 << 39)
                if found.get(i, (1,))[0] == 0:
                    continue
                budget = int(self.budget[i])
                low = band * (budget + 1)
                edits = alignment(self.items[i], chars, low - budget, low + 2 * (budget + 1) + budget, budget)
                if edits is not None and edits < found.get(i, (budget + 1,))[0]:
                    found[i] = (edits, max(0, low))
        return [(self.ids[i], edits, start) for i, (edits, start) in sorted(found.items())]

    def column(self, text: Column) -> Column:
        @F.pandas_udf(FOUND)
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series([self.search(t) for t in texts], dtype=object)
        return run(text)


def passage_blocks(benchmark: DataFrame, edit_share: float):
    """Indexes over all passages with words, at most ``BLOCK_CHARS`` characters (or one passage) each."""
    block, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        if block and size + len(row.text) > BLOCK_CHARS:
            yield PassageIndex(block, edit_share)
            block, size = [], 0
        if plain(row.text).strip():
            block.append((row.item_id, row.text))
            size += len(row.text)
    if block:
        yield PassageIndex(block, edit_share)


def leaks(text: Column, benchmark: DataFrame, edit_share: float = 0.1) -> Column:
    """An array of the benchmark passages in ``text``; empty for null texts and an empty benchmark."""
    found = [index.column(text) for index in passage_blocks(benchmark, edit_share)]
    return F.concat(*found) if found else F.array().cast(FOUND)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return docs.where(F.size(leaks(docs["text"], benchmark, edit_share)) == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each document and benchmark passage that it holds."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", F.explode(leaks(F.col("text"), table(spark, folder, "benchmark"))).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.edits", "leak.start")
