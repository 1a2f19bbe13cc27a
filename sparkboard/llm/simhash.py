"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

Distinct fingerprints are dealt into blocks by bits that any linked pair must
share (of ``distance + n`` segments at least ``n`` are equal). Inside a block
they are sorted by Gray rank, so neighbours share bits; runs of neighbours
become nodes holding their shared bit pattern, and a pair of nodes whose shared
bits already differ too often is pruned whole. A block returns the links of a
spanning forest, never all pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.llm.tables import saved, table

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BITS = 64
RUN = 64
BLOCK_ROWS = 4096
SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of all word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - k + 1], ends[k - 1:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SLICE):
        spans = zip(starts[at:at + SLICE].tolist(), ends[at:at + SLICE].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(packed.view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return run(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def forest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def close_groups(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in Gray order, and the index of the first code each one is connected to."""
    codes = np.unique(codes.astype(np.uint64))
    codes = codes[np.argsort(gray_rank(codes))]
    firsts = np.arange(0, len(codes), RUN)
    every = np.bitwise_and.reduceat(codes, firsts)
    shared = ~(every ^ np.bitwise_or.reduceat(codes, firsts))
    a, b = [], []
    for node, first in enumerate(firsts):
        mask, pattern = shared[node], every[node]
        apart = np.bitwise_count((every[node:] ^ pattern) & shared[node:] & mask)
        near = np.flatnonzero(apart <= distance) + node
        others = (firsts[near][:, None] + np.arange(RUN)).ravel()
        others = others[others < len(codes)]
        others = others[np.bitwise_count((codes[others] ^ pattern) & mask) <= distance]
        members = codes[first:first + RUN]
        linked = np.bitwise_count(members[:, None] ^ codes[others]) <= distance
        linked &= np.arange(first, first + len(members))[:, None] < others
        hits = linked.sum(axis=0)
        hit = np.flatnonzero(hits)
        a.append(first + linked[:, hit].argmax(axis=0))
        b.append(others[hit])
        several = linked[:, hits > 1].astype(np.float32)
        x, y = np.nonzero(np.triu(several @ several.T, 1))
        a.append(first + x)
        b.append(first + y)
    return codes, forest_labels(len(codes), np.concatenate(a), np.concatenate(b))


def close_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect every pair of the distinct longs in ``code`` within ``distance`` bits."""
    need = max(0, ceil(log2(max(1, codes.count()) / (BLOCK_ROWS / 2))))
    shared = next(n for n in range(1, BITS) if n * (BITS // (distance + n)) >= need)
    width, taken = BITS // (distance + shared), ceil(need / shared)
    masks = []
    for chosen in combinations(range(distance + shared), shared):
        mask = sum(((1 << taken) - 1) << (s * width) for s in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    if need == 0:
        masks = [0]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("code").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(masks)]))
    dealt = codes.select("code", keys.alias("k")).select("code", "k.part", "k.bits")
    large = (dealt.groupBy("part", "bits").count().where(F.col("count") > BLOCK_ROWS)
             .select("part", "bits", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("cuts")))
    cut = F.pmod(F.xxhash64("code"), F.col("cuts")).cast("int")
    blocks = (dealt.join(large, ["part", "bits"], "left").fillna(1, ["cuts"])
              .withColumn("cut", cut)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
              .withColumn("low", F.least("cut", "other")).withColumn("high", F.greatest("cut", "other")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found, label = close_groups(rows["code"].to_numpy().view(np.uint64), distance)
        own = np.flatnonzero(label != np.arange(len(label)))
        found = found.view(np.int64)
        return pd.DataFrame({"a": found[own], "b": found[label[own]]})

    return (blocks.select("part", "bits", "low", "high", "code").groupBy("part", "bits", "low", "high")
            .applyInPandas(link, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, by alternating large-star and small-star steps."""
    edge = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = saved(links.select(*edge).where("a != b").distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.union(lowest.select("a", "m")).distinct(), "components")


def grouped(marked: DataFrame, distance: int) -> DataFrame:
    """The rows of ``marked`` (doc_id, fingerprint and more), with the fingerprint that stands for their group (root) and its smallest doc_id."""
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(close_links(classes.select(F.col("fingerprint").alias("code")), distance))
    placed = saved(classes.join(roots, classes.fingerprint == roots.node, "left")
                   .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "simhash")
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(named, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Each row's doc_id, fingerprint (long) and component_id, the smallest doc_id of its group.

    Null and blank texts share fingerprint 0 and link like any other. Repeated
    rows stay; null ids never name a group, unless it has no other (then null).
    """
    marked = saved(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    return grouped(marked, distance).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The row with the smallest doc_id of each group, once; rows without an id stay as they are.

    The rows are written with a number and their fingerprint first, so no text is read or hashed twice.
    """
    stored = saved(docs.select(F.monotonically_increasing_id().alias("number"), docs["doc_id"],
                               fingerprint_column(docs["text"], shingle_words).alias("fingerprint"),
                               F.struct(*[docs[c] for c in docs.columns]).alias("row")), "simhash")
    marked = stored.where("doc_id is not null").select("number", "doc_id", "fingerprint")
    groups = saved(grouped(marked, distance).select("number", "doc_id", "fingerprint", "root"), "simhash")
    first = groups.groupBy("root").agg(F.min(F.struct("doc_id", "fingerprint", "number")).alias("kept")).select("kept.number")
    copies = saved(groups.join(first, "number", "left_anti").select("number"), "simhash")
    return stored.join(copies, "number", "left_anti").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicates(table(spark, folder, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
