"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, and each segment has its own table. A query looks
up segments at growing radii: once radius r is done in the first j + 1 of m
segments, every code within m * r + j bits has been seen, so the search stops when
the k-th distance found is no larger.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkboard.llm.tables import saved, table

SEGMENTS, WIDTH = 4, 16
BITS = SEGMENTS * WIDTH
BLOCK_ROWS = 1 << 19
QUERY_ROWS = 1 << 16
LEAST_QUERIES = 1 << 6
COPIES = 1 << 4
SAMPLE = 1 << 12
ASKED = 1 << 10
PROBES = 1 << 18
PAIRS = 1 << 18


def sign_code(vector: Column) -> Column:
    """A 64-bit code of the signs of the first 64 components; a missing component counts as not positive."""
    bits = [F.when(F.get(vector, F.lit(i)) > 0, F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0)) for i in range(64)]
    code = bits[0]
    for bit in bits[1:]:
        code = code.bitwiseOR(bit)
    return code.cast("long")


def segment(codes: np.ndarray, number: int) -> np.ndarray:
    return (codes >> np.uint64(number * WIDTH)).astype(np.uint16)


def masks(radius: int) -> np.ndarray:
    """All segments with ``radius`` bits set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(WIDTH), radius)], np.uint16)


def slices(sizes: np.ndarray, most: int):
    """Stretches of neighbours whose sizes add up to about ``most``; a larger one stands alone."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield slice(at, to)
        at = to


class SegmentTables:
    """For each segment, the rows of a block in order of its value, their codes, and where each value begins."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows, self.sorted, self.begins = [], [], []
        for number in range(SEGMENTS):
            values = segment(codes, number)
            self.rows.append(np.argsort(values, kind="stable").astype(np.int32))
            self.sorted.append(codes[self.rows[-1]])
            self.begins.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << WIDTH))]))

    def candidates(self, queries: np.ndarray, limits: np.ndarray, number: int, flips: np.ndarray):
        """(query, row, difference) of the pairs within ``limits`` bits whose segment ``number`` differs by one of ``flips``."""
        step = max(1, PROBES // len(flips))
        for at in range(0, len(queries), step):
            values = segment(queries[at:at + step], number)[:, None] ^ flips
            begin = self.begins[number][values]
            many = self.begins[number][values.astype(np.int64) + 1] - begin
            sizes = many.sum(1)
            for part in slices(sizes, PAIRS):
                size, own = many[part].ravel(), slice(at + part.start, at + part.stop)
                place = np.arange(size.sum()) + np.repeat(begin[part].ravel() - np.cumsum(size) + size, size)
                difference = self.sorted[number][place] ^ np.repeat(queries[own], sizes[part])
                near = np.flatnonzero(np.bitwise_count(difference) <= np.repeat(limits[own], sizes[part]))
                query = np.searchsorted(np.cumsum(sizes[part]), near, "right") + own.start
                yield query, self.rows[number][place[near]], difference[near]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, distance) of the k nearest rows of each query in order, ties to the smaller row."""
        k = min(k, len(self.codes))
        limits = np.full(len(queries), BITS, np.uint8)
        if len(self.codes) > SAMPLE >= k:  # The k-th distance among some rows is a first limit.
            for part in slices(np.full(len(queries), SAMPLE), PAIRS):
                some = np.bitwise_count(queries[part, None] ^ self.codes[:SAMPLE])
                limits[part] = np.partition(some, k - 1)[:, k - 1]
        counts = np.zeros((len(queries), BITS + 1), np.int32)
        found, size, active = [], 0, np.arange(len(queries))
        for radius, number in product(range(WIDTH + 1), range(SEGMENTS)):
            for query, row, difference in self.candidates(queries[active], limits[active], number, masks(radius)):
                # Each pair counts where it is met first.
                new = np.ones(len(query), bool)
                for other in range(SEGMENTS):
                    if other != number:
                        new &= np.bitwise_count(segment(difference, other)) >= radius + (other < number)
                query, row, distance = active[query[new]], row[new], np.bitwise_count(difference[new])
                np.add.at(counts, (query, distance), 1)
                found.append((query, row, distance))
                size += len(query)
                if size > PAIRS:
                    found = [best(found, k)]
                    size = len(found[0][0])
            enough = np.cumsum(counts[active], 1) >= k
            limits[active] = np.where(enough[:, -1], np.minimum(limits[active], enough.argmax(1)), limits[active])
            active = active[~enough[:, min(BITS, SEGMENTS * radius + number)]]
            if not len(active):
                break
        return best(found, k)


def best(found: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest rows of each query among (query, row, distance), ties to the smaller row."""
    query, row, distance = (np.concatenate(parts) for parts in zip(*found))
    order = np.lexsort((row, distance, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], row[order[kept]], distance[order[kept]]


def nearest_codes(asked: np.ndarray, codes: np.ndarray, first: np.ndarray, k: int) -> pd.DataFrame:
    """The k codes nearest to each asked one, ties to the smaller ``first``; a slice of the asked ones at a time."""
    order = np.argsort(first)
    codes, first = codes[order], first[order]
    tables, found = SegmentTables(codes.view(np.uint64)), []
    for at in range(0, len(asked), ASKED):
        part = asked[at:at + ASKED]
        query, row, distance = tables.nearest(part.view(np.uint64), k)
        found.append(pd.DataFrame({"asked": part[query], "code": codes[row], "distance": distance.astype(np.int32), "first": first[row]}))
    return pd.concat(found)


def blocks_and_parts(known: int, asked: int, tasks: int) -> tuple[int, int]:
    """How many blocks of known codes and parts of asked ones meet each other.

    Each part needs its own copy of the known codes. So parts are large, and more of
    them than their size asks for are made only up to ``COPIES``, to keep all tasks busy.
    """
    blocks = known // BLOCK_ROWS + 1
    return blocks, max(asked // QUERY_ROWS, min(tasks // blocks, asked // LEAST_QUERIES, COPIES - 1)) + 1


def top_k(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, neighbor_id, distance and rank of the k nearest other ids; ties go to the smaller id.

    Both inputs have (id, code). Null ids and codes are left out; a repeated id
    counts once, with its smallest code. Each distinct code is searched once: of the
    ids that share it, the k + 1 smallest are all that can be among the nearest.
    Asked codes meet all others in blocks of bounded size.
    """
    most = k + 1  # a query may be its own nearest row
    codes, queries = [f.where("id is not null").groupBy("id").agg(F.min("code").alias("code")).where("code is not null") for f in (codes, queries)]
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    known = saved(codes.withColumn("place", place).where(F.col("place") <= most).groupBy("code")
                  .agg(F.min("id").alias("first"), F.collect_list("id").alias("ids")), "hamming")
    queries = saved(queries, "hamming")
    asked = queries.select(F.col("code").alias("asked")).distinct()
    tasks = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, parts = blocks_and_parts(known.count(), asked.count(), tasks)
    tasks = min(tasks, blocks * parts)
    rows = known.select("code", "first", F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = asked.select("asked", F.pmod(F.xxhash64("asked"), F.lit(parts)).cast("int").alias("part"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"asked": [], "code": [], "distance": [], "first": []})
        return nearest_codes(left["asked"].to_numpy(), right["code"].to_numpy(), right["first"].to_numpy(), most)

    # Few bytes but much work: a fixed number of partitions keeps them from being merged into one task.
    asked, rows = [f.repartition(tasks, "block", "part").groupBy("block", "part") for f in (asked, rows)]
    near = asked.cogroup(rows).applyInPandas(search, "asked long, code long, distance int, first long")
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy("distance", "first"))).where(F.col("place") <= most)
    ids = near.join(known.select("code", "ids"), "code").select("asked", "distance", F.explode("ids").alias("neighbor_id"))
    best = ids.groupBy("asked").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbor_id"))), 1, most).alias("best"))
    others = F.filter("best", lambda n: n["neighbor_id"] != F.col("id"))
    return (queries.join(best, F.col("code") == F.col("asked")).select("id", F.posexplode(F.slice(others, 1, k)).alias("pos", "n"))
            .select(F.col("id").alias("query_id"), "n.neighbor_id", "n.distance", (F.col("pos") + 1).alias("rank")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors by sign code, for every vector whose id is divisible by 20."""
    codes = table(spark, folder, "embeddings").where("embedding is not null").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return top_k(codes, codes.where("id % 20 = 0"), k=10)
