"""Mixing sources to target word counts with an evenly spread schedule.

Each source's documents are put in a fixed shuffled order and cut into blocks of
equal word counts. A schedule of slots follows the golden-ratio sequence: each
point falls into one source's share of the cumulative weights, and the source's
n-th slot takes its n-th block, starting over after the last one. So any stretch
of the mix holds the sources in nearly the right proportion.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkboard.llm.tables import saved, table

GOLDEN = 0x9E3779B97F4A7C15
WEIGHTS = (3.0, 1.0, 2.0)
BLOCK_WORDS = 256
CHUNK_SLOTS = 1 << 16
BUCKET_ROWS = 10_000


@dataclass(frozen=True)
class SourceShare:
    place: int
    source: str | None
    size: int
    target: float

    @property
    def words(self) -> int:
        return round(self.target)

    @property
    def blocks(self) -> int:
        return ceil(self.size / BLOCK_WORDS)

    @property
    def slots(self) -> int:
        """Blocks to take: whole passes over the source, then the rest of the target."""
        if not self.size:
            return 0
        passes, rest = divmod(self.words, self.size)
        return passes * self.blocks + ceil(rest / BLOCK_WORDS)


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """``total`` dealt by weight; a share stops at ``most`` times its size and its excess is dealt anew."""
    shares, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            shares[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        total -= sum(shares[i] for i in full)
        open_ -= full
    return shares


def schedule(spark: SparkSession, shares: list[SourceShare]) -> DataFrame:
    """(slot, place, turn): which source each slot of the mix serves, and for the how manieth time."""
    slots = [s.slots for s in shares]
    total = sum(slots)
    bounds = np.cumsum(slots) / max(1, total)
    chunks = spark.range(ceil(total / CHUNK_SLOTS)).select(F.col("id").alias("chunk"))

    def served(chunk: int) -> tuple[np.ndarray, np.ndarray]:
        slot = np.arange(chunk * CHUNK_SLOTS, min(total, (chunk + 1) * CHUNK_SLOTS), dtype=np.uint64)
        point = (slot * np.uint64(GOLDEN)) / 2.0**64
        return slot.astype(np.int64), np.minimum(np.searchsorted(bounds, point, "right"), len(slots) - 1)

    def count(batches):
        for batch in batches:
            for chunk in batch["chunk"]:
                place, n = np.unique(served(chunk)[1], return_counts=True)
                yield pd.DataFrame({"chunk": chunk, "place": place, "n": n})

    def deal(batches):
        for batch in batches:
            for chunk, before in zip(batch["chunk"], batch["before"]):
                slot, place = served(chunk)
                turn = pd.Series(place).groupby(place).cumcount().to_numpy()
                start = np.zeros(len(slots), np.int64)
                for entry in before:
                    start[entry["place"]] = entry["start"]
                yield pd.DataFrame({"slot": slot, "place": place, "turn": turn + start[place]})

    counts = saved(chunks.mapInPandas(count, "chunk long, place int, n long"), "mixing")
    earlier = Window.partitionBy("place").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .groupBy("chunk").agg(F.collect_list(F.struct("place", "start")).alias("before")))
    dealt = starts.mapInPandas(deal, "slot long, place int, turn long")
    # The sequence may leave a source a few slots short; these close the mix.
    reached = {r.place: r.n for r in counts.groupBy("place").agg(F.sum("n").alias("n")).collect()}
    closing = [(s.place, turn) for s in shares for turn in range(reached.get(s.place, 0), s.slots)]
    closing = [(total + i, place, turn) for i, (place, turn) in enumerate(closing)]
    wanted = spark.createDataFrame([(s.place, s.slots) for s in shares], "place int, slots long")
    return (dealt.join(F.broadcast(wanted), "place").where("turn < slots").select("slot", "place", "turn")
            .unionByName(spark.createDataFrame(closing, "slot long, place int, turn long")))


@dataclass(frozen=True)
class Mix:
    """``rows``: the mixed table's rows with their sizes and targets. ``pieces``: the mix itself, in the order of ``slot``.

    A piece is the words from ``first_word`` up to ``end_word`` of one row; the
    pieces of a slot come from one source and make up one block.
    """
    rows: DataFrame
    pieces: DataFrame


def plan_mix(docs: DataFrame, with_text: bool = False, growth: float = 1.5, most: float = 2.0) -> Mix:
    """Deals the words of all rows into an evenly spread mix of ``growth`` times their size.

    Sources in code-point order, null last, weigh 3, 1, 2 and so on. Null and
    blank texts have size 0 and are never taken; repeated rows count singly.
    One number per source is held on the driver.
    """
    spark = docs.sparkSession
    text = ["text"] if with_text else []
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = saved(docs.select("doc_id", "source", *text, size.alias("size"), F.xxhash64("doc_id", "text").alias("deal"),
                              F.monotonically_increasing_id().alias("row")), "mixing")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sources.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    sizes = [r["size"] for r in sources]
    targets = share_out(sizes, [WEIGHTS[i % 3] for i in range(len(sizes))], growth * sum(sizes), most)
    shares = [SourceShare(i, r.source, r["size"], t) for i, (r, t) in enumerate(zip(sources, targets))]
    known = spark.createDataFrame(
        [(s.place, s.source, s.size, s.target, s.words, s.blocks, ceil(r.rows / BUCKET_ROWS)) for s, r in zip(shares, sources)],
        "place int, source string, source_size long, target double, words long, blocks long, buckets int")
    # The shares are few: broadcast, they spare the texts a shuffle.
    rows = sized.join(F.broadcast(known), sized.source.eqNullSafe(known.source)).drop("source").withColumn("bucket", F.pmod("deal", "buckets"))
    dealt = rows.drop("text")
    totals = dealt.groupBy("place", "bucket").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("place", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = (Window.partitionBy("place", "bucket").orderBy("deal", "doc_id", "size", "row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (dealt.where("size > 0").withColumn("upto", F.sum("size").over(inside)).join(offsets, ["place", "bucket"])
              .withColumn("end", F.col("offset") + F.col("upto")).withColumn("start", F.col("end") - F.col("size")))
    parts = placed.select("row", "place", "start", "end", F.explode(
        F.expr(f"sequence(start div {BLOCK_WORDS}, (end - 1) div {BLOCK_WORDS})")).alias("block"))
    # A pass is whole, or stops where the target is reached.
    slots = schedule(spark, shares).join(F.broadcast(known), "place").select(
        "slot", "place", F.expr("turn % blocks").alias("block"),
        F.expr("least(source_size, words - source_size * (turn div blocks))").alias("stop"))
    # Spark takes the slots, which grow with the corpus, for as small as the counts they come from; the hint keeps them off the driver.
    pieces = parts.join(slots.hint("merge"), ["place", "block"]).select(
        "slot", "row", (F.greatest("start", F.col("block") * BLOCK_WORDS) - F.col("start")).alias("first_word"),
        (F.least("end", "stop", (F.col("block") + 1) * BLOCK_WORDS) - F.col("start")).alias("end_word")).where("first_word < end_word")
    return Mix(rows.select("row", "doc_id", *text, "size", "source_size", "target"), pieces)


def mix(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """doc_id, size, source_size, target, taken and first_slot for every row, and its text if asked for.

    ``taken`` counts the row's words in the mix, repeats included. Ordered by
    ``first_slot``, the rows come as the mix first uses them; it is null for rows
    that the mix leaves out.
    """
    plan = plan_mix(docs, with_text)
    taken = plan.pieces.groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"), F.min("slot").alias("first_slot"))
    return plan.rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot",
        *(["text"] if with_text else []))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, and where it first does."""
    return mix(table(spark, folder, "documents"))
