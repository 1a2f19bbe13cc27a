"""Removing text that an earlier document already holds, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Looking up every start would move several times the
corpus, so starts are first put in runs: the least hashed short string inside a
``LENGTH``-byte string is its anchor, equal strings have equal anchors, and
neighbours mostly share one. Only runs are compared across the corpus. One that an
earlier document holds too is removed whole. Starts are compared one by one only
where an anchor stands in different runs, at the edges of copied passages.

Texts are packed into blocks. A block reports each run once, with its smallest
document, so a passage that very many documents share stays a small group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.llm.tables import saved, saved_by, table

LENGTH, ANCHOR = 50, 20
BLOCK_BYTES = 1 << 21
SLICE = 1 << 15  # Arrays of this many numbers stay in a core's cache.
BUCKET_RUNS = 1 << 20
MANY_RUNS = 16
SEVERAL = np.int64(-1)
LAST = (1 << 63) - 1
REPORT = "bucket long, block long, place int, anchor array<int>, run array<long>, first array<long>"
ANSWER = {"place": "int", "first": "long", "open": "boolean"}
BLOCK = "block long, ids array<long>, stops array<long>, text binary, size long"


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


class Hasher:
    """Hashes of any substring of a slice, from running totals of its bytes times powers of an odd base."""

    def __init__(self, seed: int, base: int):
        self.codes = mixed(np.arange(256, dtype=np.uint64) + np.uint64(seed))
        steps = np.full(SLICE + LENGTH, base, np.uint64)
        back = np.full(SLICE + LENGTH, pow(base, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        self.powers, self.back = np.cumprod(steps), np.cumprod(back)

    def totals(self, piece: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(self.codes.take(piece) * self.powers[:len(piece)], out=totals[1:])
        return totals

    def each(self, totals: np.ndarray, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, not yet spread evenly."""
        return (totals[width:] - totals[:-width]) * self.back[:len(totals) - width]

    def between(self, totals: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((totals[end] - totals[start]) * self.back[start] + (end - start).astype(np.uint64))


FIRST, SECOND = Hasher(1 << 20, 0x9E3779B97F4A7C15), Hasher(1 << 40, 0xD6E8FEB86659FD93)


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - width + reach], values[width - reach:]) if reach < width else values


def changes(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the one before; the first always does."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for values in columns:
        new[1:] |= values[1:] != values[:-1]
    return new


class Runs(NamedTuple):
    """Runs of starts in the order of a block's text; ``doc`` is the document's place in the block."""

    begin: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    anchor: np.ndarray
    run: np.ndarray


def runs(text: bytes, stops: np.ndarray) -> Runs:
    """Neighbouring starts of one document whose strings share their anchor, with hashes of the anchor and of the whole run."""
    text = np.frombuffer(text, np.uint8)
    edges = np.sort(np.concatenate([stops, stops - LENGTH + 1]))
    found = [[np.empty(0, np.int64)] * 4]
    for at in range(0, len(text) - LENGTH + 1, SLICE):
        totals = FIRST.totals(text[at:at + SLICE + LENGTH - 1])
        anchors = least(FIRST.each(totals, ANCHOR).view(np.int64), LENGTH - ANCHOR + 1)
        new = changes(anchors)
        new[edges[slice(*np.searchsorted(edges, [at, at + len(new)]))] - at] = True
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(new))
        found.append([begin + at, end + at, mixed(anchors[begin].view(np.uint64)).view(np.int64),
                      FIRST.between(totals, begin, end + LENGTH - 1).view(np.int64)])
    begin, end, anchor, run = (np.concatenate(parts) for parts in zip(*found))
    doc = np.searchsorted(stops, begin, "right")
    inside = begin + LENGTH <= stops[doc]
    return Runs(*(values[inside] for values in (begin, end, doc, anchor, run)))


def single_starts(text: bytes, starts: np.ndarray, stops: np.ndarray) -> Runs:
    """Single starts in the form of runs, named by two hashes of their string."""
    text = np.frombuffer(text, np.uint8)
    keys = [np.empty(len(starts), np.int64) for _ in range(2)]
    cuts = np.searchsorted(starts, np.arange(0, len(text) + SLICE, SLICE))
    for at, low, high in zip(range(0, len(text), SLICE), cuts, cuts[1:]):
        if low < high:
            piece, begin = text[at:at + SLICE + LENGTH - 1], starts[low:high] - at
            for key, hasher in zip(keys, (SECOND, FIRST)):
                key[low:high] = hasher.between(hasher.totals(piece), begin, begin + LENGTH).view(np.int64)
    return Runs(starts, starts + 1, np.searchsorted(stops, starts, "right"), *keys)


def stretches(begin: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Ascending stretches with those joined that touch."""
    apart = begin[1:] != end[:-1]
    return [begin[np.append(True, apart)[:len(begin)]], end[np.append(apart, True)[:len(end)]]]


def spelled_out(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the stretches."""
    size = end - begin
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)


def packed(batches):
    """Rows (row, doc_id, text) as blocks of whole texts; ``block`` is the first row's number."""
    def block(first, ids, texts):
        joined = b"".join(texts)
        return pd.DataFrame({"block": [first], "ids": [ids], "stops": [np.cumsum([len(t) for t in texts])],
                             "text": [zstandard.compress(joined, 5)], "size": [len(joined)]})
    first, ids, texts, size = None, [], [], 0
    for batch in batches:
        for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
            first = row if first is None else first
            ids.append(doc_id)
            texts.append(text or b"")
            size += len(texts[-1]) + 1
            if size >= BLOCK_BYTES:
                yield block(first, ids, texts)
                first, ids, texts, size = None, [], [], 0
    if ids:
        yield block(first, ids, texts)


def side_by_side(anchor: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order with equal runs side by side under the upper half of their anchor, and where in it another run begins."""
    key = anchor >> 32 << 32 | (run >> 32) & 0xFFFFFFFF
    order = np.argsort(key)
    new = changes(anchor[order], run[order])
    if (new & ~changes(key[order])).any():  # Different runs share a key and may lie mixed; this is rare.
        order = np.lexsort((run, anchor))
        new = changes(anchor[order], run[order])
    return order, new


def group_sizes(anchor: np.ndarray) -> np.ndarray:
    """For each of the ordered anchors, how many share its upper half."""
    sizes = np.diff(np.flatnonzero(changes(anchor >> 32)), append=len(anchor))
    return np.repeat(sizes, sizes)


class Distinct:
    """A block's distinct runs in the order of their anchors, each with its smallest document.

    The upper half of an anchor picks the bucket, the lower half tells it apart there.
    An anchor with very many runs is dealt once, as SEVERAL.
    """

    def __init__(self, found: Runs, ids: np.ndarray):
        order, new = side_by_side(found.anchor, found.run)
        heads = np.flatnonzero(new)
        self.of = np.empty(len(order), np.int64)
        self.of[order] = np.cumsum(new) - 1
        self.first = np.minimum.reduceat(ids[found.doc[order]], heads) if len(heads) else heads
        self.anchor, self.run = found.anchor[order[heads]], found.run[order[heads]]
        sizes = group_sizes(self.anchor)
        self.open, crowded = sizes > 1, sizes > MANY_RUNS
        self.run[crowded] = SEVERAL
        self.dealt = np.flatnonzero(~crowded | changes(self.anchor))

    def report(self, block: int, buckets: int) -> pd.DataFrame:
        """The runs in lists by bucket; ``place`` is where a list begins among all that are dealt."""
        anchor = self.anchor[self.dealt]
        bucket = ((anchor >> 32) + (1 << 31)) * buckets >> 32
        cuts = np.flatnonzero(changes(bucket))
        lists = {"anchor": anchor.astype(np.int32), "run": self.run[self.dealt], "first": self.first[self.dealt]}
        return pd.DataFrame({"bucket": bucket[cuts], "block": block, "place": cuts, **{n: split(v, cuts) for n, v in lists.items()}})

    def judged(self, row) -> tuple[np.ndarray, np.ndarray]:
        """For every run of the block, the first document that holds it anywhere, and whether its anchor has other runs."""
        if row.place is not None:
            told = self.dealt[row.place]
            self.first[told] = row.first
            self.open[told] |= row.open
        return self.first[self.of], self.open[self.of]


def split(values: np.ndarray, cuts: np.ndarray) -> pd.Series:
    """The lists that begin at ``cuts``; a column of lists even if there are none."""
    return pd.Series(np.split(values, cuts[1:]) if len(cuts) else [], dtype=object)


def compared(group: pd.DataFrame) -> pd.DataFrame:
    """For each block, its runs that an earlier document holds or whose anchor has other runs: first document, and if open."""
    sizes = group["run"].map(len).to_numpy()
    anchor, run, own = (np.concatenate(group[n].to_list()) for n in ("anchor", "run", "first"))
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(run)) + np.repeat(group["place"].to_numpy() - starts, sizes)
    anchor = anchor.astype(np.int64) << 32
    order, new = side_by_side(anchor, run)
    heads = np.flatnonzero(new)
    several = group_sizes(anchor[order[heads]]) > 1
    of = np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    first, several = np.minimum.reduceat(own[order], heads)[of], several[of]
    news = np.flatnonzero((several | (own > first)) & (run != SEVERAL))
    cuts = np.searchsorted(news, starts)
    lists = {n: pd.Series(np.split(v[news], cuts[1:]), dtype=object) for n, v in zip(ANSWER, (place.astype(np.int32), first, several))}
    return pd.DataFrame({"block": group["block"].to_numpy(), **lists})[np.diff(cuts, append=len(news)) > 0]


def report(buckets: int):
    """The runs of each block."""
    def run(batches):
        for batch in batches:
            for row in batch.itertuples():
                yield Distinct(runs(zstandard.decompress(row.text), row.stops), row.ids).report(row.block, buckets)
    return run


def judge(batches):
    """For each block, the stretches of copied and of unsure starts."""
    for batch in batches:
        for row in batch.itertuples():
            found = runs(zstandard.decompress(row.text), row.stops)
            first, unsure = Distinct(found, row.ids).judged(row)
            copied = row.ids[found.doc] > first
            sides = [stretches(found.begin[s], found.end[s]) for s in (copied, unsure & ~copied)]
            yield pd.DataFrame([(row.block, *sides)], columns=["block", "copied", "unsure"])


def report_starts(buckets: int):
    """The unsure starts of each block, as runs."""
    def run(batches):
        for batch in batches:
            for row in batch.itertuples():
                if len(row.unsure[0]):
                    starts = single_starts(zstandard.decompress(row.text), spelled_out(*row.unsure), row.stops)
                    yield Distinct(starts, row.ids).report(row.block, buckets)
    return run


def cut(batches):
    """Each document of a block without the bytes that its copied starts cover."""
    for batch in batches:
        for row in batch.itertuples():
            text = zstandard.decompress(row.text)
            late = single_starts(text, spelled_out(*row.unsure), row.stops)
            late = late.begin[row.ids[late.doc] > Distinct(late, row.ids).judged(row)[0]]
            yield without(text, row.ids, row.stops, np.append(row.copied[0], late), np.append(row.copied[1], late + 1))


def without(text: bytes, ids: np.ndarray, stops: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """The documents of a block without the bytes that the starts in these stretches cover."""
    order = np.argsort(begin)
    begin, end = begin[order], end[order] + LENGTH - 1
    doc = np.searchsorted(stops, begin, "right")
    new = np.append(True, (begin[1:] > end[:-1]) | (doc[1:] != doc[:-1]))[:len(begin)]
    begin, end, doc = begin[new], end[np.append(new[1:], True)[:len(end)]], doc[new]
    left = b"".join(text[a:b] for a, b in zip(np.append(0, end), np.append(begin, len(text))))
    size = np.diff(stops, prepend=0)
    removed = np.bincount(doc, end - begin, len(ids)).astype(np.int64)
    cuts = np.append(0, np.cumsum(size - removed))
    return pd.DataFrame({"doc_id": ids, "n_bytes": size, "n_removed": removed, "n_spans": np.bincount(doc, minlength=len(ids)),
                         "kept": [left[a:b] for a, b in zip(cuts, cuts[1:])]})


def answered(reports: DataFrame) -> DataFrame:
    """What each block needs to know about its runs, in one row of lists."""
    schema = "block long, " + ", ".join(f"{n} array<{t}>" for n, t in ANSWER.items())
    answers = saved(reports.groupBy("bucket").applyInPandas(compared, schema), "repeats", free_shuffles=True)
    return answers.groupBy("block").agg(F.collect_list(F.struct(*ANSWER)).alias("all")).select(
        "block", *[F.flatten(F.col(f"all.{n}")).alias(n) for n in ANSWER])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept (the other bytes) for every row.

    Texts are judged as they came, in UTF-8; null texts are empty. Rows that share
    an id never count as earlier than each other, and rows without one come last.
    Texts under ``LENGTH`` bytes stay whole.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text"))
    blocks = saved_by(rows.mapInPandas(packed, BLOCK), "repeats", "block")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    buckets = size // (LENGTH - ANCHOR) * 2 // BUCKET_RUNS + 1
    blocks = blocks.drop("size")
    runs_told = answered(blocks.mapInPandas(report(buckets), REPORT))
    judged = blocks.join(runs_told, "block", "left").mapInPandas(judge, "block long, copied array<array<long>>, unsure array<array<long>>")
    blocks = blocks.join(saved(judged, "repeats", free_shuffles=True), "block")
    starts_told = answered(blocks.mapInPandas(report_starts(buckets), REPORT))
    done = blocks.join(starts_told, "block", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones hold, and a digest of what is left."""
    found = remove_repeated_text(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
