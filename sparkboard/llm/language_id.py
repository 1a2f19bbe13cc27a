"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long. A byte's
probability comes from the longest known context, or, after an escape, from the
next shorter one without the bytes already ruled out. The statistics are frozen
after training, so the code length of a text is a sum of table entries, and the
language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkboard.llm.tables import in_fold, saved, table

ORDER = 3
SLICE = 1 << 20


def grams(text: str):
    """Each byte with the three before it, as one number, in slices of bounded size."""
    data = np.frombuffer(b"   " + text.encode("utf-8", "replace") + b" ", np.uint8)
    for at in range(0, len(data) - ORDER, SLICE):
        s = data[at:at + SLICE + ORDER].astype(np.uint32)
        yield s[:-3] << 24 | s[1:-2] << 16 | s[2:-1] << 8 | s[3:]


def places(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in the sorted known ones, and whether it does."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


@dataclass(frozen=True)
class Level:
    """Contexts of one length: bits of the bytes seen after them, and of an escape to the next shorter context.

    Both have a column per language. ``grams`` are those seen in any language.
    """
    mask: int
    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def code_lengths(levels: list[Level], codes: np.ndarray):
    """(positions, bits) parts that add up to the code length of every gram, longest contexts first."""
    left = np.arange(len(codes))
    for level in reversed(levels):
        part = codes[left] & np.uint32(level.mask)
        at, hit = places(level.grams, part)
        yield left[hit], level.bits[at[hit]]
        left, part = left[~hit], part[~hit]
        if not len(left):
            return
        at, known = places(level.contexts, part >> 8)
        yield left[known], level.escapes[at[known]]


def add_level(levels: list[Level], counts: pd.DataFrame, languages: list[str]) -> Level:
    """The next longer contexts, from the (lang, gram, n) seen after them.

    An unseen byte costs an escape and its code length after the shorter context,
    shared out among the bytes not seen here.
    """
    union = np.unique(counts["gram"].to_numpy(np.uint32))
    contexts = np.unique(union >> 8)
    bits = np.zeros((len(union), len(languages)))
    for at, part in code_lengths(levels, union):
        bits[at] += part
    escapes = np.zeros((len(contexts), len(languages)))
    for i, lang in enumerate(languages):
        rows = counts[counts["lang"] == lang]
        gram, n = rows["gram"].to_numpy(np.uint32), rows["n"].to_numpy(float)
        at, context = np.searchsorted(union, gram), np.searchsorted(contexts, gram >> 8)
        total, distinct = np.bincount(context, n, len(contexts)), np.bincount(context, minlength=len(contexts))
        free = np.maximum(1 - np.bincount(context, np.exp2(-bits[at, i]), len(contexts)), 1e-9)
        known = total > 0
        escapes[known, i] = -np.log2(np.minimum(distinct[known] / (total + distinct)[known] / free[known], 1e9))
        bits[:, i] += escapes[np.searchsorted(contexts, union >> 8), i]
        bits[at, i] = -np.log2(n / (total + distinct)[context])
    return Level(256 ** len(levels) - 1, union, bits.astype(np.float32), contexts, escapes.astype(np.float32))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    levels: list[Level]

    def predict(self, text: str | None) -> tuple[str | None, float]:
        total = np.zeros(len(self.languages))
        for codes in grams(text or ""):
            for _, bits in code_lengths(self.levels, codes):
                total += bits.sum(axis=0, dtype=np.float64)
        best = int(total.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum())

    def column(self, text: Column) -> Column:
        @F.pandas_udf("lang string, score double")
        def run(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.predict(t) for t in texts], columns=["lang", "score"])
        return run(text)


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over the whole texts of all rows with a language."""
    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                parts, size = [], 0
                for codes in (c for t in texts for c in grams(t)):
                    parts.append(codes)
                    size += len(codes)
                    if size > SLICE * 4:
                        gram, n = np.unique(np.concatenate(parts), return_counts=True)
                        yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})
                        parts, size = [], 0
                if parts:
                    gram, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    return rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, max_contexts: int = 8192) -> LanguageModel | None:
    """Context trees of every ``lang`` value, from all rows; None without any text.

    Each language keeps its own ``max_contexts`` most frequent contexts of each
    length (a bound on the model's size); after rarer ones, the next shorter
    context decides.
    """
    counts = saved(count_grams(docs), "languages")
    languages = [r.lang for r in counts.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return None
    # Before any context, all bytes are equally likely.
    even = np.full((256, len(languages)), 8, np.float32)
    levels = [Level(255, np.arange(256, dtype=np.uint32), even, np.zeros(1, np.uint32), even[:1] * 0)]
    for order in range(ORDER + 1):
        seen = counts.groupBy("lang", (F.col("gram") % 256 ** (order + 1)).alias("gram")).agg(F.sum("n").alias("n"))
        context = F.expr("gram div 256").alias("context")
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "context"))
        kept = seen.groupBy("lang", context).agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= max_contexts)
        rows = seen.withColumn("context", context).join(kept.select("lang", "context"), ["lang", "context"]).select("lang", "gram", "n")
        levels.append(add_level(levels, rows.toArrow().to_pandas(), languages))
    return LanguageModel(languages, levels)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score of every row; ``und`` and 0 for texts without letters, or without a model."""
    if model is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    judged = docs.select("doc_id", letters.alias("letters"), model.column(F.col("text")).alias("judged"))
    return judged.select("doc_id", F.when(F.col("letters"), F.col("judged.lang")).otherwise("und").alias("lang_pred"),
                         F.when(F.col("letters"), F.col("judged.score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one of four folds is held out of the training."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(~in_fold(F.col("doc_id"), 4, 2)))
    return identify(docs, model).select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
