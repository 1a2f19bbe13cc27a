"""Toxic documents and the sentences that make them so, learned from document labels.

Multiple-instance learning: a sentence scores ``1 - exp(-sum of its words'
weights)``, and a document is the noisy-or of its sentences and a small base
rate. Only document labels are needed to fit the weights, which are never
negative, so ordinary sentences add nothing however many there are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.llm.tables import in_fold, saved, table

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
#: Likelihood-ratio statistic of a word in toxic documents that chance exceeds once in a thousand words.
SURPRISE = 10.8
RESULT = "score double, sentences array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    base: float
    weights: dict[str, float]

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and (start, end, score) of each sentence with evidence."""
        text = text or ""
        total, found = self.base, []
        if not self.weights.keys().isdisjoint(WORD.findall(text.lower())):
            for part in SENTENCE.finditer(text):
                words = set(WORD.findall(part.group().lower()))
                weight = sum(self.weights[w] for w in words & self.weights.keys())
                if weight:
                    total += weight
                    found.append((part.start(), part.end(), float(-np.expm1(-weight))))
        return float(-np.expm1(-total)), found

    def column(self, text: Column) -> Column:
        @F.pandas_udf(RESULT)
        def run(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.judge(t) for t in texts], columns=["score", "sentences"])
        return run(text)


def fit_noisy_or(doc: np.ndarray, word: np.ndarray, count: np.ndarray, toxic: np.ndarray, words: int, steps: int = 600,
                 rate: float = 0.05, penalty: float = 2.0) -> tuple[float, np.ndarray]:
    """Base rate and word weights of the likeliest noisy-or; ``count`` sentences of ``doc`` hold ``word``."""
    w = np.full(words + 1, 0.05)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.maximum(w[0] + np.bincount(doc, count * w[word + 1], len(toxic)), 1e-6)
        slope = np.where(toxic, -1 / np.expm1(np.minimum(z, 50)), 1.0)
        grad = np.append(slope.sum(), np.bincount(word, count * slope[doc], words) + penalty) / len(toxic)
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad * grad
        w = np.maximum(w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8), 1e-6)
    return float(w[0]), w[1:]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> ToxicityModel:
    """Fit on at most ``max_documents`` labelled documents, chosen by the hash of their id.

    Every word is weighed that stands in toxic documents more often than chance
    would put it there, however rare its language.
    Repeated labels of a document count as toxic if one is. Without labelled
    documents of both kinds, every text scores 0.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def sentence_counts(batches):
        for batch in batches:
            rows = []
            for toxic, text in zip(batch["toxic"], batch["text"]):
                seen: dict[str, int] = {}
                for part in SENTENCE.findall(text.lower()):
                    for word in set(WORD.findall(part)):
                        seen[word] = seen.get(word, 0) + 1
                rows.append((toxic, list(seen), list(seen.values())))
            yield pd.DataFrame(rows, columns=["toxic", "words", "counts"])

    # At most max_documents ids and labels are broadcast, so no text is shuffled.
    picked = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    bags = saved(picked.mapInPandas(sentence_counts, "toxic int, words array<string>, counts array<int>"), "toxicity")
    size = {r.toxic > 0: r["count"] for r in bags.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return ToxicityModel(0.0, {})
    lift = (F.col("bad") + 0.5) / size[True] / ((F.col("good") + 0.5) / size[False])
    share = size[True] / (size[True] + size[False])
    seen = F.col("bad") + F.col("good")
    surprise = 2 * (F.col("bad") * F.log(F.col("bad") / (seen * share))
                    + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (seen * (1 - share)))).otherwise(0))
    words = (bags.select("toxic", F.explode("words").alias("word")).groupBy("word")
             .agg(F.sum(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("bad"),
                  F.sum(F.when(F.col("toxic") > 0, 0).otherwise(1)).alias("good"))
             .where((F.col("bad") >= 3) & (lift > 1.5) & (surprise > SURPRISE)).orderBy("word"))
    vocabulary = [r.word for r in words.collect()]
    place = {w: i for i, w in enumerate(vocabulary)}
    found = F.filter(F.arrays_zip("words", "counts"), lambda e: e["words"].isin(vocabulary))
    rows = bags.select("toxic", found.alias("found")).collect()
    found = np.array([(i, place[e["words"]], e["counts"]) for i, row in enumerate(rows) for e in row.found], np.int64).reshape(-1, 3)
    base, weights = fit_noisy_or(*found.T, np.array([r.toxic > 0 for r in rows]), len(vocabulary))
    return ToxicityModel(base, {w: float(v) for w, v in zip(vocabulary, weights) if v > 0.01})


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, with its offending sentences; one fold of the labels is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~in_fold(F.col("doc_id"), 5, 0)))
    judged = docs.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
                         model.column(F.col("text")).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.score",
                         (F.col("judged.score") >= 0.5).cast("int").alias("predicted"), "judged.sentences")
