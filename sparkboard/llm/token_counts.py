"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character,
and dynamic programming carries the best score and its number of pieces. Ties go
to the piece that starts first; neighbouring unknown characters are one token.
No piece spans two words, so each distinct word is counted once per task.
"""

from __future__ import annotations

import os

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.llm.tables import table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 200_000


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """(piece, score) of a SentencePiece file's ordinary pieces, scored by Zipf's law from their rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [p for p in pieces if SPACE not in p[1:]]
    return [(p, -float(np.log(rank + 2.0))) for rank, p in enumerate(pieces)]


class TokenCounter:
    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.vocabulary = vocabulary
        self.automaton, self.sizes = None, {}

    def __getstate__(self):
        return {"vocabulary": self.vocabulary, "automaton": None, "sizes": {}}

    def build(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(s for _, s in self.vocabulary) - UNKNOWN_PENALTY

    def pieces(self, word: str) -> int:
        """The number of pieces on the best path through one word with its leading space mark."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)
        single = [any(size == 1 for size, _ in found) for found in ending]
        best, count, open_ = [0.0], [0], [False]
        for end, found in enumerate(ending):
            top = None
            for size, score in sorted(found, reverse=True):
                start = end + 1 - size
                if top is None or best[start] + score > top[0]:
                    top = (best[start] + score, count[start] + 1, False)
            if not single[end] and (top is None or best[end] + self.unknown > top[0]):
                top = (best[end] + self.unknown, count[end] + (not open_[end]), True)
            best.append(top[0])
            count.append(top[1])
            open_.append(top[2])
        return count[-1]

    def count(self, text: str | None) -> int:
        if self.automaton is None:
            self.build()
        total, sizes = 0, self.sizes
        for word in (text or "").split():
            n = sizes.get(word)
            if n is None:
                if len(sizes) >= REMEMBERED:
                    sizes.clear()
                n = sizes[word] = self.pieces(SPACE + word)
            total += n
        return total

    def column(self, text: Column) -> Column:
        @F.pandas_udf("long")
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series([self.count(t) for t in texts], dtype="int64")
        return run(text)


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """doc_id and n_tokens of every row; null and blank texts have none."""
    return docs.select("doc_id", TokenCounter(vocabulary).column(F.col("text")).alias("n_tokens"))


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The token count of every document; the vocabulary file defaults to the one in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, folder, "documents"), ranked_vocabulary(model_file))
