"""Identify the language of a text by unigram models over the pieces of a public vocabulary.

A word may be cut into vocabulary pieces in many ways.  Its probability in a language is the
sum over all of them, which the forward algorithm computes in one sweep; expectation
maximisation fits the piece probabilities of each language the same way.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.letters import letter_words

#: Most labelled documents of each language that the models learn from, and most different words of each, the most frequent first.
SAMPLE = 4_000
WORDS = 50_000
#: Longest part of a word that is scored at once; longer words are scored in parts of this length.
PART = 24
#: The share of a language's probability that is left for characters outside the vocabulary.
UNKNOWN = 1e-7
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The vocabulary's pieces of letters, found in many words at once by rolling hashes."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = {model.id_to_piece(i) for i in range(model.get_piece_size())}
        names = sorted(p for p in names if p == p.lower() and len(p) <= PART and re.fullmatch(r"▁?[^\W\d_]+|▁", p))
        codes, _ = self._codes(names)
        hashed = np.zeros(len(names), np.uint64)
        for k in range(codes.shape[1]):
            hashed = np.where(codes[:, k] > 0, hashed * _BASE + codes[:, k], hashed)
        self.order = np.argsort(hashed)
        self.hashes, self.longest, self.size = hashed[self.order], codes.shape[1], len(names)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(hashed >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        length = np.array([len(w) for w in words], np.int64)
        codes = np.zeros((len(words), int(length.max(initial=0))), np.uint64)
        flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        codes[np.arange(codes.shape[1]) < length[:, None]] = flat
        return codes, length

    def lattice(self, words: list[str]) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """Word lengths, and per start and stop the words with a piece there and that piece; ``size`` stands for an unknown character."""
        codes, length = self._codes(["▁" + w for w in words])
        edges = []
        for start in range(codes.shape[1]):
            hashed = np.zeros(len(words), np.uint64)
            for stop in range(start + 1, min(start + self.longest, codes.shape[1]) + 1):
                hashed = hashed * _BASE + codes[:, stop - 1]
                rows = np.flatnonzero((length >= stop) & self.seen[(hashed >> np.uint64(44)).astype(np.int64)])
                at = np.minimum(np.searchsorted(self.hashes, hashed[rows]), self.size - 1)
                known = self.hashes[at] == hashed[rows]
                if known.any():
                    edges.append((start, stop, rows[known], self.order[at[known]]))
                if stop == start + 1:
                    other = np.setdiff1d(np.flatnonzero(length >= stop), rows[known], assume_unique=True)
                    if len(other):
                        edges.append((start, stop, other, np.full(len(other), self.size)))
        return length, edges


def _forward(length: np.ndarray, edges: list, chance: np.ndarray) -> np.ndarray:
    """Per word, place and language, the summed probability of all ways to cut the word up to there."""
    sums = np.zeros((int(length.max()) + 1, len(length), chance.shape[1]))
    sums[0] = 1
    for start, stop, rows, piece in edges:
        sums[stop, rows] += sums[start, rows] * chance[piece]
    return sums


def _backward(length: np.ndarray, edges: list, chance: np.ndarray) -> np.ndarray:
    sums = np.zeros((int(length.max()) + 1, len(length), chance.shape[1]))
    sums[length, np.arange(len(length))] = 1
    for start, stop, rows, piece in reversed(edges):
        sums[start, rows] += sums[stop, rows] * chance[piece]
    return sums


def _parts(word: str) -> list[str]:
    return [word[i : i + PART] for i in range(0, len(word), PART)]


class LanguageModel:
    """Piece probabilities of each language; made by :func:`fit`."""

    def __init__(self, model_file: str, languages: list[str], chance: np.ndarray):
        self.model_file, self.languages, self.chance = model_file, languages, chance

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``lang_pred`` and ``score``, its probability among the learned languages.

        A text that is null or has no letter is ``und`` with score 0, and so is every text if
        no language was learned.  The whole text counts, and no other column is read; columns
        called ``lang_pred`` or ``score`` are replaced.
        """
        docs = docs.drop("lang_pred", "score")
        if not self.languages:
            return docs.select("*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
        shared = docs.sparkSession.sparkContext.broadcast((self.languages, self.chance))
        model_file = self.model_file

        @F.pandas_udf("lang_pred string, score double")
        def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            languages, chance = shared.value
            pieces, known, table = Pieces(model_file), {}, np.zeros((0, len(languages)))
            for texts in batches:
                out = []
                for begin in range(0, len(texts), 500):
                    found = [[p for w in letter_words(t or "") for p in (_parts(w) if len(w) > PART else (w,))] for t in texts.iloc[begin : begin + 500]]
                    fresh = sorted({w for words in found for w in words if w not in known}, key=len)
                    if len(known) > 500_000:
                        known, table, fresh = {}, table[:0], sorted({w for words in found for w in words}, key=len)
                    rows = [table]
                    for i in range(0, len(fresh), 10_000):
                        length, edges = pieces.lattice(fresh[i : i + 10_000])
                        rows.append(np.log(_forward(length, edges, chance)[length, np.arange(len(length))] + 1e-300))
                    known.update(zip(fresh, range(len(table), len(table) + len(fresh))))
                    table = np.concatenate(rows)
                    for words in found:
                        if not words:
                            out.append(("und", 0.0))
                            continue
                        total = table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                        best = int(total.argmax())
                        out.append((languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())))
                yield pd.DataFrame(out, columns=["lang_pred", "score"])

        named = docs.withColumn("__found", identify(text_col))
        return named.select(*[named[c] for c in docs.columns], "__found.lang_pred", "__found.score")


def fit(labelled: DataFrame, model_file: str | None = None, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE, rounds: int = 4) -> LanguageModel:
    """Learn each language's piece probabilities from ``labelled`` documents, at most about ``sample`` of each language.

    The most frequent words of every language count, as many of each, so that a language is
    learned alike whatever others there are.

    ``model_file`` is the vocabulary (by default ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``), at a path that every executor reaches; it is used as it is.
    Rows with a null text or language are left out.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    rows = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) * F.col("size") / (1 << 40) < sample)
    words = rows.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts = words.groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counts = counts.withColumn("place", place).where(F.col("place") <= WORDS).drop("place").orderBy("lang", "word").toPandas()
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel(model_file, [], np.zeros((0, 0)))
    parts = counts.assign(word=counts["word"].map(_parts)).explode("word")
    table = parts.pivot_table(index="word", columns="lang", values="count", aggfunc="sum", fill_value=0)[languages]
    table = table.iloc[np.argsort(table.index.str.len(), kind="stable")]
    pieces = Pieces(model_file)
    blocks = [(pieces.lattice(list(table.index[i : i + 10_000])), table.to_numpy(float)[i : i + 10_000]) for i in range(0, len(table), 10_000)]
    chance = np.full((pieces.size + 1, len(languages)), 1 / pieces.size)
    chance[-1] = UNKNOWN
    for _ in range(rounds):
        expected = np.full((pieces.size + 1, len(languages)), 0.01)
        for (length, edges), n in blocks:
            ahead, behind = _forward(length, edges, chance), _backward(length, edges, chance)
            weight = n / behind[0]
            for start, stop, rows_, piece in edges:
                share = ahead[start, rows_] * chance[piece] * behind[stop, rows_] * weight[rows_]
                for k in range(len(languages)):
                    expected[:, k] += np.bincount(piece, share[:, k], len(expected))
        chance = expected / expected[:-1].sum(axis=0)
        chance[-1] = UNKNOWN
    return LanguageModel(model_file, [str(x) for x in languages], chance)
