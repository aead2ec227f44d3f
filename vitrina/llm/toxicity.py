"""Score documents for toxicity with gradient-boosted trees over dense features of the whole text.

The features are densities of a learned lexicon, insults near second-person words,
capitals, punctuation and obfuscated spellings.  Isotonic regression turns the trees'
margin into a probability.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.letters import characters, codes, letter_words
from vitrina.session import materialize

#: Most labelled documents that a model is fitted on; beyond it, a hash of their ids picks that many.
SAMPLE = 20_000
#: Most lexicon entries, those with the strongest evidence first.
LEXICON = 5_000
#: Most words whose weights a task remembers.
WORDS = 100_000
#: Second-person words of the languages at hand.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tus ti tuyo usted ustedes".split())
#: Insults known without any labels.
INSULTS = "idiot stupid moron loser scum trash pathetic worthless disgusting clown dumb fool garbage".split()
#: Lengths of word beginnings that the lexicon may hold, for inflected and compound words.
STEMS = range(4, 9)


class ToxicityModel:
    """A lexicon, trees and a calibration; made by :func:`fit`.  Without trees, every text has the score ``share``."""

    def __init__(self, lexicon: dict[str, float], trees=None, calibration=None, share: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.share = lexicon, trees, calibration, share

    def score(self, docs: DataFrame, text_col: str = "text", name: str = "score") -> DataFrame:
        """``docs`` with ``name``, the probability from 0 to 1 that a document is toxic.

        Null and empty texts are scored like any text without words.  No other column is read;
        one called ``name`` is replaced.
        """
        docs = docs.drop(name)
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.share))
        margins = self.trees.transform(docs.withColumn("__features", features(self.lexicon)(text_col)))
        scored = self.calibration.transform(margins.withColumn("__margin", _margin()))
        return scored.select(*[docs[c] for c in docs.columns], F.least(F.greatest("__score", F.lit(0.0)), F.lit(1.0)).alias(name))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labelled`` documents, at most about ``sample`` of them; rows with a null text or label are left out.

    The lexicon, the trees and the calibration each learn from their own part, so that
    none trusts what another has seen.  Where the trees would see only one label, or nothing is
    left for the calibration, the model gives every text the share of toxic documents.
    """
    rows = labelled.select(F.xxhash64(id_col).alias("h"), F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    rows = rows.where("text is not null and label is not null")
    total = rows.count()
    if total > sample:
        rows = rows.where(F.pmod("h", F.lit(1_000_000)) < int(1_000_000 * sample / total))
    rows = materialize(rows.withColumn("part", F.pmod(F.shiftright("h", 24), F.lit(10))), "toxicity-sample")
    lexicon = learn_lexicon(rows.where("part < 4"))
    measured = rows.select("part", "label", features(lexicon)("text").alias("__features")).repartition(4, "label", "part")
    measured = materialize(measured, "toxicity-features")
    use = F.when(F.col("part") > 7, "calibration").when(F.col("part") > 3, "trees").otherwise("lexicon").alias("use")
    seen = {(r["use"], r["label"]): r["count"] for r in measured.groupBy(use, "label").count().collect()}
    if not {("trees", 0.0), ("trees", 1.0)} <= set(seen) or "calibration" not in {name for name, _ in seen}:
        return ToxicityModel(lexicon, share=sum(n for (_, label), n in seen.items() if label == 1) / max(sum(seen.values()), 1))
    booster = GBTClassifier(
        featuresCol="__features", labelCol="label", predictionCol="__class", maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=7
    )
    booster.setRawPredictionCol("__raw").setProbabilityCol("__p")
    trees = booster.fit(measured.where("part between 4 and 7"))
    margins = trees.transform(measured.where("part > 7")).select("label", _margin().alias("__margin"))
    calibration = IsotonicRegression(featuresCol="__margin", labelCol="label", predictionCol="__score").fit(margins)
    return ToxicityModel(lexicon, trees, calibration)


def _margin() -> Column:
    return vector_to_array("__raw")[1]


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Words and word beginnings with their log odds of standing in toxic documents, from ``(text, label)``."""
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = totals.get(1.0, 0) + 1, totals.get(0.0, 0) + 1
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.flatten(F.transform(words, lambda w: F.filter(F.array(w, *[F.when(F.length(w) > n, F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS]), lambda s: s.isNotNull())))
    odds = F.log((F.col("bad") + 0.5) / toxic) - F.log((F.col("good") + 0.5) / clean)
    found = (
        rows.select("label", F.explode(F.array_distinct(stems)).alias("entry"))
        .groupBy("entry")
        .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
        .where("bad >= 4 and length(entry) > 2")
        .withColumn("odds", odds)
        .where("odds > 2")
        .orderBy(F.desc(F.col("bad") * F.col("odds")), "entry")
        .limit(LEXICON)
        .collect()
    )
    return {w: 4.0 for w in INSULTS} | {r["entry"]: r["odds"] for r in found}


def _in_disguise(character: str) -> bool:
    return character.isdecimal() or character in "*@$"


def _disguised(signs: np.ndarray) -> int:
    """How many runs of digits and signs stand between two letters, as in ``id1ot``."""
    inside = np.concatenate(([False], characters(_in_disguise)[signs], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    framed = (begin > 0) & (end < len(signs))
    letters = characters(str.isalpha)
    return int(np.count_nonzero(letters[signs[begin[framed] - 1]] & letters[signs[end[framed]]]))


def _stretched(signs: np.ndarray) -> int:
    """How many runs of four or more equal characters there are, apart from line ends."""
    same = (signs[1:] == signs[:-1]) & (signs[1:] != ord("\n"))
    long = same[2:] & same[1:-1] & same[:-2]
    return int(np.count_nonzero(long[1:] & ~long[:-1]) + long[:1].sum())


def features(lexicon: dict[str, float]):
    """A function from a text column to its feature vector."""

    shortest = STEMS[0]
    heads = {entry[:shortest] for entry in lexicon}

    class Weights(dict):
        """The weight of each word seen so far that begins like an entry of the lexicon; the others weigh nothing."""

        def __missing__(self, word: str) -> float:
            stems = (lexicon.get(word[:n] + "*", 0.0) for n in STEMS if len(word) > n)
            self[word] = found = max(lexicon.get(word, 0.0), *stems, 0.0)
            return found

    def measure(text: str | None, known: Weights) -> list[float]:
        text = text or ""
        words = letter_words(text)
        weights = np.fromiter((known[w] if w[:shortest] in heads else 0.0 for w in words), float, len(words))
        strong = np.flatnonzero(weights > 3)
        persons = np.flatnonzero(np.fromiter(map(SECOND_PERSON.__contains__, words), bool, len(words)))
        near = np.searchsorted(persons, strong + 5, "right") > np.searchsorted(persons, strong - 5)
        signs = codes(text)
        n, size = max(len(words), 1), max(len(text), 1)
        return [
            np.count_nonzero(weights) / n,
            len(strong) / n,
            weights.sum() / n,
            weights.max(initial=0.0),
            log(1 + len(strong)),
            log(1 + len({words[i] for i in strong})),
            near.sum() / n,
            len(persons) / n,
            np.count_nonzero(characters(str.isupper)[signs]) / size,
            (text.count("!") + text.count("?")) / size,
            sum(map(text.count, "#$%&*@")) / size,
            _disguised(signs) / n,
            _stretched(signs) / n,
            log(1 + len(words)),
        ]

    @F.arrow_udf("array<double>")
    def vectors(texts: pa.Array) -> pa.Array:
        known = Weights()
        out = []
        for text in texts:  # one string at a time, however many a batch holds
            out.append(measure(text.as_py(), known))
            if len(known) > WORDS:
                known.clear()
        return pa.array(out, pa.list_(pa.float64()))

    return lambda column: array_to_vector(vectors(column))
