"""Hard negatives: rows of another label that score almost as high against an anchor as its positives do.

Anchors are taken in blocks of bounded size, and every task scores its rows against the
whole block.  It passes on only what can still be returned: for each anchor the best rows
of its own label, then, with the positives known, the best rows of other labels within
reach of each positive.  A secondary sort brings each anchor's rows together by descending
score, and one pass over them opens a window at every positive and fills it with the
negatives that follow; no anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import materialize

#: Most bytes of anchor vectors sent to the tasks at once.
BLOCK_BYTES = 32_000_000
#: Anchors whose scores a task holds at once.
STRIP = 128
#: Each component is multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256.0
_FOUND = "anchor long, id long, score long, negative boolean"
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    lowest: int = 30,
    highest: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows for which ``anchor`` holds.  A score is the inner product of two
    vectors scaled to whole numbers; higher scores come first, then smaller ids.  The
    ``positives`` first other rows of an anchor's label are its positives.  Each of them gets
    the ``negatives`` first rows of other labels that score between ``lowest`` and ``highest``
    percent of it, ranked from 1.

    Rows take no part without an id, a label or a vector, or with a null or non-finite
    component, nor do vectors of another length than the anchor's.  Repeated rows count
    once; an anchor id with several vectors goes by the least of them.  An empty table, or one without anchors, gives no rows.  Other
    columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), anchor.alias("anchor")
    )
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    anchors = materialize(anchors, "mining-anchors")
    size = anchors.agg(F.sum(8 * F.size("vector") + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    rows = rows.drop("anchor")
    mined = []
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toPandas()
        near = rows.mapInPandas(_best(rows, part, [[(None, None)]] * len(part), positives, same=True), _FOUND)
        place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
        near = materialize(near.distinct().withColumn("place", place).where(F.col("place") <= positives).drop("place"), "mining-positives")
        reach: dict[int, list] = {}
        for a, score in near.select("anchor", "score").distinct().toPandas().itertuples(index=False):
            reach.setdefault(a, []).append((lowest * score, highest * score))
        far = rows.mapInPandas(_best(rows, part, [reach.get(a, []) for a in part["id"]], negatives, same=False), _FOUND)
        # Positives come before negatives of the same score, which may still belong to them.
        ordered = near.union(far).repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
        mined.append(materialize(ordered.mapInPandas(_windows(negatives, lowest, highest), _MINED), "mining-negatives"))
    out = mined[0]
    for more in mined[1:]:
        out = out.union(more)
    return out


def _scaled(vectors) -> np.ndarray:
    return np.floor(np.stack([np.asarray(v, np.float64) for v in vectors]) * SCALE)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while every partial sum is a whole number below 2**53."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _first(score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id; rows equal in both count once."""
    order = np.lexsort((ids, -score))
    score, ids = score[order], ids[order]
    new = np.ones(len(order), bool)
    new[1:] = (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
    return order[new][:n]


def _best(rows: DataFrame, anchors: pd.DataFrame, reach: list[list[tuple]], n: int, same: bool):
    """A function from a task's rows to each anchor's ``n`` best of them within every range of ``reach``.

    Ranges hold a hundred times a score.  ``same`` asks for rows of the anchor's label, otherwise for all others.
    """
    by_length: dict[int, list[int]] = {}
    for i, v in enumerate(anchors["vector"]):
        by_length.setdefault(len(v), []).append(i)
    groups = {k: (np.array(at), _scaled(anchors["vector"].iloc[at])) for k, at in by_length.items()}
    shared = rows.sparkSession.sparkContext.broadcast((anchors["id"].to_numpy(np.int64), anchors["label"].to_numpy(), groups, reach))

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, labels, groups, reach = shared.value
        none = np.zeros(0, np.int64)
        kept = [(none, none)] * len(names)
        for frame in frames:
            length = frame["vector"].map(len).to_numpy()
            for k, (at, vectors) in groups.items():
                part = frame[length == k]
                if not len(part):
                    continue
                ids, label, scaled = part["id"].to_numpy(np.int64), part["label"].to_numpy(), _scaled(part["vector"])
                for low in range(0, len(at), STRIP):
                    for i, score in zip(at[low : low + STRIP], _scores(vectors[low : low + STRIP], scaled)):
                        chosen = (label == labels[i]) & (ids != names[i]) if same else label != labels[i]
                        score, id_ = np.concatenate((kept[i][0], score[chosen])), np.concatenate((kept[i][1], ids[chosen]))
                        best = []
                        for least, most in reach[i]:
                            inside = np.arange(len(score)) if least is None else np.flatnonzero((100 * score >= least) & (100 * score <= most))
                            best.append(inside[_first(score[inside], id_[inside], n)])
                        best = np.unique(np.concatenate(best)) if best else none
                        kept[i] = (score[best], id_[best])
        count = [len(score) for score, _ in kept]
        if sum(count):
            yield pd.DataFrame(
                {"anchor": np.repeat(names, count), "id": np.concatenate([i for _, i in kept]), "score": np.concatenate([s for s, _ in kept]), "negative": not same}
            )

    return scan


def _windows(negatives: int, lowest: int, highest: int):
    """A function over rows sorted by anchor and descending score: each positive opens a window, each negative enters those in reach."""

    def mine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, opened, before = None, [], None
        for frame in frames:
            out = []
            for row in frame[["anchor", "negative", "id", "score"]].itertuples(index=False, name=None):
                if row == before:
                    continue
                before = row
                a, negative, id_, score = row
                if a != anchor:
                    anchor, opened = a, []
                if not negative:
                    opened.append([id_, score, 0])
                    continue
                for window in opened:
                    if window[2] < negatives and lowest * window[1] <= 100 * score <= highest * window[1]:
                        window[2] += 1
                        out.append((a, window[0], window[2], id_, window[1], score))
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return mine
