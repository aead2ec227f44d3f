"""Tokenise documents and pack them into as few sequences of a fixed length as possible.

Packing is best-fit decreasing in bulk.  Spark sorts the pieces by length and ranks them
within each length; pieces of one length are interchangeable, and so are gaps of one size.
Each round therefore matches a whole length at once: its successor among the gap sizes is
the tightest gap that fits, the rank of a piece says which of the equal gaps it gets, the
gaps shrink, and the next round follows.  The rounds see one row per length, at most as
many as a sequence has tokens, however many documents there are.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import materialize

#: How the byte-level BPE splits text before merging: contractions, letters, digits, other signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The one special token of the vocabulary.
SPECIAL = "<|endoftext|>"
_loaded: dict[str, tiktoken.Encoding] = {}


def _encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file, loaded once per process."""
    if ranks_file not in _loaded:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _loaded[ranks_file] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
    return _loaded[ranks_file]


def token_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    ranks_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's token ids, cut only where it is longer than ``capacity``.

    A document is its tokens and then ``end_id``; null and empty texts are ``end_id``
    alone.  All pieces but a longer document's first are full.  ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit integers.  Every executor must reach
    ``ranks_file`` (by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``) at the same path.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(path)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                ids = encoding.encode_to_numpy(text, allowed_special="all")
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((i, k, a, b - a, ids[a:b].tobytes()))
                    size += 4 * (b - a)
                if size > 4_000_000:
                    yield _batch(batch, rows)
                    rows, size = [], 0
            if rows:
                yield _batch(batch, rows)

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    at, piece, start, length, ids = zip(*rows)
    columns = [batch.column("doc_id").take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their sequence and place in it.

    ``pieces`` has a ``length`` from 1 to ``capacity`` in each row and any other columns,
    except the two that are added.  Sequences are filled without gaps from offset 0.  An
    empty table gives an empty one; repeated rows are packed one by one.
    """
    numbered = materialize(pieces.withColumn("__row", F.monotonically_increasing_id()), "packing-pieces")
    numbered = numbered.withColumn("__part", F.shiftright("__row", 33))
    counts = materialize(numbered.groupBy("length", "__part").agg(F.count(F.lit(1)).alias("__n")), "packing-lengths")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    if any(not 1 <= n <= capacity for n in totals):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    places = pieces.sparkSession.createDataFrame(
        best_fit_runs(totals, capacity), "length long, first long, last long, per_sequence long, sequence long, base long"
    )
    earlier = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("length", "__part").orderBy("__row")) - 1
    ranked = numbered.withColumn("__rank", within).join(before, ["length", "__part"])
    ranked = ranked.withColumn("__rank", F.col("__rank") + F.col("__before"))
    p = F.broadcast(places.withColumnRenamed("length", "__length"))
    place = F.col("__rank") - F.col("first")
    return ranked.join(p, (F.col("length") == F.col("__length")) & F.col("__rank").between(F.col("first"), F.col("last"))).select(
        *[ranked[c] for c in pieces.columns],
        (F.col("sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("base") + place % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def best_fit_runs(totals: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where best-fit decreasing puts ``totals[length]`` pieces of each length.

    A result row says: of the pieces of this length, those ranked ``first`` to ``last``
    go ``per_sequence`` at a time into consecutive sequences from ``sequence`` on,
    beginning at offset ``base``.
    """
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    places, opened = [], 0

    def release(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in runs:
                runs[gap] = []
                insort(gaps, gap)
            runs[gap].append((sequence, n))

    for length in sorted(totals, reverse=True):
        rank, left = 0, totals[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                sequence, n = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                gap, sequence, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = gap // length
            used = min(left, each * n)
            full, rest = divmod(used, each)
            places.append((length, rank, rank + used - 1, each, sequence, capacity - gap))
            release(gap - each * length, sequence, full)
            release(gap - rest * length, sequence + full, 1 if rest else 0)
            release(gap, sequence + full + (rest > 0), n - full - (rest > 0))
            rank, left = rank + used, left - used
    return places
