"""Find passages of test questions and answers in documents.

Questions and documents are normalised alike: A-Z in lower case, everything between words
one space.  All runs of ``window`` words of the test items form one Aho-Corasick automaton,
which reads each normalised text once; hits are mapped back to places in the original.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bytes of test items in one automaton, about 1 GB in memory; more items take more automata, each over all texts.
BLOCK_BYTES = 2_000_000
#: Bytes of words: digits, letters (folded to lower case) and everything beyond ASCII; the others become spaces.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_HIT = "array<struct<word:int,start:int,stop:int>>"
_built: dict[str, tuple] = {}


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    shortest: int = 1,
    keep: bool = False,
) -> DataFrame:
    """``(doc_id, n_words, hits, items)``, one row for each row of ``docs``.

    ``hits`` lists each word inside an occurring window: its number from 0 and its
    place ``[start, stop)`` in characters of the original text.  ``items`` lists the ids
    of the items that these windows belong to.  An item of fewer than ``window`` words
    is one window; an item of fewer than ``shortest`` words has none.  Null and wordless texts have no words
    and no hits.  Repeated documents each get their row; repeated items count once, and an
    item with a null id gives hits but is not listed.  No documents give no rows, and no items no hits.

    Other columns are ignored, or with ``keep`` the whole row of ``docs`` follows as ``row``,
    so that documents can be filtered by their hits without a join.
    """
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    carried = {c: f"kept_{i}" for i, c in enumerate(docs.columns) if keep and c not in (id_col, text_col)}
    out = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"), *[F.col(c).alias(n) for c, n in carried.items()]
    )
    first = [(f.name, f.dataType.simpleString()) for f in out.schema]
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        kept = ", ".join(f"{c} {t}" for c, t in [*first, *found])
        found += [(f"hits{block}", _HIT), (f"items{block}", "array<long>")]
        out = out.mapInArrow(_scan(out.sparkSession, rows, window, shortest), f"{kept}, hits{block} {_HIT}, items{block} array<long>")
    joined = {n: reduce(F.concat, [F.col(c) for c, _ in found if c.startswith(n)]) for n in ("hits", "items")}
    row = F.struct(*[F.col({id_col: "doc_id", text_col: "text"}.get(c) or carried[c]).alias(c) for c in docs.columns]) if keep else None
    return out.select("doc_id", "n_words", *[F.array_distinct(c).alias(n) for n, c in joined.items()], *([row.alias("row")] if keep else []))


def _scan(spark, rows, window: int, shortest: int):
    """A function that adds the hits of one block of items to batches of documents."""
    owners = defaultdict(set)
    for item, text in rows:
        words = text.encode().translate(_NORMAL).split()
        for i in range(max(len(words) - window, 0) + 1 if len(words) >= max(shortest, 1) else 0):
            owners[b" ".join(words[i : i + window])].add(item)
    shared = spark.sparkContext.broadcast(dict(owners))
    name = f"{spark.sparkContext.applicationId}-{id(shared)}-{len(owners)}"

    def automaton() -> ahocorasick.Automaton:
        if name not in _built:
            made = ahocorasick.Automaton()
            for passage, found in shared.value.items():
                made.add_word(f" {passage.decode('latin-1')} ", (passage.count(b" ") + 1, tuple(found)))
            made.make_automaton()
            _built.clear()
            _built[name] = made
        return _built[name]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, found = [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                normal = (text.as_py() or b"").translate(_NORMAL)
                words = normal.split()
                counts.append(len(words))
                line = f" {b' '.join(words).decode('latin-1')} "
                matches = list(automaton().iter(line)) if shared.value and words else []
                hits.append(_places(text.as_py(), normal, line, matches) if matches else [])
                found.append(sorted({i for _, (_, owner) in matches for i in owner if i is not None}))
            kept = {n: batch.column(n) for n in batch.schema.names} | {"n_words": pa.array(counts, pa.int64())}
            place = pa.list_(pa.struct([("word", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
            n = sum(c.startswith("hits") for c in kept)
            kept |= {f"hits{n}": pa.array(hits, place), f"items{n}": pa.array(found, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays(list(kept.values()), list(kept))

    return scan


def _places(text: bytes, normal: bytes, line: str, matches: list) -> list[dict]:
    """The words under all matches, with their places in characters of the original text."""
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    hit = np.zeros(len(spaces), bool)
    for end, (length, _) in matches:
        last = int(np.searchsorted(spaces, end))
        hit[last - length : last] = True
    inside = np.concatenate(([0], np.frombuffer(normal, np.uint8) != 32, [0])).astype(np.int8)
    start, stop = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [{"word": int(w), "start": int(chars[start[w]]), "stop": int(chars[stop[w]])} for w in np.flatnonzero(hit)]
