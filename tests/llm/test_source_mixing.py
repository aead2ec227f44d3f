"""Source mixing: targets against a plain loop, and taken words close to them."""

import random
from collections import Counter, defaultdict

import numpy as np

from vitrina.llm import queries, source_mixing

SCHEMA = "doc_id long, text string, source string, size string, n string"


def _docs(seed=1):
    """Six sources from a few words to many; one is null, one empty; null, blank and repeated rows."""
    rng = random.Random(seed)
    rows = []
    for source, n in (("b", 400), ("a", 150), ("é", 90), ("Z", 1), ("", 3), (None, 60)):
        for _ in range(n):
            rows.append((len(rows), " ".join(["word"] * int(rng.paretovariate(1.2) * 5)), source))
    return rows + [(9001, None, "a"), (9002, " \n", "b"), (None, "no id\there", "b"), rows[5], rows[5]]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def _targets(sizes, weights=(1, 2, 3), most=3):
    """Hand out the words by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and open_:
        share = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += share * weight[s]
        full = {s for s in open_ if target[s] >= most * sizes[s]}
        left = sum(target[s] - most * sizes[s] for s in full)
        target |= {s: float(most * sizes[s]) for s in full}
        open_ -= full
    return target


def test_targets_and_taken_words(spark):
    rows = _docs()
    got = source_mixing.mix_sources(_frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.size, r.source) for r in got) == Counter((i, len((t or "").split()), s) for i, t, s in rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
        assert r.taken == r.copies * r.size <= 3 * r.size
    want = _targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-3
    for source, words in taken.items():
        assert abs(words - want[source]) <= max(longest[source] / 2, 1)
    assert abs(taken["b"] - want["b"]) <= 5


def test_small_blocks_and_partitions_change_little_or_nothing(spark, monkeypatch):
    docs = _frame(spark, _docs())
    once = sorted(map(tuple, source_mixing.mix_sources(docs).collect()), key=repr)
    assert once == sorted(map(tuple, source_mixing.mix_sources(docs.repartition(7)).collect()), key=repr)
    monkeypatch.setattr(source_mixing, "BLOCK", 100)
    monkeypatch.setattr(source_mixing, "CHANGE", 8)
    got = source_mixing.mix_sources(docs).where("source = 'b'").collect()
    assert abs(sum(r.taken for r in got) - got[0].target) <= 5


def test_exchange_keeps_words_and_averages():
    words, ends = np.array([30.0, 10.0]), []
    for drawn in np.linspace(0, 1, 1001)[:-1]:
        part = np.array([0.4, 0.7])
        left = source_mixing.exchange(words, part, 0, 1, drawn)
        assert abs(part @ words - 19) < 1e-9 and part[1 - left] in (0, 1)
        ends.append(part)
    assert np.allclose(np.mean(ends, axis=0), [0.4, 0.7], atol=1e-3)


def test_no_documents(spark):
    assert source_mixing.mix_sources(_frame(spark, [])).count() == 0


def test_named_job(spark, odd):
    got = queries.mixed_sources(spark, odd)
    assert got.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert got.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
