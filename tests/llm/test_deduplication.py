"""Near-copy groups of texts and vectors against comparisons of all pairs."""

import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus_rows import documents
from vitrina.llm import jaccard_join
from vitrina.llm.components import connected_components
from vitrina.llm.embedding_dedup import embedding_groups
from vitrina.llm.jaccard_join import similarity_groups
from vitrina.llm.shingles import shingle_sets


def components(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def smallest_ids(ids, roots):
    least = {}
    for i, r in zip(ids, roots):
        if i is not None:
            least[r] = min(least.get(r, i), i)
    return [least.get(r) for r in roots]


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (2, 40)])
def test_text_groups_equal_all_pairs(spark, words, percent):
    rows = documents()
    sets = [shingles(t, words) for _, t in rows]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    ids = [i for i, _ in rows]
    expected = sorted(zip(ids, map(len, sets), smallest_ids(ids, components(len(rows), links))), key=repr)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n long, node int")
    assert sorted(map(tuple, similarity_groups(docs, words, percent).collect()), key=repr) == expected


def test_a_group_larger_than_a_tile_keeps_its_links(spark, monkeypatch):
    """A chain of texts, each similar to its neighbours only, dealt into many tiles."""
    monkeypatch.setattr(jaccard_join, "TILE", 500)
    rng = random.Random(8)
    words = [f"w{rng.randrange(10**9)}" for _ in range(700)]
    rows = [(1000 - i, " ".join(words[i * 5 : i * 5 + 105])) for i in range(110)] + [(5, " ".join(words[::-1]))]
    got = {r.doc_id: r.component_id for r in similarity_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 891 for i, _ in rows[:-1]} | {5: 5}


def test_text_groups_of_an_empty_table(spark):
    assert similarity_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hashing_a_batch_takes_less_memory_than_its_texts():
    texts = pa.array([f"{i} " + "some words of a text " * 200 for i in range(2_000)])
    tracemalloc.start()
    try:
        sizes = {len(found) for found in shingle_sets(texts, 5)}
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == {6}
    assert peak < texts.nbytes


def test_tree_finds_every_pair_that_passes_the_bound():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 6, (40, 128))
    counts = np.concatenate([base + (rng.random(base.shape) < 0.03) for _ in range(8)]).astype(np.int32)
    counts = counts[np.argsort(counts.sum(axis=1))]
    sizes = counts.sum(axis=1).astype(np.int64)
    levels = jaccard_join.tree(counts, sizes)
    got = {(i, j) for i in range(len(counts)) for j in jaccard_join.reachable(levels, i, 80)[0].tolist() if j > i}
    expected = {
        (i, j) for i in range(len(counts)) for j in range(i + 1, len(counts))
        if 180 * np.minimum(counts[i], counts[j]).sum() >= 80 * (sizes[i] + sizes[j])
    }
    assert got == expected


def test_vector_groups_equal_all_pairs(spark):
    rng = random.Random(11)
    rows = []
    for i in range(60):
        vector = [rng.gauss(0, 1) for _ in range(12)]
        for copy in range(i % 4 + 1):
            rows.append((len(rows), [x + rng.gauss(0, 0.05) * copy for x in vector], i % 3))
    rows += [(900, None, 1), (901, [0.0] * 12, 1), (902, [math.nan] * 12, 1), (903, [None] * 12, 1), (904, [], 1), (905, rows[0][1], None), (906, [1.0, 2.0], 1), rows[0]]
    usable = [r[2] is not None and bool(r[1]) and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    unit = [np.array(r[1]) / np.linalg.norm(r[1]) if u else None for r, u in zip(rows, usable)]
    links = [
        (i, j) for i in range(len(rows)) for j in range(i)
        if usable[i] and usable[j] and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98
    ]
    ids = [r[0] for r in rows]
    least = smallest_ids(ids, components(len(rows), links))
    degree = [sum(i in p for p in links) for i in range(len(rows))]
    expected = sorted(zip(ids, degree, least, [i == c for i, c in zip(ids, least)]))
    vectors = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, label int, n int")
    assert sorted(map(tuple, embedding_groups(vectors).collect())) == expected


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 5), (9, 9)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {3: 3, 5: 3}
