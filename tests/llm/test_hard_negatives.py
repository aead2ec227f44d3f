"""Hard negatives against all pairs."""

import numpy as np
from pyspark.sql import functions as F

from vitrina.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label string, score int, anchor int"


def _rows(seed=3, n=400, dims=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dims))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 5] + rng.normal(size=dims)], "abc"[int(rng.integers(3))]) for i in range(n)]
    rows += [(n + i, rows[i][1], "b") for i in range(20)]
    odd = [(900, None, "a"), (910, [1.0] * dims, None), (920, [float("nan")] * dims, "a"), (930, [None] * dims, "a"), (None, [1.0] * dims, "a")]
    return rows + odd + rows[:5] + [(940, [1.0, 2.0], "a"), (941, [1.0, 3.0], "a"), (942, [1.0, 1.0], "b"), (950, [0.0] * dims, "c")]


def _all_pairs(rows, is_anchor):
    usable = {i: (np.floor(256 * np.array(v, float)).astype(int), l) for i, v, l in rows if None not in (i, v, l) and None not in v and np.isfinite(v).all()}
    found = set()
    for a, (vector, label) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted((-int(v @ vector), i, l) for i, (v, l) in usable.items() if len(v) == len(vector) and i != a)
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            reach = [(s, i) for s, i, l in scored if l != label and 30 * -best <= 100 * -s <= 90 * -best][:10]
            found |= {(a, positive, rank, i, -best, -s) for rank, (s, i) in enumerate(reach, 1)}
    return found


def _mined(spark, rows, parts=3):
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA).repartition(parts)
    return [tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]


def test_negatives_equal_all_pairs(spark):
    got = _mined(spark, _rows())
    assert len(got) == len(set(got))
    assert set(got) == _all_pairs(_rows(), lambda i: i % 10 == 0)


def test_anchor_blocks_and_partitions_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 2_000)
    assert set(_mined(spark, _rows(), parts=7)) == _all_pairs(_rows(), lambda i: i % 10 == 0)


def test_large_components_are_multiplied_exactly():
    a, b = np.array([[2.0**27 + 1, 1.0]]), np.array([[2.0**27 + 1, 3.0]])
    assert hard_negatives._scores(a, b)[0, 0] == (2**27 + 1) ** 2 + 3


def test_no_vectors_and_no_anchors(spark):
    assert _mined(spark, []) == []
    assert _mined(spark, [(1, [1.0], "a"), (2, [1.0], "b")]) == []
