"""Link embeddings of one label whose cosine reaches a threshold, without comparing all pairs.

Vectors are turned so that their leading dimensions carry most of the variance.  Two unit
vectors with a cosine of at least ``t`` lie no further apart than ``sqrt(2 - 2t)`` in any
dimension, so a grid of that width over the first two dimensions needs comparisons of
neighbouring cells only.  Cells are cut into tiles.  A pair of tiles is compared on its
leading dimensions first; the norms of the rest bound what they can still add, and pairs
that cannot reach the threshold stop there.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.components import connected_components
from vitrina.session import materialize

#: Vectors that the principal axes are computed from; the axes decide the speed, never the links.
SAMPLE = 5_000
#: Most vectors in one tile, on average.
TILE = 2_048
_CELL = ["label", "dim", "c0", "c1"]


def embedding_groups(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row for each row of ``vectors``.

    ``n_links`` counts the other rows of the same label and dimension whose cosine, in
    double precision, is at least ``threshold``; ``component_id`` is the smallest id
    reachable over links, and the row that has it is ``kept``.  Vectors that are null,
    empty or zero, hold null or non-finite components, or have no label link with
    nothing.  Repeated rows link with each other.  Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (
        F.col(label_col).isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(id_col).alias("vec_id"),
        F.col(label_col).alias("label"),
        vector.alias("vector"),
        F.when(usable, F.xxhash64(label_col, vector)).alias("node"),
    )
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("n"))
    nodes = materialize(nodes.withColumn("dim", F.size("vector")), "vector-nodes")
    axes = _axes(nodes)
    placed = materialize(_placed(nodes, axes, sqrt(2 - 2 * threshold) + 1e-6), "vector-cells")
    links = materialize(_linked(placed, axes, threshold), "vector-links")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), "vector-groups")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = nodes.select("node", "n").join(counts, "node", "left").join(roots, "node", "left")
    found = rows.select("vec_id", "node").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = found.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0))
    return found.join(smallest, "root", "left").select("vec_id", n_links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _axes(nodes: DataFrame) -> dict[int, np.ndarray]:
    """The principal axes of each dimension's vectors, most variance first, from a sample of them."""
    total = max(nodes.count(), 1)
    share = int(min(1.0, SAMPLE / total) * 1_000_000)
    rows = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share).select("dim", "vector").toPandas()
    axes = {}
    for dim, part in rows.groupby("dim"):
        unit = np.stack(part["vector"].to_numpy())
        unit = unit / np.linalg.norm(unit, axis=1)[:, None]
        axes[int(dim)] = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    return axes


def _turned(vectors, axes: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors, and the same along the principal axes."""
    unit = np.stack(list(vectors))
    unit = unit / np.abs(unit).max(axis=1)[:, None]
    unit = unit / np.linalg.norm(unit, axis=1)[:, None]
    return unit, unit @ axes.get(unit.shape[1], np.eye(unit.shape[1]))


def _placed(nodes: DataFrame, axes: dict[int, np.ndarray], width: float) -> DataFrame:
    """``nodes`` with their grid cell and tile."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            f = f.assign(c0=0, c1=0)
            for _, at in f.groupby("dim").indices.items():
                turned = _turned(f["vector"].iloc[at], axes)[1]
                for k in range(min(2, turned.shape[1])):
                    f.iloc[at, f.columns.get_loc(f"c{k}")] = np.floor(turned[:, k] / width).astype(int)
            yield f

    label = nodes.schema["label"].dataType.simpleString()
    cells = nodes.mapInPandas(place, f"node long, label {label}, vector array<double>, n long, dim int, c0 int, c1 int")
    cells = materialize(cells, "vector-places")
    sizes = cells.groupBy(*_CELL).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    return cells.join(sizes, _CELL).withColumn("tile", F.pmod("node", F.col("tiles")).cast("int"))


def _linked(placed: DataFrame, axes: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """``(node, links, root)`` for each pair of tiles: a node's linked rows and the first node that it hangs together with."""
    cells = placed.select(*_CELL, "tiles").distinct()
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    left = cells.withColumn("step", F.explode(steps)).select(
        "label", "dim", F.col("c0").alias("a0"), F.col("c1").alias("a1"), F.col("tiles").alias("ta"),
        (F.col("c0") + F.col("step.x")).alias("c0"), (F.col("c1") + F.col("step.y")).alias("c1"),
    )
    same = (F.col("a0") == F.col("c0")) & (F.col("a1") == F.col("c1"))
    pairs = (
        left.join(cells, _CELL)
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("ta") - 1)))
        .withColumn("j", F.explode(F.sequence(F.when(same, F.col("i")).otherwise(0), F.col("tiles") - 1)))
        .withColumn("pair", F.xxhash64("label", "dim", "a0", "a1", "i", "c0", "c1", "j"))
    )
    one = pairs.select("pair", "label", "dim", F.col("a0").alias("c0"), F.col("a1").alias("c1"), F.col("i").alias("tile"), F.lit(0).alias("side"))
    two = pairs.where(~(same & (F.col("i") == F.col("j")))).select("pair", "label", "dim", "c0", "c1", F.col("j").alias("tile"), F.lit(1).alias("side"))
    dealt = placed.select(*_CELL, "tile", "node", "vector", "n").join(one.union(two), [*_CELL, "tile"])

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        unit, turned = _turned(tile["vector"], axes)
        side = tile["side"].to_numpy()
        rows, columns = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        a, b = tile_pairs(unit, turned, rows, columns if len(columns) else rows, threshold)
        if not len(columns):
            a, b = a[a < b], b[a < b]
        n, node = tile["n"].to_numpy(), tile["node"].to_numpy()
        links = np.bincount(a, n[b], len(n)) + np.bincount(b, n[a], len(n))
        root = np.arange(len(n))
        while len(a):
            low = np.minimum(root[a], root[b])
            if (low == root[a]).all() and (low == root[b]).all():
                break
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            root = root[root]
        linked = links > 0
        return pd.DataFrame({"node": node[linked], "links": links[linked].astype(np.int64), "root": node[root[linked]]})

    return dealt.select("pair", "side", "node", "vector", "n").groupBy("pair").applyInPandas(compare, "node long, links long, root long")


def tile_pairs(unit: np.ndarray, turned: np.ndarray, rows: np.ndarray, columns: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``rows`` and ``columns`` whose cosine reaches ``threshold``."""
    dims = turned.shape[1]
    cuts = sorted({min(dims, c) for c in (8, 16, 32, 64, 128, 256, 512, dims)})
    rest = {c: np.linalg.norm(turned[:, c:], axis=1) for c in cuts}
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for strip in np.array_split(rows, max(1, -(-len(rows) // 64))):
        part = turned[strip, : cuts[0]] @ turned[columns, : cuts[0]].T
        near = part + np.outer(rest[cuts[0]][strip], rest[cuts[0]][columns]) >= threshold - 1e-9
        a, b = np.nonzero(near)
        total, a, b = part[near], strip[a], columns[b]
        for start, stop in zip(cuts, cuts[1:]):
            total = total + np.einsum("ij,ij->i", turned[a, start:stop], turned[b, start:stop])
            near = total + rest[stop][a] * rest[stop][b] >= threshold - 1e-9
            total, a, b = total[near], a[near], b[near]
        near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
        found.append((a[near], b[near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
