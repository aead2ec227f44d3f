"""Similarity self-join of documents on the Jaccard coefficient of their word shingles.

Documents are points: their shingles are hashed into groups and counted, and the sum of
the smaller counts of two documents bounds their common shingles from above.  The join

1. folds documents with equal shingle sets into one *node*;
2. finds the nodes that can have a partner at all.  Ordered by hash, the first shingles of
   two similar documents have a certain number in common.  A node goes on only if so many of
   its first shingles occur elsewhere, too.  That is asked twice: of a few shingles of every
   document, then of many shingles of the documents left;
3. puts nodes that hang together over such shingles into one *cell*.  A node leaves out its
   most frequent ones, as many as a partner must share, less one.  So passages that a third of the
   corpus repeats don't join the documents around them.  Large cells are dealt into tiles;
4. packs the points of a pair of tiles into an R-tree, whose boxes drop most nodes by the
   bound, and compares the others on their whole shingle sets, but only while they are not
   yet joined.  So a tile gives fewer links than it has nodes, whatever its pairs.

Nodes that are as similar as asked for always end in one group, whatever the sizes of
groups and cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.components import connected_components
from vitrina.llm.shingles import shingle_sets
from vitrina.session import materialize

#: Groups that shingles are hashed into: the dimensions of a document's point.
GROUPS = 128
#: About how many shingles one tile holds; larger cells are compared tile by tile in separate tasks.
TILE = 1_500_000
#: Children of a box of the R-tree.
FANOUT = 32
#: Sets compared at once.
STRIP = 64
#: Shingles to look at, as shares of a set, beyond those that the first common one may hide behind: first of all documents, then of those left.
FEW, MANY = 0.05, 0.25


def similarity_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row for each row of ``docs``.

    Words are separated by blanks and compared without ASCII case.  Two documents link
    when ``100 * |A and B| >= percent * |A or B|`` over their distinct shingles of
    ``words`` words; ``component_id`` is the smallest id reachable over links.  A text of
    fewer words is one shingle.  Null and blank texts have no shingles and link with
    nothing.  Repeated rows stay repeated and link with each other; a null id stays null
    and never names a component that has another id.  An empty table gives no rows.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    signed = materialize(_signed(docs, words, percent, FEW), "jaccard-signed")
    left = _recurring(signed).groupBy("mark", "n").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= _asked(percent, FEW))
    nodes = signed.join(left.select("mark"), "mark").groupBy("node").agg(F.min("row").alias("row"))
    texts = materialize(docs.join(materialize(nodes, "jaccard-left"), "row").dropDuplicates(["node"]).drop("node"), "jaccard-texts")
    nodes = materialize(_signed(texts, words, percent, MANY), "jaccard-nodes")
    cells = connected_components(_hanging(_recurring(nodes), percent), "jaccard-cells")
    links = materialize(_links(texts, nodes, cells, words, percent), "jaccard-links")
    roots = connected_components(links, "jaccard-groups")

    placed = signed.select("doc_id", "n", "node").join(roots, "node", "left")
    placed = placed.withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )


def _signed(docs: DataFrame, words: int, percent: int, share: float) -> DataFrame:
    """Each document's set size, node (a hash of the whole set), the node's mark and its first shingles.

    Of equal sets in one task, only one lists its shingles.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for found in shingle_sets(batch.column("text"), words):
                n, node = len(found), set_hash(found)
                sizes.append(n)
                nodes.append(node)
                # Of two sets that share o shingles, the first n - o + t of each hold at least t common ones.
                first = 0 if not n or node in seen else n - -(-percent * n // 100) + max(1, int(n * share))
                keys.append(found[:first].view(np.int64))
                seen.add(node)
            bounds = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            marks = np.frombuffer(b"".join(nodes), np.int64)[::2] if nodes else np.zeros(0, np.int64)
            columns = [batch.column("doc_id"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(marks)]
            columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n", "node", "mark", "keys"])

    return docs.mapInArrow(sign, "doc_id long, row long, n long, node binary, mark long, keys array<long>")


def set_hash(found: np.ndarray) -> bytes:
    """A 128-bit hash of a sorted set of hashes."""
    halves = []
    with np.errstate(over="ignore"):
        for factor in (0xD6E8FEB86659FD93, 0xA3B195354A39B70D):
            weights = np.arange(1, 2 * len(found) + 1, 2, dtype=np.uint64) * np.uint64(factor)
            halves.append(((found ^ (found >> np.uint64(29))) * weights).sum(dtype=np.uint64))
    return np.array(halves, np.uint64).tobytes()


def _asked(percent: int, share: float) -> Column:
    """How many of its first shingles a node of ``n`` shares with any partner, the smallest possible one included."""
    return F.greatest(F.floor(F.ceil(F.col("n") * percent / 100) * share), F.lit(1))


def _recurring(signed: DataFrame) -> DataFrame:
    """``(mark, n, key, often)``: the first shingles that are listed more than once."""
    keys = signed.select("mark", "n", F.explode("keys").alias("key"))
    often = keys.groupBy("key").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    return keys.join(often, "key")


def _hanging(shared: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` nodes that share one of their rarer shingles: each node with the first that has it."""
    node = Window.partitionBy("mark")
    place = F.row_number().over(node.orderBy("often", "key"))
    rare = shared.select("mark", "n", "key", F.count(F.lit(1)).over(node).alias("found"), place.alias("place"))
    rare = materialize(rare.where(F.col("place") <= F.col("found") - _asked(percent, MANY) + 1).select("mark", "key"), "jaccard-rare")
    first = rare.groupBy("key").agg(F.min("mark").alias("first"), F.max("mark").alias("last")).where("first < last")
    return rare.join(first, "key").select(F.col("mark").alias("a"), F.col("first").alias("b")).distinct()


def _links(texts: DataFrame, nodes: DataFrame, cells: DataFrame, words: int, percent: int) -> DataFrame:
    """``(a, b)`` nodes that are similar enough; over these links, all similar nodes hang together."""
    nodes = nodes.select("row", "n", "node", "mark").join(cells.select(F.col("node").alias("mark"), F.col("root").alias("cell")), "mark")
    nodes = materialize(nodes, "jaccard-places")
    tiles = nodes.groupBy("cell").agg(F.ceil(F.sum("n") / TILE).cast("int").alias("tiles"))
    dealt = (
        nodes.join(tiles, "cell")
        .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("row", "cell", "node", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    )
    texts = texts.select("row", "text").join(dealt, "row").repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j", "node")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _runs(frames, ["cell", "i", "j"]):
            sets, at = [], []
            for place, found in enumerate(shingle_sets(pa.array(run["text"], pa.large_string()), words)):
                # Another text could have the same row hash.
                if set_hash(found) == run["node"][place]:
                    sets.append(found)
                    at.append(place)
            across = run["tile"][at] if run["i"][0] != run["j"][0] else None
            links = joining_links(sets, across, percent)
            if links:
                a, b = (run["node"][at][[link[side] for link in links]] for side in (0, 1))
                yield pd.DataFrame({"a": a, "b": b})

    return texts.mapInPandas(compare, "a binary, b binary")


def _runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of whole runs of equal ``keys`` from sorted frames, whatever frames they span."""
    rest: list[dict[str, np.ndarray]] = []
    for frame in frames:
        columns = {c: frame[c].to_numpy() for c in frame}
        starts = np.zeros(len(frame), bool)
        for k in keys:
            starts[1:] |= columns[k][1:] != columns[k][:-1]
            starts[:1] |= bool(rest) and columns[k][:1] != rest[-1][k][-1:]
        cuts = [0, *np.flatnonzero(starts), len(frame)]
        for start, stop in zip(cuts, cuts[1:]):
            if rest and starts[start : start + 1].any():
                yield {c: np.concatenate([r[c] for r in rest]) for c in columns}
                rest = []
            if start < stop:
                rest.append({c: v[start:stop] for c, v in columns.items()})
    if rest:
        yield {c: np.concatenate([r[c] for r in rest]) for c in rest[0]}


def joining_links(sets: list[np.ndarray], tile: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Index pairs of similar sets that join all sets which hang together, fewer than there are sets.

    With ``tile``, only sets of different tiles are compared.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, sets = sizes[order], [sets[i] for i in order]
    tile = None if tile is None else tile[order]
    counts = np.stack([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets]).astype(np.int32)
    levels = tree(counts, sizes)
    # Numbered shingles tell in one look which of them a set holds.
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(numbers, np.cumsum(sizes)[:-1])
    mine, root, links = np.zeros(len(numbers), bool), np.arange(len(sets)), []
    for k in range(len(sets) - 1):
        near, bound = reachable(levels, k, percent)
        apart = (near > k) & (root[near] != root[k]) & (True if tile is None else tile[near] != tile[k])
        near = near[apart][np.argsort(-bound[apart], kind="stable")]
        mine[sets[k]] = True
        while len(near):
            strip, near = near[:STRIP], near[STRIP:]
            common = np.add.reduceat(mine[np.concatenate([sets[i] for i in strip])], np.cumsum(sizes[strip]) - sizes[strip], dtype=np.int64)
            for i in strip[(100 + percent) * common >= percent * (sizes[strip] + sizes[k])]:
                if root[i] != root[k]:
                    links.append((int(order[k]), int(order[i])))
                    root[root == root[i]] = root[k]
            near = near[root[near] != root[k]]
        mine[sets[k]] = False
    return links


def tree(counts: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The levels of an R-tree over points in order of size, from the points up.

    Each box keeps the largest count of every group and the smallest size below it, which
    bound all points inside.
    """
    levels = [(counts, sizes)]
    while len(levels[-1][1]) > FANOUT:
        top, low = levels[-1]
        cuts = np.arange(0, len(low), FANOUT)
        levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts)))
    return levels


def reachable(levels: list[tuple[np.ndarray, np.ndarray]], k: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Points whose bound on common shingles with point ``k`` is high enough, and the bounds as a share of both sizes."""
    point, size = levels[0][0][k], levels[0][1][k]
    at = np.arange(len(levels[-1][1]))
    for level in range(len(levels) - 1, -1, -1):
        top, low = levels[level]
        most, total = np.minimum(top[at], point).sum(axis=1), low[at] + size
        high = (100 + percent) * most >= percent * total
        at, bound = at[high], (most / total)[high]
        if level:
            at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            at = at[at < len(levels[level - 1][1])]
    return at, bound
