"""Mix the sources of a corpus to target weights by taking each document a whole number of times.

A source's target share of all words gives the average number of copies of its documents,
which is rarely whole.  Pivotal rounding makes it whole without drifting from the target:
two documents with a fractional copy exchange words at random, as many as one of them needs
to end at a whole number, and the other goes on to the next.  What each document takes on
average stays as it was, and so does the sum of both.  What the last document of a source
leaves over is evened out among the others.

Each source is dealt into blocks that are settled side by side.  A block passes its last
open document on, with a few that it has not touched, from long to short; those of all
blocks are settled likewise, and so on up to one block per source.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import materialize

#: About how many documents are settled together.
BLOCK = 2_000
#: Untouched documents that a block passes on as small change.
CHANGE = 64
_OPEN = "source_no long, doc_id {id}, size long, n long, whole int, part double, done boolean"


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)``, one row for each row of ``docs``.

    ``size`` counts the words of a text, 0 for a null or blank one.  The sources in the order
    of their names, null last, weigh ``weights``, repeating, and share as many words as the
    corpus has; no source gives more than ``most`` times its own, and what it cannot give is
    shared by the others.  ``target`` is the source's share, ``copies`` says how often the
    document is taken, ``most`` times at most, and ``taken`` how many words that makes.

    The same table gives the same mix, whatever its partitions; ``seed`` gives another one.
    Repeated rows are taken equally often.  Documents without an id are documents like others.
    An empty table gives an empty mix.  Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"))
    docs = materialize(docs.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-sizes")
    sources = docs.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sources = materialize(source_targets(sources, weights, most), "mix-targets")

    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = F.floor(share + 1e-9).cast("int")
    units = docs.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "source_no", "doc_id", "size", "n", whole.alias("whole"), F.greatest(share - whole, F.lit(0.0)).alias("part")
    )
    settled = _settled(units, seed)
    return (
        settled.join(sources, "source_no")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
        .select("doc_id", "source", "size", "source_size", "target", F.col("whole").alias("copies"), (F.col("size") * F.col("whole")).alias("taken"))
    )


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``sources(source, source_size)`` with their number in order of name and their ``target`` words.

    All open sources get the same number of words per weight.  Those that cannot give as many
    give all they can, and the rest is shared anew until no source is above its limit.
    """
    order = [F.col("source").isNull(), F.col("source")]
    sources = sources.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    sources = materialize(sources, "mix-sources").withColumn("range", F.shiftright("at", 33))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sources.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    number = F.col("at") - F.col("first") + F.col("before")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(number, F.lit(len(weights))) + 1).cast("int"))
    sources = sources.join(ranges, "range").select("source", "source_size", number.alias("source_no"), turn.alias("weight"))
    sources = materialize(sources, "mix-weights")

    limit = (F.col("source_size") * most).cast("double")
    level, before = 0.0, -1.0
    while level > before:
        full = limit <= F.col("weight") * level
        words, given, open_weight = sources.agg(F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        before, level = level, (words - (given or 0.0)) / open_weight
    return sources.select("source", "source_no", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def _settled(units: DataFrame, seed: int) -> DataFrame:
    """``units`` with whole numbers of copies."""
    schema = _OPEN.format(id=units.schema["doc_id"].dataType.simpleString())
    done, level = [], 0
    while True:
        sizes = materialize(units.groupBy("source_no").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")), "mix-blocks")
        dealt = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.col("blocks"))
        blocks = units.join(sizes, "source_no").withColumn("block", dealt)
        state = materialize(blocks.groupBy("source_no", "block").applyInPandas(_settle(seed, level), schema), "mix-settled")
        done.append(state.where("done"))
        units = state.where("not done").drop("done")
        level += 1
        if units.isEmpty():
            return reduce(DataFrame.union, done)


def _settle(seed: int, level: int):
    def settle(group: pd.DataFrame) -> pd.DataFrame:
        """Settle a block's documents from long to short; one of several blocks passes some on."""
        group = group.assign(words=group["size"] * group["n"]).sort_values(["words", "doc_id", "size"], ascending=[False, True, True], kind="stable")
        words, part = group["words"].to_numpy(np.float64), group["part"].to_numpy().copy()
        drawn = np.random.default_rng([seed, level, int(group["source_no"].iloc[0]), int(group["block"].iloc[0])]).random(len(group))
        last = group["blocks"].iloc[0] == 1
        passed = np.zeros(len(group), bool)
        if not last:
            passed[np.linspace(0, len(group) - 1, CHANGE).astype(int)] = True
        empty = words == 0
        part[empty] = drawn[empty] < part[empty]
        opened, held = ~passed & (part > 0) & (part < 1), -1
        for i in np.flatnonzero(opened):
            held = exchange(words, part, held, i, drawn[i]) if held >= 0 else i
        if held >= 0 and last:
            gap = words[held] * (round(part[held]) - part[held])
            part[held] = round(part[held])
            even_out(words, part, np.flatnonzero(opened), gap)
        elif held >= 0:
            passed[held] = True
        return pd.DataFrame(
            {
                "source_no": group["source_no"], "doc_id": group["doc_id"], "size": group["size"], "n": group["n"],
                "whole": group["whole"] + np.where(passed, 0, part).astype(int), "part": np.where(passed, part, 0.0), "done": ~passed,
            }
        )

    return settle


def exchange(words: np.ndarray, part: np.ndarray, a: int, b: int, drawn: float) -> int:
    """Move words between two open documents until one is settled; return the one still open, or -1.

    The direction is drawn so that neither gains or loses on average.
    """
    to_a = min((1 - part[a]) * words[a], part[b] * words[b])
    to_b = min(part[a] * words[a], (1 - part[b]) * words[b])
    moved = to_a if drawn * (to_a + to_b) < to_b else -to_b
    for i, change in ((a, moved), (b, -moved)):
        part[i] += change / words[i]
        if min(part[i], 1 - part[i]) * words[i] < 1e-6:
            part[i] = round(part[i])
    return next((i for i in (a, b) if 0 < part[i] < 1), -1)


def even_out(words: np.ndarray, part: np.ndarray, among: np.ndarray, gap: float) -> None:
    """Bring a source closer to its target, which the rounding of its last open document missed by ``gap`` words.

    From long to short, a document gives or takes one copy where that makes the gap smaller.
    """
    for i in among:
        if part[i] == (gap > 0) and words[i] < 2 * abs(gap):
            gap -= words[i] if gap > 0 else -words[i]
            part[i] = 1 - part[i]
