"""Mixing sources to target weights by subset-sum budget fitting.

Every source gets a word budget from its weight, at most ``most`` times its own size.
A budget is first spent on whole passes over the source. For the rest, documents are
counted by exact length, each length gives its proportional share, and a bounded
knapsack over the lengths fills what is left, to the word where that is possible. Which
documents of a length are taken is decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import row_number_within
from .frames import WORD, stored

_LAST_STEP = 4096


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> np.ndarray:
    """``total`` shared by weight; what a source can't hold (``most`` times its size) is shared among the others."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    out, open_ = np.zeros(len(size)), size > 0
    while open_.any():
        out[open_] = (total - out[~open_].sum()) * weight[open_] / weight[open_].sum()
        above = open_ & (out > most * size)
        if not above.any():
            break
        out[above] = most * size[above]
        open_ &= ~above
    return out


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as found.

    From the longest down, each length gives its share of what is left, so shorter ones
    make up for rounding. A few short documents are then put back, and a bounded knapsack
    fills the rest from all that isn't taken.
    """
    left, total = int(budget), int(lengths @ counts)
    if left >= total:
        return counts.copy()
    taken = np.zeros(len(counts), np.int64)
    for k in np.argsort(-lengths, kind="stable"):
        length, count = int(lengths[k]), int(counts[k])
        if length:
            taken[k] = min(count, round(count * max(left, 0) / total))
            left, total = left - int(taken[k]) * length, total - count * length
    freed = 0
    for k in np.flatnonzero((lengths > 0) & (taken > 0)):
        back = min(int(taken[k]), 8, (_LAST_STEP - freed) // int(lengths[k]))
        taken[k] -= back
        freed += back * int(lengths[k])
    left = max(left + freed, 0)
    # Bit w of `reached` says that w more words can be made up; up to twice the rest, as a little too much may be nearest.
    reached, steps, within = 1, [], (1 << 2 * left + 1) - 1
    for k in np.flatnonzero((lengths > 0) & (lengths <= 2 * left) & (taken < counts)):
        spare, lot = min(int(counts[k] - taken[k]), 2 * left // int(lengths[k])), 1
        while spare > 0 and not reached >> left & 1:
            lot = min(lot, spare)
            steps.append((k, lot, reached))
            reached |= reached << lot * int(lengths[k]) & within
            spare, lot = spare - lot, lot * 2
    words = (reached & (1 << left + 1) - 1).bit_length() - 1
    above = reached >> left + 1
    if above and (over := left + (above & -above).bit_length()) - left < left - words:
        words = over
    for k, lot, before in reversed(steps):
        if not before >> words & 1:
            taken[k] += lot
            words -= lot * int(lengths[k])
    return taken


def mix(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", share: float = 1.5,
        most: int = 2, weights: Sequence[float] = (5, 2, 1), seed: int = 1) -> DataFrame:
    """Per document: ``id``, ``size`` in words, ``source_size``, its source's ``target`` and ``copies`` to take.

    The mix holds ``share`` times all words. Sources in code-point order, null last, take
    ``weights`` in turn. No document gets over ``most`` copies. A null text has no words; a
    source without words has target 0. ``id`` must be unique. Only one row per source
    reaches the driver, and a source's budget is fitted on its counts by length alone.
    """
    sized = stored(docs.select(F.col(id).alias("id"), F.col(source).cast("string").alias("source"), word_count(text).alias("size")), "sizes")
    lengths = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).toPandas()
    sources = sources.astype({"source": object}).sort_values("source", key=lambda c: c.map(lambda x: (pd.isna(x), "" if pd.isna(x) else x)))
    sources["target"] = targets(sources["source_size"], np.resize(weights, len(sources)), share * sources["source_size"].sum(), most)
    sources["passes"] = np.floor(sources["target"] / sources["source_size"].clip(lower=1)).astype(int)
    sources["budget"] = (sources["target"] - sources["passes"] * sources["source_size"]).round().astype(int)
    rows = [(None if pd.isna(r.source) else r.source, int(r.source_size), float(r.target), int(r.passes), int(r.budget)) for r in sources.itertuples()]
    plan = docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double, passes int, budget long")

    def choose(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("size")
        counts["extra"] = fit_budget(counts["size"].to_numpy(), counts["n"].to_numpy(), int(counts["budget"].iloc[0]))
        return counts[["source", "size", "source_size", "target", "passes", "extra"]]

    chosen = stored(
        lengths.join(plan, lengths["source"].eqNullSafe(plan["source"])).drop(plan["source"]).groupBy("source")
        .applyInPandas(choose, "source string, size long, source_size long, target double, passes int, extra long"), "chosen")
    ranked = row_number_within(sized, ["source", "size"], [F.xxhash64(F.lit(seed), F.col("id").cast("string")), F.col("id")], "at", chosen)
    return ranked.select(F.col("id").alias(id), "size", "source_size", "target",
                         (F.col("passes") + (F.col("at") <= F.col("extra")).cast("int")).alias("copies"))
