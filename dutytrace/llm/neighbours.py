"""Nearest neighbours by largest inner product, through stable projections.

Inner products are turned into distances by one extra coordinate that brings every
vector to the greatest norm. Gaussian projections to a few dimensions are 2-stable: a
projected squared distance is the true one times a chi-square variable. A kd-tree over
the projections hands out neighbours of a query in growing projected distance, each is
verified on the original vectors, and the search ends once the chi-square test says that
a vector as near as the worst kept one would almost surely have come up already.

Every vector is indexed. Candidates are split into blocks with a tree each, queries into
groups, and one task searches one block for one group, so no task or broadcast grows
with the table. The best of all blocks are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import stored

BLOCK = 16384
QUERIES = 4096
DIMENSIONS = 8
_LEAF = 128
_BATCH = 512


def chi_square(x: np.ndarray | float, dimensions: int = DIMENSIONS):
    """Distribution function for an even number of ``dimensions``."""
    half = np.minimum(np.asarray(x, float) / 2, 700)
    return 1 - np.exp(-half) * sum(half**k / math.factorial(k) for k in range(dimensions // 2))


def _reach(certainty: float) -> float:
    """The projected squared distance, per true one, that is passed with probability 1 - ``certainty``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < certainty else (low, middle)
    return high


class Index:
    """One block: distinct vectors in the leaf order of a kd-tree over their projections.

    Equal vectors are stored once with their ``k`` + 1 smallest ids, all that any query can need.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norm: float, k: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(1))
        first = np.flatnonzero(new)
        copies = np.minimum(np.diff(np.append(first, len(ids))), k + 1)
        vectors = vectors[first]
        self.norm, self.k = norm, k
        self.axes = np.random.default_rng(3).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
        lift = np.sqrt(np.maximum(norm**2 - (vectors**2).sum(1), 0))
        points = np.column_stack([vectors, lift]) @ self.axes
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            part = todo.pop()
            if len(part) <= _LEAF:
                leaves.append(part)
                continue
            cut = np.argpartition(points[part, np.ptp(points[part], axis=0).argmax()], len(part) // 2)
            todo += [part[cut[:len(part) // 2]], part[cut[len(part) // 2:]]]
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.first, self.copies = ids, vectors[order], first[order], copies[order]
        self.ends = np.cumsum([0, *map(len, leaves)])
        self.low = np.array([points[x].min(0) for x in leaves])
        self.high = np.array([points[x].max(0) for x in leaves])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, certainty: float):
        """Query ids, ids and exact inner products of the best, for a batch of queries side by side.

        Each query visits leaves in growing projected distance and verifies what they hold.
        It is done when the next leaf lies further out than the chi-square test allows for
        a vector that would still improve its result.
        """
        at = queries @ self.axes[:-1]
        gap = np.maximum(np.maximum(self.low - at[:, None], at[:, None] - self.high), 0)
        bound = (gap**2).sum(2)
        order = np.argsort(bound, axis=1, kind="stable")
        reach, wanted = _reach(certainty), self.k + 1  # one may be the query itself
        length = (queries**2).sum(1)
        least = np.full(len(queries), -np.inf)
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        active, step = np.arange(len(queries)), max(1, len(self.low) // 8)
        for begin in range(0, len(self.low), step):
            turn = order[active, begin:begin + step]
            fresh = [found]
            for leaf in np.unique(turn):
                who = active[(turn == leaf).any(1)]
                rows = slice(self.ends[leaf], self.ends[leaf + 1])
                score = queries[who] @ self.vectors[rows].T
                q, r = np.nonzero(score >= least[who, None])
                fresh.append([who[q], r + rows.start, score[q, r]])
            found = [np.concatenate(x) for x in zip(*fresh)]
            by = np.lexsort((-found[2], found[0]))
            q, score = found[0][by], found[2][by]
            last = np.searchsorted(q, np.arange(len(queries))) + wanted - 1
            full = (last < len(q)) & (q[np.minimum(last, len(q) - 1)] == np.arange(len(queries)))
            # Products are rounded differently from the final ones, hence the margin.
            least[full] = score[last[full]] - 1e-9 * (1 + self.norm * np.sqrt(length[full]))
            by = by[score >= least[q]]
            found = [x[by] for x in found]
            if begin + step < len(self.low):
                ahead = bound[active, order[active, begin + step]]
                worst = self.norm**2 + length[active] - 2 * least[active]
                active = active[ahead <= reach * np.maximum(worst, 0)]
        q, rows, _ = found
        score = (self.vectors[rows] * queries[q]).sum(1)
        copies = self.copies[rows]
        which = np.repeat(np.arange(len(rows)), copies)
        ids = self.ids[self.first[rows][which] + np.arange(len(which)) - np.repeat(np.cumsum(copies) - copies, copies)]
        q, score = q[which], score[which]
        other = ids != query_ids[q]
        q, ids, score = q[other], ids[other], score[other]
        by = np.lexsort((ids, -score, q))
        q, ids, score = q[by], ids[by], score[by]
        top = np.arange(len(q)) - np.searchsorted(q, q) < self.k
        return query_ids[q[top]], ids[top], score[top]


def usable(vector: str) -> Column:
    """Neither null nor zero, all components finite numbers."""
    finite = F.forall(F.col(vector), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(F.col(vector), lambda x: x != 0), F.lit(False))


def nearest(df: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding", k: int = 20, certainty: float = 0.9) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score``: the ``k`` largest inner products of each query with other rows.

    Ties go to the smaller id. Unusable vectors take no part; a query without any other
    row returns none. ``id`` must be a unique integer and all vectors equally long. Each
    true neighbour is found with a probability of at least ``certainty``.
    """
    rows = df.where(usable(vector)).select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                                           F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = stored(rows, "vectors")
    facts = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    blocks, groups, norm = -(-facts[0] // BLOCK) or 1, -(-facts[1] // QUERIES) or 1, math.sqrt(facts[2] or 0.0)
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("id", "v", spread(blocks).alias("block"), every(groups).alias("part"))
    queries = rows.where("asks").select("id", "v", every(blocks).alias("block"), spread(groups).alias("part"))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        hits = []
        if len(found) and len(asked):
            index = Index(found["id"].to_numpy(), np.stack(found["v"]), norm, k)
            ids, vectors = asked["id"].to_numpy(), np.stack(asked["v"])
            hits = [index.search(ids[i:i + _BATCH], vectors[i:i + _BATCH], certainty) for i in range(0, len(ids), _BATCH)]
        columns = [np.concatenate(x) for x in zip(*hits)] or [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), columns)))

    hits = candidates.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInPandas(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")  # k rows per query and block
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
