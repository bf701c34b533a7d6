"""Ranks without gathering a whole table, or a whole group, in one task.

A window with no partition key sends every row to a single task, and a window
partitioned by a key sends a hot key's rows to one task. Here rows are
range-partitioned and sorted in parallel. Right after the sort,
``monotonically_increasing_id`` numbers each task's rows consecutively (task index
in the upper bits, position in the lower 33), and small tables (one row per task,
or one per task and key) turn those positions into ranks. Everything stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import cut_lineage

_POSITION_BITS = 33


def dense_rank(df: DataFrame, column: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """``df`` with ``name`` = dense rank of ``column`` (1 = greatest when descending).

    NULL values rank after every other value. The join back by value is a plain
    equi-join, so Spark chooses between broadcasting the ranks and shuffling. The
    input is checkpointed first: it feeds several branches, and a recomputed
    floating-point sum could differ in its last bit and miss its rank.
    """
    df = cut_lineage(df)
    order = F.col("_v").desc() if descending else F.col("_v").asc()
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("_v")).distinct()
    spread = values.repartitionByRange(order).sortWithinPartitions(order)
    mid = F.monotonically_increasing_id()
    numbered = spread.select(
        "_v",
        F.shiftright(mid, _POSITION_BITS).alias("_task"),
        (mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)) + 1).alias("_pos"),
    )
    sizes = numbered.groupBy("_task").agg(F.max("_pos").alias("_n"))
    # One row per task: the running total gives each task's offset.
    offsets = sizes.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_off"))
    ranks = numbered.join(F.broadcast(offsets), "_task").select(
        "_v", (F.col("_off") + F.col("_pos")).alias("_rank"))
    total = values.select(F.count(F.lit(1))).scalar()
    out = df.join(ranks, df[column] == ranks["_v"], "left")
    return out.withColumn(name, F.coalesce(F.col("_rank"), total + 1).cast("int")).drop("_v", "_rank")


def row_number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rn",
                      key_facts: DataFrame | Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``df`` with ``name`` = ``row_number() OVER (PARTITION BY keys ORDER BY order)``.

    The rows are range-partitioned on ``keys`` and ``order`` together, so one key's
    rows spread over consecutive tasks however many there are. The numbered rows
    are checkpointed, so every branch below sees the same numbers. Each (task, key)
    piece gives its first position and row count; a running count over a key's
    pieces (at most one per task) gives the rows of that key in earlier tasks. The
    rows are joined back on (task, key), which splits a hot key as the sort did.
    ``key_facts`` (one row per key) is attached to the pieces, so its columns reach
    every row without a join on the key alone. It may be a function that derives those
    facts from the checkpointed rows, so that ``df`` runs once. Keys compare NULL-safe.
    """
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    spread = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    mid = F.monotonically_increasing_id()
    numbered = cut_lineage(spread.select(
        "*",
        F.shiftright(mid, _POSITION_BITS).alias("_task"),
        mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    ))
    pieces = numbered.groupBy("_task", *keys).agg(F.min("_pos").alias("_first"),
                                                  F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_task")
    pieces = pieces.select("_task", *keys, "_first",
                           (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"))
    if callable(key_facts):
        key_facts = key_facts(numbered)
    if key_facts is not None:
        f = key_facts.alias("f")
        pieces = pieces.alias("p").join(f, _same_keys("p", "f", keys), "left").select(
            "p.*", *[F.col(f"f.{c}") for c in key_facts.columns if c not in keys])
    fact_cols = [c for c in pieces.columns if c not in ("_task", "_first", "_before", *keys)]
    cond = (F.col("r._task") == F.col("p._task")) & _same_keys("r", "p", keys)
    rank = F.col("p._before") + F.col("r._pos") - F.col("p._first") + 1
    return numbered.alias("r").join(pieces.alias("p"), cond, "inner").select(
        *[F.col(f"r.{c}") for c in df.columns], *[F.col(f"p.{c}") for c in fact_cols],
        rank.cast("int").alias(name))


def _same_keys(left: str, right: str, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])
