"""Running aggregates within a key, without one task per key.

``sum(x) OVER (PARTITION BY k ORDER BY o ROWS UNBOUNDED PRECEDING)`` sends every row
of a key to one task, so a key holding a large share of the rows stalls the job.
Here rows are range-partitioned on the key and the order together, so one key's
rows spread over consecutive tasks. The numbered rows are checkpointed; each row's
running value is its value within its (task, key) piece combined with a carry from
the key's pieces in earlier tasks, and those pieces are at most one per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import cut_lineage

_POSITION_BITS = 33


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``sum``, ``min`` or ``last`` (last non-NULL value).

    The running value covers the rows before the current one and the current one;
    with ``exclusive`` only the rows before it.
    """

    name: str
    kind: str
    value: Column
    exclusive: bool = False


def running_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   aggs: Sequence[Running]) -> DataFrame:
    """``df`` with one column per ``aggs`` entry, running within ``keys`` in ``order``.

    ``order`` should be a total order within a key (rows that tie may take either
    order). Keys compare NULL-safe. NULL values are skipped as a window skips them.
    """
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    values = [a.value.alias(f"_x{i}") for i, a in enumerate(aggs)]
    spread = df.select("*", *values).repartitionByRange(*sort).sortWithinPartitions(*sort)
    mid = F.monotonically_increasing_id()
    numbered = cut_lineage(spread.select("*", F.shiftright(mid, _POSITION_BITS).alias("_task"),
                                         mid.alias("_pos")))

    piece = Window.partitionBy("_task", *keys).orderBy("_pos")
    local = []
    for i, a in enumerate(aggs):
        frame = piece.rowsBetween(Window.unboundedPreceding, -1 if a.exclusive else 0)
        local.append(_window_agg(a.kind, F.col(f"_x{i}")).over(frame).alias(f"_l{i}"))
    rows = numbered.select(*df.columns, "_task", *local)

    totals = numbered.groupBy("_task", *keys).agg(
        *[_piece_total(a.kind, F.col(f"_x{i}")).alias(f"_t{i}") for i, a in enumerate(aggs)])
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select("_task", *keys, *[
        _window_agg(a.kind, F.col(f"_t{i}")).over(earlier).alias(f"_c{i}") for i, a in enumerate(aggs)])

    cond = reduce(lambda x, y: x & y, [F.col("r._task") == F.col("c._task")]
                  + [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys])
    out = rows.alias("r").join(carries.alias("c"), cond, "inner")
    return out.select(*[F.col(f"r.{c}") for c in df.columns], *[
        _combine(a.kind, F.col(f"c._c{i}"), F.col(f"r._l{i}")).alias(a.name) for i, a in enumerate(aggs)])


def _window_agg(kind: str, x: Column) -> Column:
    if kind == "sum":
        return F.sum(x)
    if kind == "min":
        return F.min(x)
    if kind == "last":
        return F.last(x, ignorenulls=True)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _piece_total(kind: str, x: Column) -> Column:
    if kind == "last":
        return F.max(F.when(x.isNotNull(), F.struct(F.col("_pos").alias("p"), x.alias("v"))))["v"]
    return _window_agg(kind, x)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry + local, carry, local)
    if kind == "min":
        return F.least(carry, local)
    return F.coalesce(local, carry)
