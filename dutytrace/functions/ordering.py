"""Pick one row per group by an explicit total order, without a window.

``min(struct(order keys..., payload))`` is an ordinary aggregate, so Spark combines
it map-side before the shuffle and a hot group never lands whole in one task. Each
order key contributes a null flag (NULLs sort last) and its value, negated for a
descending key; descending keys must therefore be numeric, dates or timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _numeric(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, DateType):
        return F.unix_date(c)
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c)
    return c


def order_keys(order: Sequence[tuple[str, bool]], types: dict[str, DataType]) -> list[Column]:
    """Struct fields for ``(column, descending)`` pairs, NULLs last in both directions."""
    out: list[Column] = []
    for i, (name, desc) in enumerate(order):
        c = F.col(name)
        out.append(c.isNull().alias(f"_n{i}"))
        out.append((-_numeric(c, types[name]) if desc else c).alias(f"_v{i}"))
    return out


def first_row(order: Sequence[tuple[str, bool]], payload: Sequence[str],
              types: dict[str, DataType], where: Column | None = None) -> Column:
    """Aggregate giving the payload of the first row under ``order`` as a struct ``row``.

    Use as ``df.groupBy(k).agg(first_row(...).alias("x"))`` and read ``x.row.*``.
    When ``order`` names every payload column the choice is deterministic. With
    ``where`` only rows meeting the condition compete; NULL when none does.
    """
    key = F.struct(*order_keys(order, types), F.struct(*payload).alias("row"))
    return F.min(key if where is None else F.when(where, key))


def full_order(lead: Sequence[tuple[str, bool]], columns: Sequence[str]) -> list[tuple[str, bool]]:
    """``lead`` followed by every other column ascending, as a total tie-break."""
    named = {n for n, _ in lead}
    return list(lead) + [(c, False) for c in columns if c not in named]
