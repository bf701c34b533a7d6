"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import Period


def in_period(c: str | Column, period: Period) -> Column:
    """``start <= c < end``; NULL dates are outside."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(period.start)) & (c < F.lit(period.end))
