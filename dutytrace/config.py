"""Run parameters of a drawback claim.

Every rule the job applies that a filer might change between periods lives here,
with the defaults used for the second quarter of 2023.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Period:
    """Half-open date range ``[start, end)``."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"empty period {self.start}..{self.end}")

    @classmethod
    def quarter(cls, year: int, q: int) -> "Period":
        start = dt.date(year, 3 * (q - 1) + 1, 1)
        return cls(start, add_months(start, 3))

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> "Period":
        as_date = lambda v: v if isinstance(v, dt.date) else dt.date.fromisoformat(v)
        return cls(as_date(start), as_date(end))

    def quarters(self) -> list[dt.date]:
        """First days of the calendar quarters that overlap the period."""
        q = quarter_start(self.start)
        out = []
        while q < self.end:
            out.append(q)
            q = add_months(q, 3)
        return out

    def covers_quarter(self, q: dt.date) -> bool:
        return self.start <= q and add_months(q, 3) <= self.end

    @property
    def key(self) -> str:
        return f"{self.start.isoformat()}_{self.end.isoformat()}"


def quarter_start(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def quarters_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of all quarters from the one holding ``first`` to the one holding ``last``."""
    out, q = [], quarter_start(first)
    while q <= last:
        out.append(q)
        q = add_months(q, 3)
    return out


# Filing rules of the direct-identification method, as used for 2023 Q2.
DEFAULT_PERIOD = Period(dt.date(2023, 4, 1), dt.date(2023, 7, 1))
# Destinations whose exports qualify: Canada, Chile, Mexico.
DEFAULT_DESTINATIONS = ("CA", "CL", "MX")
# Section 301 surcharge tariff lines filed next to a base line.
SURCHARGE_CODES = ("99038803", "99038815", "99038841")
# A surcharge code known to be filed in error; neither base nor surcharge.
IGNORED_CODES = ("99038809",)
# Vendors whose goods cannot be identified directly: PO prefixes, and codes
# that block when found anywhere in the PO field (any letter case).
BLOCKED_PO_PREFIXES = ("BENNE", "SOVSK", "LANIA", "MASON", "EXFTC")
BLOCKED_PO_SUBSTRINGS = ("EXFTC", "SOVSK")


@dataclass(frozen=True)
class ClaimConfig:
    """Parameters of one claim run.

    ``as_of`` is the instant the claim is pulled (UTC); the claim's ``pull_date`` is
    its calendar date in ``report_timezone``. When left unset it is the first instant
    after the period, so a rerun of a closed period gives the same file.
    """

    period: Period = DEFAULT_PERIOD
    destinations: tuple[str, ...] = DEFAULT_DESTINATIONS
    surcharge_codes: tuple[str, ...] = SURCHARGE_CODES
    ignored_codes: tuple[str, ...] = IGNORED_CODES
    blocked_po_prefixes: tuple[str, ...] = BLOCKED_PO_PREFIXES
    blocked_po_substrings: tuple[str, ...] = BLOCKED_PO_SUBSTRINGS
    min_import_date: dt.date = dt.date(2020, 4, 1)
    min_dispatch_date: dt.date = dt.date(2000, 1, 1)
    min_receive_date: dt.date = dt.date(2014, 5, 1)
    max_days_to_first_export: int = 365
    export_lag_days: int = 1
    max_hs_pairs: int = 2
    received_status: str = "Received"
    shipped_status: str = "shipped"
    report_timezone: str = "America/Los_Angeles"
    as_of: dt.datetime | None = None
    carrier: str = "Air"
    claim_unit: str = "PCS"

    def with_period(self, period: Period) -> "ClaimConfig":
        return replace(self, period=period)

    @property
    def pull_instant(self) -> dt.datetime:
        """``as_of`` as a naive UTC datetime."""
        if self.as_of is None:
            return dt.datetime.combine(self.period.end, dt.time())
        if self.as_of.tzinfo is not None:
            return self.as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return self.as_of


DEFAULT = ClaimConfig()
