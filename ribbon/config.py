"""Run parameters shared by every model.

One frozen object carries the constants of a run so that every table built
in that run agrees on them.  ``as_of`` replaces a wall clock: it is resolved
once and every maturity cut-off is derived from it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


def _today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


@dataclass(frozen=True)
class RunConfig:
    """Constants of one run.

    as_of          date the maturity rules are measured from
    snapshot_ts    instant the extracts were taken; pending stages carry it
    maturity_days  a gift is mature when sent on or before as_of - this
    window_days    length of the first-activity value window for senders
    min_gifts      companies with fewer gifts are always ``targeted``
    bulk_median    a median batch this large marks ``mass_outreach``
    low_rate       a matured acceptance rate this low marks ``mass_outreach``
    quarantine     keep raw gift rows failing validation out of staging
    """

    as_of: dt.date = field(default_factory=_today_utc)
    snapshot_ts: dt.datetime = dt.datetime(2025, 12, 31, 23, 59, 59)
    maturity_days: int = 14
    window_days: int = 180
    min_gifts: int = 100
    bulk_median: int = 50
    low_rate: float = 0.20
    quarantine: bool = False

    @property
    def maturity_cutoff(self) -> dt.date:
        """Last send date whose gifts count as mature."""
        return self.as_of - dt.timedelta(days=self.maturity_days)

    def with_as_of(self, as_of: dt.date) -> "RunConfig":
        return replace(self, as_of=as_of)


# The date the published figures and the tests are pinned to.
PINNED_AS_OF = dt.date(2026, 1, 5)


def pinned() -> RunConfig:
    """Configuration with the pinned as_of date, for reproducible reports."""
    return RunConfig(as_of=PINNED_AS_OF)
