"""Run parameters shared by every job.

The clock is a parameter, not a call to ``current_date()``: contract durations, the
open end of active contracts and the calendar all depend on it, so a run is only
reproducible when ``as_of`` is fixed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


def _now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class ReportingConfig:
    """Parameters of one reporting run.

    as_of:           the day that stands for "today" (open contracts run up to it).
    calendar_start:  first day of the date dimension.
    calendar_years:  the calendar runs to ``as_of`` plus this many years.
    reporting_zone:  zone whose calendar months the finance marts use.
    local_zone:      second zone whose date staging keeps alongside (Berlin).
    tolerance:       absolute difference still counted as a match in reconciliation.
    loaded_at:       one load timestamp stamped on every row of the run.
    """

    as_of: dt.date = dt.date(2026, 1, 1)
    calendar_start: dt.date = dt.date(2024, 1, 1)
    calendar_years: int = 10
    reporting_zone: str = "UTC"
    local_zone: str = "Europe/Berlin"
    tolerance: Decimal = Decimal("0.01")
    loaded_at: dt.datetime = field(default_factory=_now_utc)

    @property
    def calendar_end(self) -> dt.date:
        """Last calendar day: ``as_of`` plus ``calendar_years`` years (29 Feb clamps)."""
        year = self.as_of.year + self.calendar_years
        try:
            return self.as_of.replace(year=year)
        except ValueError:
            return self.as_of.replace(year=year, day=28)


DEFAULT_CONFIG = ReportingConfig()
