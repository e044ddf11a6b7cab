"""Parameters of the standing report configuration.

Every job is a function of ``(spark, tables_dir)``; the parameters it needs
beyond the tables (the as-of clock, reporting windows, categories, ranking
size) come from a ``ReportSettings``.  ``STANDING`` is the configuration the
jobs run with when none is given: an as-of clock of 2026-06-15 12:00 UTC and
the May 2026 reporting period.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

UTC = dt.timezone.utc


@dataclass(frozen=True)
class ReportSettings:
    """Clock, windows and choices shared by the jobs."""

    clock: dt.datetime = dt.datetime(2026, 6, 15, 12, 0, tzinfo=UTC)
    # Reporting window of the job's windowed report, as day-first text.
    window_start: str | None = "01/05/2026"
    window_end: str | None = "31/05/2026"
    # Date range of the history read (current plus archived ledger).
    history_start: dt.date = dt.date(2025, 5, 1)
    history_end: dt.date = dt.date(2026, 6, 14)
    # Date range of the analyst reports.
    report_start: dt.date = dt.date(2026, 5, 1)
    report_end: dt.date = dt.date(2026, 6, 14)
    # Pricing dates whose price rows are asked for.
    price_dates: tuple[dt.date, ...] = (dt.date(2026, 4, 29), dt.date(2026, 5, 27))
    # The two stored runs compared line by line.
    diff_earlier: dt.date = dt.date(2026, 6, 2)
    diff_later: dt.date = dt.date(2026, 6, 9)
    top_k: int = 50
    sample_size: int = 50
    sample_seed: int = 20260615
    transit_late_days: int = 14

    @property
    def today(self) -> dt.date:
        return self.clock.date()


STANDING = ReportSettings()
