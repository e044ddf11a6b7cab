"""Row filters of the ledger and its reports.

All are plain ``where`` clauses, so Catalyst pushes them to the Parquet scan
where the column is stored (prefix tests become ``StringStartsWith``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import parse_day_first


def exclude_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Drop rows whose ``column`` starts with ``prefix`` (case-sensitive); nulls stay."""
    starts = F.col(column).startswith(prefix)
    return df.where(starts.isNull() | ~starts)


def exclude_moveorder_prefix(dispatches: DataFrame, prefix: str = "SS",
                             column: str = "move_order") -> DataFrame:
    """Dispatch rows whose move order does not start with ``prefix``."""
    return exclude_prefix(dispatches, column, prefix)


def exclude_depot_prefix(dispatches: DataFrame, prefix: str = "CSL",
                         column: str = "store") -> DataFrame:
    """Dispatch rows whose store id does not start with ``prefix``; a prefix test, not equality."""
    return exclude_prefix(dispatches, column, prefix)


def filter_source_category(ledger: DataFrame, source_types: Sequence[str],
                           category: str) -> DataFrame:
    """Rows whose source type is listed and whose depot category equals ``category`` exactly."""
    return ledger.where(F.col("source_data_type").isin(list(source_types))
                        & (F.col("depot_category") == category))


def filter_category_prefix(ledger: DataFrame, prefix: str) -> DataFrame:
    """Rows whose depot category starts with ``prefix``; null categories are dropped."""
    return ledger.where(F.col("depot_category").startswith(prefix))


def months_before(day: dt.date, months: int = 1) -> dt.date:
    """``day`` moved back by whole months, the day clamped to the month's end."""
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    m += 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(y, m, min(day.day, last))


def _day_first(value: str | None) -> dt.date | None:
    if not value:
        return None
    parts = value.split("/")
    if len(parts) != 3 or not all(p.isdigit() and p.isascii() for p in parts):
        return None
    if not (1 <= len(parts[0]) <= 2 and 1 <= len(parts[1]) <= 2 and len(parts[2]) == 4):
        return None
    try:
        return dt.date(int(parts[2]), int(parts[1]), int(parts[0]))
    except ValueError:
        return None


def resolve_window(start: str | None, end: str | None, today: dt.date) -> tuple[dt.date, dt.date]:
    """The reporting window of optional day-first bounds.

    With either bound absent or invalid the window is the month up to
    ``today``; with start on or after end it is the month up to ``end``.
    """
    s, e = _day_first(start), _day_first(end)
    if s is None or e is None:
        return months_before(today), today
    if s >= e:
        return months_before(e), e
    return s, e


def filter_dates(df: DataFrame, start: dt.date | None, end: dt.date | None,
                 column: str = "record_date") -> DataFrame:
    """Rows dated inside ``[start, end]``; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.where(cond)


def filter_report_window(ledger: DataFrame, start: str | None, end: str | None,
                         today: dt.date) -> DataFrame:
    """Ledger rows inside the resolved reporting window, both ends included."""
    lo, hi = resolve_window(start, end, today)
    return filter_dates(ledger, lo, hi)


__all__ = [
    "exclude_prefix", "exclude_moveorder_prefix", "exclude_depot_prefix",
    "filter_source_category", "filter_category_prefix", "resolve_window",
    "filter_report_window", "filter_dates", "months_before", "parse_day_first",
]
