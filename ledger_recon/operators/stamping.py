"""Run stamps and schema shaping for stored rows."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE = "ACTIVE"


@dataclass(frozen=True)
class RunContext:
    """The clock and identity of one run, fixed once so every row carries the same values."""

    run_time: dt.datetime
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    effective_date: dt.date | None = None

    @property
    def run_date(self) -> dt.date:
        return self.run_time.date()

    @property
    def effective(self) -> dt.date:
        return self.effective_date or self.run_date

    @staticmethod
    def now() -> "RunContext":
        return RunContext(dt.datetime.now(dt.timezone.utc).replace(microsecond=0))

    @staticmethod
    def pinned(run_time: dt.datetime) -> "RunContext":
        """A run whose id is derived from its time, so re-running it reuses the same id."""
        return RunContext(run_time, uuid.uuid5(uuid.NAMESPACE_URL, run_time.isoformat()).hex)


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def audit_stamp(rows: DataFrame, run: RunContext, *, valid_from: bool = True,
                effective_date: bool = False) -> DataFrame:
    """Prefix rows with ``created_ts``, ``correlation_id`` and ``record_status`` ACTIVE.

    ``valid_from`` is the run time cut to the minute; ``effective_date`` the
    run's effective date.  All are literals, so every row gets the same values.
    """
    created = F.lit(_utc(run.run_time)).cast("timestamp")
    cols = [created.alias("created_ts"), F.lit(run.run_id).alias("correlation_id"),
            F.lit(ACTIVE).alias("record_status")]
    if valid_from:
        cols.append(F.date_trunc("minute", created).alias("valid_from"))
    if effective_date:
        cols.append(F.lit(run.effective).alias("effective_date"))
    return rows.select(*cols, *rows.columns)


def conform_to_schema(rows: DataFrame, target: Sequence[str], run_time: dt.datetime,
                      fill_column: str = "submission_datetime") -> DataFrame:
    """Exactly the ``target`` columns in order; ``fill_column`` is the run time when absent.

    Any other absent column fails: it is never filled with null.
    """
    missing = [c for c in target if c not in rows.columns and c != fill_column]
    if missing:
        raise ValueError(f"columns absent from the input: {missing}")
    cols = [F.col(c) if c in rows.columns else F.lit(_utc(run_time)).cast("timestamp").alias(c)
            for c in target]
    return rows.select(*cols)


def pivot_name_values(records: DataFrame, pairs: str, names: Sequence[str] | None = None,
                      name_key: str = "name", value_key: str = "value",
                      keep: Sequence[str] = ()) -> DataFrame:
    """One column per name from each record's list of name/value pairs; the last duplicate wins.

    ``names`` fixes the output columns; when omitted they are discovered with
    one distinct aggregation over the names (a bounded set of field names).
    """
    if names is None:
        found = (records.select(F.explode(F.col(pairs)[name_key]).alias("_n"))
                 .where(F.col("_n").isNotNull()).distinct().orderBy("_n"))
        names = [r["_n"] for r in found.collect()]
    def named(name: str):
        return lambda pair: pair[name_key] == F.lit(name)

    cols = [F.try_element_at(F.filter(F.col(pairs), named(n)), F.lit(-1))[value_key].alias(n)
            for n in names]
    return records.select(*keep, *cols)
