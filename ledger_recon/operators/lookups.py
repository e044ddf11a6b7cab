"""Look-ups and the left join that never multiplies rows.

A reference table is reduced to one row per key with a grouped ``min`` or
``max`` over a struct: the struct's leading fields are the ordering, its
trailing fields the payload, so one whole row is chosen per key and the
choice does not depend on arrival order.  The reduction plans as a partial
aggregate, so a hot key is combined on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "_pick"
_HIT = "_hit"
_BLANK, _OWN, _DEALT = "_blank", "_own_key", "_dealt_key"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 values: Sequence[str], *, last: bool = False) -> DataFrame:
    """One row per key: the row smallest (or, with ``last``, greatest) by ``order``.

    Nulls in ``order`` sort first.  Ties on ``order`` are settled by the
    payload itself, so the result is the same however rows arrive.
    """
    order_fields = [_as_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    payload = [F.col(v).alias(v) for v in values]
    agg = F.max if last else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*order_fields, *payload)).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{v}").alias(v) for v in values])


def _join_blanks_apart(left: DataFrame, left_key: Column, lookup: DataFrame, lookup_key: str,
                       *, null_matches: bool) -> DataFrame:
    """Left join to a look-up with one row per key; blank keys don't meet in one task.

    Feeds leave many order numbers blank.  Such rows take the look-up's one
    blank row (one for '' and one for null) from a broadcast.  In the join of
    all other keys they carry made-up keys that match nothing and are dealt
    evenly over the tasks by the rows' own content.
    """
    def same(a: Column, b: Column) -> Column:
        return a.eqNullSafe(b) if null_matches else a == b

    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blank = F.coalesce(left_key, F.lit("")) == ""
    dealt = F.concat(F.lit("\0"), F.pmod(F.xxhash64(*left.columns), F.lit(tasks)).cast("string"))
    keyed = left.withColumns({_BLANK: blank, _OWN: left_key, _DEALT: F.when(blank, dealt).otherwise(left_key)})
    few = lookup.where(F.coalesce(F.col(lookup_key), F.lit("")) == "")
    few = F.broadcast(few.select(*[F.col(c).alias(f"_blank{c}") for c in few.columns]))
    joined = (keyed.join(lookup, keyed[_DEALT] == lookup[lookup_key], "left")
              .join(few, keyed[_BLANK] & same(keyed[_OWN], F.col(f"_blank{lookup_key}")), "left"))
    return joined.select(*[left[c] for c in left.columns],
                         *[F.when(F.col(_BLANK), F.col(f"_blank{c}")).otherwise(lookup[c]).alias(c)
                           for c in lookup.columns])


def lookup_left_join(left: DataFrame, lookup: DataFrame, left_key: str, lookup_key: str,
                     *, often_blank: bool = False) -> DataFrame:
    """Left join of ``left`` to a look-up holding one row per ``lookup_key``.

    Spark broadcasts the look-up when it is small and shuffles both sides
    otherwise.  Say ``often_blank`` where the key is missing from many rows.
    Every left row appears exactly once.
    """
    if often_blank:
        return _join_blanks_apart(left, F.col(left_key), lookup, lookup_key, null_matches=False)
    return left.join(lookup, F.col(left_key) == F.col(lookup_key), "left")


def lookup_last_wins(reference: DataFrame, key: str, columns: Sequence[str],
                     position: Sequence[str] = ("_file", "_row")) -> DataFrame:
    """Reduce a reference table to one row per key, the row stored last winning."""
    return pick_per_key(reference, [key], list(position), list(columns), last=True)


def first_match_left_join(left: DataFrame, right: DataFrame, left_key: Column | str,
                          right_key: Column | str, columns: Sequence[str],
                          order: Sequence[Column | str] | None = None,
                          *, null_matches: bool = True,
                          match_flag: str | None = "join_match") -> DataFrame:
    """Left join that keeps every left row exactly once.

    Per key, the right row smallest by ``order`` (default: the slice itself,
    nulls first) supplies ``columns``; they overwrite same-named left columns
    on a match.  ``match_flag`` names a 0/1 column telling whether a right
    row was found.  With ``null_matches`` a null key matches a null key.
    """
    order = list(columns) if order is None else list(order)
    rkey = "_rkey"
    slim = right.select(_as_col(right_key).alias(rkey), *order_cols_and_values(order, columns))
    reduced = pick_per_key(slim, [rkey], [F.col(f"_ord{i}") for i in range(len(order))],
                           list(columns)).withColumn(_HIT, F.lit(True))
    renamed = reduced.select(rkey, _HIT, *[F.col(c).alias(f"_r_{c}") for c in columns])
    joined = _join_blanks_apart(left, _as_col(left_key), renamed, rkey, null_matches=null_matches)
    hit = F.col(_HIT).isNotNull()
    out = []
    for c in left.columns:
        if c in columns:
            out.append(F.when(hit, F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out += [F.col(f"_r_{c}").alias(c) for c in columns if c not in left.columns]
    if match_flag:
        out.append(hit.cast("int").alias(match_flag))
    return joined.select(*out)


def order_cols_and_values(order: Sequence[Column | str], columns: Sequence[str]) -> list[Column]:
    """The ordering expressions as ``_ord<i>`` plus the payload columns."""
    return [_as_col(c).alias(f"_ord{i}") for i, c in enumerate(order)] + [F.col(c) for c in columns]
