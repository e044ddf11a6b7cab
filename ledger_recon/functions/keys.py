"""Match-key expressions: SKU, move order, depot, order and the composites.

Each function takes a ``FeedSpec`` and builds the key from that feed's raw
column, applying the feed's rule.  The rule is chosen in Python, so each
feed's plan contains only the expressions that apply to it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import text
from ledger_recon.sources.feeds import NON_NFSI, PKRD, SALES, FeedSpec

# Offset that turns a short receipt or invoice item code into an 8-digit SKU.
SKU_OFFSET = 60000000
MISSING = "MISSING"
MISSING_MO = "MISSING_MO"

_SIGNED_DIGITS = r"^\s*[+-]?[0-9]+\s*$"


def sku_with_offset(code: Column) -> Column:
    """Code plus the SKU offset, as decimal text; codes that are not integers stay as they are."""
    digits = F.regexp_extract(code, r"[+-]?[0-9]+", 0)
    shifted = (digits.try_cast("decimal(38,0)") + F.lit(SKU_OFFSET)).cast("string")
    return F.when(code.rlike(_SIGNED_DIGITS), F.coalesce(shifted, code)).otherwise(code)


def normalize_sku(spec: FeedSpec, code: Column | None = None) -> Column:
    """The 8-digit SKU of a feed row.

    Fresh and Frozen codes lack the 60 prefix and always get the offset when
    non-empty; invoice codes get it only when 2 to 7 characters long.
    """
    c = text(spec.sku) if code is None else code
    if spec.is_receipt:
        return F.when(F.length(c) > 0, sku_with_offset(c)).otherwise(c)
    if spec.source_type == NON_NFSI:
        n = F.length(c)
        return F.when((n > 1) & (n < 8), sku_with_offset(c)).otherwise(c)
    return c


def short_moveorder(col: Column) -> Column:
    """The shipment id: text before the first '/'."""
    return F.substring_index(col, "/", 1)


def normalize_moveorder(spec: FeedSpec) -> Column:
    """Move order of a feed row: shortened for dispatch and sales rows, MISSING_MO without a column."""
    if spec.moveorder is None:
        return F.lit(MISSING_MO)
    c = text(spec.moveorder)
    if spec.source_type in (PKRD, SALES):
        return short_moveorder(c)
    return c


def normalize_depot(spec: FeedSpec) -> Column:
    """Depot id of a feed row: receipts keep the last three characters of their code."""
    c = text(spec.depot)
    if spec.is_receipt:
        return F.when(F.length(c) > 0, F.right(c, F.lit(3))).otherwise(c)
    return c


def order_number(spec: FeedSpec) -> Column:
    """Order number of a feed row, nulls kept; dispatches have none of their own."""
    if spec.order is None:
        return F.lit(None).cast("string")
    return F.col(spec.order)


def composite_key(prefix: Column, suffix: Column) -> Column:
    """``prefix_suffix``, either half replaced by MISSING when null or empty."""
    def part(c: Column) -> Column:
        return F.when(F.coalesce(c, F.lit("")) == "", F.lit(MISSING)).otherwise(c)

    return F.concat(part(prefix), F.lit("_"), part(suffix))


def match_keys(spec: FeedSpec) -> dict[str, Column]:
    """The six derived keys of a feed row, by name."""
    sku = normalize_sku(spec)
    mo = normalize_moveorder(spec)
    order = order_number(spec)
    return {
        "depot_id": normalize_depot(spec),
        "moveorder_short": mo,
        "order_id": order,
        "sku": sku,
        "sku_moveorder": composite_key(sku, mo),
        "sku_and_order_id": composite_key(sku, order),
    }
