"""Enrichment joins: depots, transfer prices, and the two sales-order matches.

Dispatches and receipts are never joined to each other.  Each side is only
enriched: a dispatch learns its customer order number from the sales order
with the same SKU and move order, and a Fresh or Frozen receipt learns its
move order from a sales order with the same order number.  The sales side is
first reduced to one row per key, so no join can multiply feed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import parse_iso_date, text
from ledger_recon.functions.keys import MISSING_MO, composite_key, short_moveorder
from ledger_recon.operators.lookups import (
    lookup_last_wins,
    lookup_left_join,
    pick_per_key,
)

DEPOT_COLUMNS = ("depot_name", "depot_category")


def depot_lookup(depots: DataFrame) -> DataFrame:
    """One row per depot id, the later listing winning (needs ``_file``/``_row`` positions)."""
    return lookup_last_wins(depots, "depot_id", DEPOT_COLUMNS)


def enrich_depots(rows: DataFrame, depots: DataFrame, depot_col: str = "depot_id") -> DataFrame:
    """Add depot name and category by exact depot id; unknown depots get nulls."""
    lookup = depot_lookup(depots)
    lookup = lookup.withColumnRenamed("depot_id", "_depot_key")
    joined = rows.join(lookup, rows[depot_col] == lookup["_depot_key"], "left")
    return joined.drop("_depot_key")


def price_lookup(price_list: DataFrame) -> DataFrame:
    """One price row per SKU: latest pricing date (blank earliest), then greatest case and unit price text.

    Returns ``price_sku, unit_price, case_price`` with the prices still as text.
    """
    prices = price_list.select(
        F.col("fb_ref").alias("price_sku"),
        parse_iso_date("pricing_date").alias("_date"),
        F.col("total").alias("unit_price"),
        F.col("total_case").alias("case_price"),
    )
    return pick_per_key(prices, ["price_sku"], ["_date", "case_price", "unit_price"],
                        ["unit_price", "case_price"], last=True)


def enrich_prices(dispatches: DataFrame, price_list: DataFrame, sku_col: str = "item_no") -> DataFrame:
    """Attach ``unit_price`` and ``case_price`` text to each dispatch by exact item code."""
    lookup = price_lookup(price_list)
    joined = dispatches.join(lookup, dispatches[sku_col] == lookup["price_sku"], "left")
    return joined.drop("price_sku")


def sales_order_by_sku_moveorder(sales_orders: DataFrame) -> DataFrame:
    """Per sales ``sku_moveorder`` key, the order number of the smallest (order number, move order) row."""
    s = sales_orders.select(
        composite_key(text("partno"), short_moveorder(text("sordno_itm1"))).alias("_sales_key"),
        F.col("sms_order_number"),
        F.col("sordno_itm1"),
    )
    return pick_per_key(s, ["_sales_key"], ["sms_order_number", "sordno_itm1"],
                        ["sms_order_number"])


def dispatch_sales_match(dispatches: DataFrame, sales_orders: DataFrame,
                         key_col: str = "sku_moveorder") -> DataFrame:
    """Add ``order_id`` and a 0/1 ``join_match`` to dispatch rows keyed by ``key_col``.

    The sales side is reduced to one row per key before the join.
    """
    lookup = sales_order_by_sku_moveorder(sales_orders).withColumn("_hit", F.lit(True))
    joined = lookup_left_join(dispatches, lookup, key_col, "_sales_key")
    return (joined
            .withColumn("order_id", F.col("sms_order_number"))
            .withColumn("join_match", F.col("_hit").isNotNull().cast("int"))
            .drop("_sales_key", "sms_order_number", "_hit"))


def sales_moveorder_by_order(sales_orders: DataFrame) -> DataFrame:
    """Per order number (null as ''), the unsplit move order of the smallest (sku_moveorder, move order) row."""
    s = sales_orders.select(
        text("sms_order_number").alias("_order_key"),
        composite_key(text("partno"), short_moveorder(text("sordno_itm1"))).alias("_sku_mo"),
        F.col("sordno_itm1"),
    )
    return pick_per_key(s, ["_order_key"], ["_sku_mo", "sordno_itm1"], ["sordno_itm1"])


def receipt_sales_match(receipts: DataFrame, sales_orders: DataFrame,
                        order_col: str = "order_no") -> DataFrame:
    """Add ``moveorder_short`` (the sales move order, unsplit, or MISSING_MO) and ``join_match``.

    Many receipts have no order number; see ``lookup_left_join``.
    """
    lookup = sales_moveorder_by_order(sales_orders).withColumn("_hit", F.lit(True))
    keyed = receipts.withColumn("_receipt_order", text(order_col))
    joined = lookup_left_join(keyed, lookup, "_receipt_order", "_order_key", often_blank=True)
    joined = joined.drop("_receipt_order")
    hit = F.col("_hit").isNotNull()
    return (joined
            .withColumn("moveorder_short",
                        F.when(hit, text("sordno_itm1")).otherwise(F.lit(MISSING_MO)))
            .withColumn("join_match", hit.cast("int"))
            .drop("_order_key", "sordno_itm1", "_hit"))
