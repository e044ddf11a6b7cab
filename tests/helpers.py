"""Builders of tiny feeds for tests: every table all-text, as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon.sources.feeds import Feeds

DISPATCH_COLS = "move_date string, item_no string, move_order string, lot_number string, store string, qty string, value string, source_file string"
RECEIPT_COLS = "actual_tran_date string, lpc string, depot string, order_no string, packs_received string, total_cost string, source_file string"
INVOICE_COLS = "invoice_date string, customer_no string, item_no string, sales_order_no string, po_no string, qty_in_cases string, total_price string, source_file string"
SALES_COLS = "sordno_itm1 string, partno string, textbox268 string, sms_order_number string, source_file string"
DEPOT_COLS = "depot_id string, depot_name string, depot_category string"
PRICE_COLS = "pricing_date string, fb_ref string, total string, total_case string"


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def with_position(df: DataFrame) -> DataFrame:
    """A made-up stored order: the rows' order as given."""
    return df.withColumn("_file", F.lit("f")).withColumn("_row", F.monotonically_increasing_id())


def feeds(spark: SparkSession, dispatches=(), fresh=(), frozen=(), invoices=(), sales=(),
          depots=(), prices=()) -> Feeds:
    return Feeds(
        dispatches=frame(spark, list(dispatches), DISPATCH_COLS),
        receipts_fresh=frame(spark, list(fresh), RECEIPT_COLS),
        receipts_frozen=frame(spark, list(frozen), RECEIPT_COLS),
        invoices=frame(spark, list(invoices), INVOICE_COLS),
        sales_orders=frame(spark, list(sales), SALES_COLS),
        depots=with_position(frame(spark, list(depots), DEPOT_COLS).coalesce(1)),
        price_list=frame(spark, list(prices), PRICE_COLS),
    )
