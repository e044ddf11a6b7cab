"""The delivered feeds and how their raw columns map to the ledger's fields.

A feed is one all-text table whose columns are the CSV headers in snake
case.  ``FeedSpec`` records, per feed, which raw column holds each logical
field and which normalisation rules apply, so one generic ``select`` can turn
any feed into ledger fields.  Differences between feeds are data, not code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PKRD = "PKRD"
FRESH = "NFSI Fresh"
FROZEN = "NFSI Frozen"
NON_NFSI = "Non-NFSI"
SALES = "SALES"

RECEIPT_TYPES = (FRESH, FROZEN)


@dataclass(frozen=True)
class FeedSpec:
    """Where one feed keeps each logical field, and which rules it follows."""

    table: str
    source_type: str
    date: str | None
    sku: str
    moveorder: str | None
    depot: str
    order: str | None
    quantity: str | None
    value: str | None
    lot: str | None = None

    @property
    def is_receipt(self) -> bool:
        return self.source_type in RECEIPT_TYPES

    @property
    def is_dispatch(self) -> bool:
        return self.source_type == PKRD


DISPATCHES = FeedSpec(
    table="dispatches", source_type=PKRD, date="move_date", sku="item_no",
    moveorder="move_order", depot="store", order=None, quantity="qty",
    value="value", lot="lot_number",
)
RECEIPTS_FRESH = FeedSpec(
    table="receipts_fresh", source_type=FRESH, date="actual_tran_date", sku="lpc",
    moveorder=None, depot="depot", order="order_no", quantity="packs_received",
    value="total_cost",
)
RECEIPTS_FROZEN = FeedSpec(
    table="receipts_frozen", source_type=FROZEN, date="actual_tran_date", sku="lpc",
    moveorder=None, depot="depot", order="order_no", quantity="packs_received",
    value="total_cost",
)
INVOICES = FeedSpec(
    table="invoices", source_type=NON_NFSI, date="invoice_date", sku="item_no",
    moveorder="sales_order_no", depot="customer_no", order="po_no",
    quantity="qty_in_cases", value="total_price",
)
SALES_ORDERS = FeedSpec(
    table="sales_orders", source_type=SALES, date="custreqdte_sor", sku="partno",
    moveorder="sordno_itm1", depot="textbox268", order="sms_order_number",
    quantity="so_despatched_quantity", value=None,
)

LEDGER_FEEDS = (DISPATCHES, RECEIPTS_FRESH, RECEIPTS_FROZEN, INVOICES)
ALL_FEEDS = LEDGER_FEEDS + (SALES_ORDERS,)
FEED_BY_TYPE = {f.source_type: f for f in ALL_FEEDS}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of the folder, read as Parquet."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_with_position(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table with its stored order made explicit as ``_file`` and ``_row``.

    Parquet exposes each row's file and index within the file as hidden
    metadata, so "the later row" of a reference table is well defined however
    the scan is split.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select("*", df["_metadata.file_path"].alias("_file"),
                     df["_metadata.row_index"].alias("_row"))


@dataclass(frozen=True)
class Feeds:
    """The seven inputs of a reconciliation run."""

    dispatches: DataFrame
    receipts_fresh: DataFrame
    receipts_frozen: DataFrame
    invoices: DataFrame
    sales_orders: DataFrame
    depots: DataFrame
    price_list: DataFrame

    def of(self, spec: FeedSpec) -> DataFrame:
        return getattr(self, spec.table)


def read_feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    """The seven inputs from a folder of Parquet tables; depots keep their stored order."""
    return Feeds(
        dispatches=read_table(spark, tables_dir, "dispatches"),
        receipts_fresh=read_table(spark, tables_dir, "receipts_fresh"),
        receipts_frozen=read_table(spark, tables_dir, "receipts_frozen"),
        invoices=read_table(spark, tables_dir, "invoices"),
        sales_orders=read_table(spark, tables_dir, "sales_orders"),
        depots=read_with_position(spark, tables_dir, "depots"),
        price_list=read_table(spark, tables_dir, "price_list"),
    )
