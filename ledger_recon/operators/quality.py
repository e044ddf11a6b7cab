"""Data-quality checks over the raw feeds and reference tables.

Each check is an aggregation that returns only the offending groups with
their counts, so it stays small however large the feeds are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import SENTINEL_DATE, clean_amount, clean_date, clean_quantity, text
from ledger_recon.functions.keys import normalize_depot
from ledger_recon.functions.money import from_units, units
from ledger_recon.operators.matching import depot_lookup, price_lookup, receipt_sales_match
from ledger_recon.sources.feeds import (
    DISPATCHES,
    INVOICES,
    RECEIPTS_FRESH,
    RECEIPTS_FROZEN,
    FeedSpec,
    Feeds,
)

# Depot categories a depot table may hold.
KNOWN_CATEGORIES = ("NFSI Fresh", "NFSI Frozen", "Non-NFSI", "Non-NFSI Export")

_DEPOT_FEEDS = (DISPATCHES, RECEIPTS_FRESH, RECEIPTS_FROZEN, INVOICES)


def _depot_ids(df: DataFrame, spec: FeedSpec) -> DataFrame:
    return df.select(F.lit(spec.source_type).alias("source_data_type"),
                     normalize_depot(spec).alias("depot_id"))


def unknown_depot_quarantine(feeds: Feeds) -> DataFrame:
    """Rows per feed and depot id whose normalised depot is not in the depot table."""
    rows = None
    for spec in _DEPOT_FEEDS:
        part = _depot_ids(feeds.of(spec), spec)
        rows = part if rows is None else rows.unionByName(part)
    known = feeds.depots.select("depot_id").distinct()
    unknown = rows.join(known, "depot_id", "left_anti")
    return unknown.groupBy("source_data_type", "depot_id").agg(F.count(F.lit(1)).alias("row_count"))


def unpriced_dispatch_skus(dispatches: DataFrame, price_list: DataFrame) -> DataFrame:
    """Dispatched item codes with no price row, with rows, quantity and value dispatched."""
    priced = price_lookup(price_list).select("price_sku")
    unpriced = dispatches.join(priced, dispatches["item_no"] == priced["price_sku"], "left_anti")
    return (unpriced.groupBy(text("item_no").alias("item_no"))
            .agg(F.count(F.lit(1)).alias("dispatch_rows"),
                 F.sum(clean_quantity("qty")).alias("total_quantity"),
                 F.sum(units(clean_amount("value"))).alias("_v"))
            .select("item_no", "dispatch_rows", "total_quantity", from_units("_v").alias("total_value")))


def unmatched_receipt_orders(feeds: Feeds) -> DataFrame:
    """Fresh and Frozen receipts whose order number finds no sales order, by feed and depot."""
    parts = []
    for spec in (RECEIPTS_FRESH, RECEIPTS_FROZEN):
        df = feeds.of(spec)
        parts.append(df.select(F.lit(spec.source_type).alias("source_data_type"),
                               normalize_depot(spec).alias("depot_id"), "order_no",
                               "packs_received", "total_cost"))
    matched = receipt_sales_match(parts[0].unionByName(parts[1]), feeds.sales_orders)
    return (matched.where(F.col("join_match") == 0)
            .groupBy("source_data_type", "depot_id")
            .agg(F.count(F.lit(1)).alias("receipt_rows"),
                 F.sum(clean_quantity("packs_received")).alias("received_quantity"),
                 F.sum(units(clean_amount("total_cost"))).alias("_v"))
            .select("source_data_type", "depot_id", "receipt_rows", "received_quantity",
                    from_units("_v").alias("received_value")))


def cross_category_receipts(feeds: Feeds) -> DataFrame:
    """Receipts at a known depot whose category differs exactly from the feed's type."""
    parts = []
    for spec in (RECEIPTS_FRESH, RECEIPTS_FROZEN):
        df = feeds.of(spec)
        parts.append(df.select(F.lit(spec.source_type).alias("source_data_type"),
                               normalize_depot(spec).alias("depot_id"),
                               clean_quantity("packs_received").alias("_q")))
    lookup = depot_lookup(feeds.depots)
    rows = parts[0].unionByName(parts[1]).join(lookup, "depot_id", "inner")
    return (rows.where(F.col("depot_category") != F.col("source_data_type"))
            .groupBy("source_data_type", "depot_id", "depot_category")
            .agg(F.count(F.lit(1)).alias("receipt_rows"), F.sum("_q").alias("received_quantity")))


ROW_SEPARATOR = "\u001f"


def duplicate_feed_rows(feed: DataFrame, name: str) -> DataFrame:
    """Rows of one feed delivered more than once, identical in every column."""
    cols = [c for c in feed.columns]
    row_text = F.concat_ws(ROW_SEPARATOR, *[text(c) for c in cols])
    file_col = F.col("source_file") if "source_file" in cols else F.lit(None).cast("string")
    grouped = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return grouped.select(F.lit(name).alias("feed"), file_col.alias("source_file"),
                          row_text.alias("row_text"), "copies")


def sentinel_date_rows(feed: DataFrame, name: str, date_col: str) -> DataFrame:
    """Per delivered file with any unreadable date: how many rows fell to the sentinel, of all rows."""
    bad = clean_date(date_col) == F.lit(SENTINEL_DATE)
    return (feed.groupBy(F.lit(name).alias("feed"), F.col("source_file"))
            .agg(F.sum(bad.cast("long")).alias("bad_rows"), F.count(F.lit(1)).alias("total_rows"))
            .where(F.col("bad_rows") > 0))


def depot_category_conflicts(depots: DataFrame) -> DataFrame:
    """Depot ids listed more than once or with a category outside the known values."""
    grouped = depots.groupBy("depot_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_set("depot_name")).alias("names"),
        F.array_sort(F.collect_set("depot_category")).alias("categories"),
        F.max((~F.coalesce(F.col("depot_category").isin(list(KNOWN_CATEGORIES)),
                           F.lit(False))).cast("int")).alias("_odd"),
    )
    return (grouped.where((F.col("row_count") > 1) | (F.col("_odd") == 1))
            .select("depot_id", "row_count", "names", "categories"))


def feed_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed, delivered file and column: rows, blank cells, different values, values no other file has, and lengths.

    Each file's cells are counted by value first, so a value is compared across
    files once per file, however often it occurs.  Every column is read on its
    own, so a task holds the different values of one column, not of all.
    Columns go by a number until the end: shuffled values don't carry names.
    """
    columns = [(feed, c) for feed, rows in feeds.items() for c in rows.columns if c != "source_file"]
    cells = [feeds[feed].select(F.lit(number).alias("column"), "source_file", F.nullif(F.col(c), F.lit("")).alias("value"))
             for number, (feed, c) in enumerate(columns)]
    cells = reduce(DataFrame.unionByName, cells)
    by_value = cells.groupBy("value", "column", "source_file").agg(F.count("*").alias("cells"))
    # Spark sorts by the first key's leading bytes, which tell values apart but not columns.
    files = F.count("*").over(Window.partitionBy("value", "column"))
    filled = F.col("value").isNotNull()
    profile = by_value.withColumn("files", files).groupBy("column", "source_file").agg(
        F.sum("cells").alias("total_rows"), F.sum(F.when(filled, 0).otherwise(F.col("cells"))).alias("blank_cells"),
        F.count("value").alias("distinct_values"), F.count(F.when(filled & (F.col("files") == 1), 1)).alias("new_values"),
        F.min(F.char_length("value")).alias("min_length"), F.max(F.char_length("value")).alias("max_length"))
    feed, column_name = (F.array(*map(F.lit, names))[F.col("column")] for names in zip(*columns))
    return profile.select(feed.alias("feed"), "source_file", column_name.alias("column_name"), *profile.columns[2:])
