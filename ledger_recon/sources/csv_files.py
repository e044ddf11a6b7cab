"""Delivered feed files read straight from CSV folders.

Each feed is a folder of CSV files with a header row.  Spark's CSV reader
reads every column as text (no type inference), honouring double quotes;
header names are brought to the snake-case names the rest of the library
uses, a byte-order mark is stripped, and each row keeps the name of the file
it came from.  The depot table is read by position with fixed names.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon.sources.feeds import Feeds

# Header names whose snake-case form is not the plain rule's.
HEADER_RENAMES = {"PO # (1)": "po_no"}

FEED_FOLDERS = ("dispatches", "receipts_fresh", "receipts_frozen", "invoices", "sales_orders",
                "price_list")
DEPOT_SCHEMA = "depot_id string, depot_name string, depot_category string"


def snake_case(header: str) -> str:
    """``Item No.`` -> ``item_no``; ``Depot Loss_case`` -> ``depot_loss_case``."""
    name = header.lstrip("\ufeff").strip()
    if name in HEADER_RENAMES:
        return HEADER_RENAMES[name]
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """One feed's CSV files as all-text columns named in snake case, plus ``source_file``."""
    raw = (spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
           .csv(path))
    renamed = raw.select(*[F.col(f"`{c}`").alias(snake_case(c)) for c in raw.columns],
                         F.col("_metadata.file_name").alias("source_file"))
    return renamed


def read_depot_csv(spark: SparkSession, path: str) -> DataFrame:
    """The depot table by position under fixed names, with its stored order as ``_file``/``_row``.

    CSV files carry no row index, so the order within a file is the order
    the reader produces rows in, which follows the file for a single split
    (a depot table is far smaller than one split).
    """
    df = spark.read.schema(DEPOT_SCHEMA).option("header", True).option("escape", '"').csv(path)
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.monotonically_increasing_id().alias("_row"))


def read_feed_folders(spark: SparkSession, root: str) -> Feeds:
    """The seven inputs from ``root/<feed>/*.csv`` folders (and ``root/depots``)."""
    base = root.rstrip("/")
    feeds = {name: read_feed_csv(spark, f"{base}/{name}") for name in FEED_FOLDERS}
    return Feeds(depots=read_depot_csv(spark, f"{base}/depots"), **feeds)
