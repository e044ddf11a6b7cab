"""The period summary kept current by streaming aggregations.

The summary totals three reports.  The Fresh move-order report needs its
receipts routed through the sales pick (see ``moveorder_variance``); the
other two do not, because every row carries its own group key:

* Non-NFSI by move order: dispatches at Non-NFSI depots and invoices, both
  keyed by their own move order;
* Frozen by depot and day: dispatches at Frozen depots and Frozen receipts,
  keyed by depot and record date.

Each of those is one streaming aggregation in update mode over the union of
the two feeds' streams, its state held in the state store.  The summary is
then the batch rollup over the three reports' groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_recon.functions.cleansing import (
    PRICE,
    clean_amount,
    clean_date,
    clean_quantity,
    price_value,
    transfer_value,
    text,
)
from ledger_recon.functions.keys import normalize_depot, short_moveorder
from ledger_recon.functions.money import units
from ledger_recon.operators.filters import exclude_prefix
from ledger_recon.operators.matching import depot_lookup, price_lookup
from ledger_recon.operators.summary import summary_from_groups
from ledger_recon.operators.variance import FROZEN_DEPOT_DATE, NON_NFSI_MOVEORDER
from ledger_recon.session import shared_folder
from ledger_recon.sources.feeds import DISPATCHES, FROZEN, NON_NFSI, RECEIPTS_FROZEN
from ledger_recon.streaming.kept_state import VarianceState, read_kept, start_kept_aggregate
from ledger_recon.streaming.moveorder_variance import (
    fresh_moveorder_groups,
    report_groups,
    start_moveorder_variance_streams,
)

# Schemas of the two further kept aggregates (batch_id is the partition column).
SIDE_SUMS = ("pkrd_quantity bigint, pkrd_value_tp decimal(38,0), nfsi_quantity bigint, "
             "nfsi_value decimal(38,0), variance_tp decimal(38,0), batch_id bigint")
SUMMARY_KEPT = {
    "non_nfsi_sums": "depot_category string, moveorder_short string, " + SIDE_SUMS,
    "frozen_sums": "depot_category string, depot_id string, depot_name string, "
                   "record_date date, " + SIDE_SUMS,
}


def _sides(keys: list, qty: F.Column, value: F.Column, dispatch: bool) -> list:
    zero = F.lit(0).cast("long")
    cols = [*keys]
    if dispatch:
        cols += [qty.alias("pkrd_quantity"), units(value).alias("pkrd_value_tp"),
                 zero.alias("nfsi_quantity"), zero.alias("nfsi_value")]
    else:
        cols += [zero.alias("pkrd_quantity"), zero.alias("pkrd_value_tp"),
                 qty.alias("nfsi_quantity"), units(value).alias("nfsi_value")]
    return cols + [units(F.round(value, 4)).alias("variance_tp")]


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in
                                     ("pkrd_quantity", "pkrd_value_tp", "nfsi_quantity",
                                      "nfsi_value", "variance_tp")])


def start_summary_streams(spark: SparkSession, landing: dict[str, str], schemas: dict,
                          depots: DataFrame, price_list: DataFrame, state: VarianceState, *,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Start the Fresh streams and the Non-NFSI and Frozen aggregations.

    ``landing`` maps dispatches, receipts_fresh, receipts_frozen, invoices
    and sales_orders to their landing folders.
    """
    queries = start_moveorder_variance_streams(spark, landing, schemas, depots, price_list, state,
                                               available_now=available_now)
    shared_folder(spark)
    lookup = depot_lookup(depots).checkpoint()
    prices = price_lookup(price_list).checkpoint()

    d = spark.readStream.schema(schemas["dispatches"]).parquet(landing["dispatches"])
    d = exclude_prefix(exclude_prefix(d, DISPATCHES.moveorder, "SS"), DISPATCHES.depot, "CSL")
    d = (d.select(text("store").alias("depot_id"),
                  short_moveorder(text("move_order")).alias("moveorder_short"),
                  clean_date("move_date").alias("record_date"),
                  text("item_no").alias("_sku"), clean_quantity("qty").alias("_qty"))
         .join(prices, F.col("_sku") == F.col("price_sku"), "left")
         .join(lookup, "depot_id"))
    case = F.coalesce(price_value("case_price"), F.lit(0).cast(PRICE))
    tp = transfer_value(F.col("_qty"), case)

    mo_keys = ["depot_category", "moveorder_short"]
    inv = spark.readStream.schema(schemas["invoices"]).parquet(landing["invoices"])
    inv = (inv.select(text("customer_no").alias("depot_id"),
                      text("sales_order_no").alias("moveorder_short"),
                      clean_quantity("qty_in_cases").alias("_qty"),
                      clean_amount("total_price").alias("_val"))
           .join(lookup, "depot_id").where(F.col("depot_category") == NON_NFSI))
    non_nfsi = _summed(
        d.where(F.col("depot_category") == NON_NFSI)
        .select(*_sides(mo_keys, F.col("_qty"), tp, True))
        .unionByName(inv.select(*_sides(mo_keys, F.col("_qty"), F.col("_val"), False))),
        mo_keys)

    day_keys = ["depot_category", "depot_id", "depot_name", "record_date"]
    fz = spark.readStream.schema(schemas["receipts_frozen"]).parquet(landing["receipts_frozen"])
    fz = (fz.select(normalize_depot(RECEIPTS_FROZEN).alias("depot_id"),
                    clean_date("actual_tran_date").alias("record_date"),
                    clean_quantity("packs_received").alias("_qty"),
                    clean_amount("total_cost").alias("_val"))
          .join(lookup, "depot_id").where(F.col("depot_category") == FROZEN))
    frozen = _summed(
        d.where(F.col("depot_category") == FROZEN)
        .select(*_sides(day_keys, F.col("_qty"), tp, True))
        .unionByName(fz.select(*_sides(day_keys, F.col("_qty"), F.col("_val"), False))),
        day_keys)

    return queries + [start_kept_aggregate(non_nfsi, state, "non_nfsi_sums", mo_keys, available_now),
                      start_kept_aggregate(frozen, state, "frozen_sums", day_keys, available_now)]


def current_summary(spark: SparkSession, state: VarianceState) -> DataFrame:
    """The period summary (three category rows and the SUMMARY total) from the kept aggregates."""
    non_nfsi = report_groups(
        read_kept(spark, state, "non_nfsi_sums", SUMMARY_KEPT["non_nfsi_sums"], NON_NFSI_MOVEORDER.keys),
        NON_NFSI_MOVEORDER)
    frozen = report_groups(
        read_kept(spark, state, "frozen_sums", SUMMARY_KEPT["frozen_sums"], FROZEN_DEPOT_DATE.keys),
        FROZEN_DEPOT_DATE)
    groups = fresh_moveorder_groups(spark, state).unionByName(non_nfsi).unionByName(frozen)
    return summary_from_groups(groups)
