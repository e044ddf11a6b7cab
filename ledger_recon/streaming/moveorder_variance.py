"""The Fresh move-order variance, kept current by streaming aggregations.

A receipt's move order is not its own: it comes from the sales order with
its order number, which may arrive later than the receipt.  So the state is
kept at keys that never change:

* dispatch sums per (depot category, move order), since a dispatch carries
  its own move order;
* Fresh receipt sums per (depot category, order number);
* the chosen sales move order per order number.

Each is a streaming aggregation in update mode whose state lives in the
state store (restart-safe through the checkpoint); every micro-batch writes
the updated keys (see ``kept_state``).  The report is then the
join of the (small) receipt sums with the current sales pick, unioned with
the dispatch sums and summed per move order, so a late sales row moves a
whole receipt group to its move order and transit flags flip accordingly.
No raw row is read twice and nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_recon.functions.cleansing import (
    PRICE,
    clean_amount,
    clean_quantity,
    price_value,
    text,
    transfer_value,
)
from ledger_recon.functions.keys import MISSING_MO, composite_key, normalize_depot, short_moveorder
from ledger_recon.functions.money import units
from ledger_recon.operators.filters import exclude_prefix
from ledger_recon.operators.matching import depot_lookup, price_lookup
from ledger_recon.operators.variance import (
    FRESH_MOVEORDER,
    REPORT_KEYS,
    classify_units,
    to_variance_rows,
)
from ledger_recon.session import shared_folder
from ledger_recon.sources.feeds import DISPATCHES, FRESH, RECEIPTS_FRESH
from ledger_recon.streaming.kept_state import VarianceState, read_kept, start_kept_aggregate

SUMS = ("total_pkrd_quantity", "total_pkrd_value_tp", "total_nfsi_quantity", "total_nfsi_value",
        "total_quantity_variance", "total_value_variance_tp")


def _money(col) -> F.Column:
    return F.sum(units(col))


def start_moveorder_variance_streams(spark: SparkSession, landing: dict[str, str], schemas: dict,
                                     depots: DataFrame, price_list: DataFrame,
                                     state: VarianceState, *, available_now: bool = True
                                     ) -> list[StreamingQuery]:
    """Start the three aggregations over landed dispatch, Fresh receipt and sales-order files.

    ``landing`` maps a feed name to its landing folder; ``depots`` and
    ``price_list`` are the static reference tables.
    """
    # The reference look-ups are checkpointed once: each micro-batch then
    # joins the same materialised rows instead of re-reading the files.
    shared_folder(spark)
    fresh_depots = (depot_lookup(depots).where(F.col("depot_category") == FRESH)
                    .select("depot_id", "depot_category").checkpoint())
    prices = price_lookup(price_list).checkpoint()

    d = spark.readStream.schema(schemas["dispatches"]).parquet(landing["dispatches"])
    d = exclude_prefix(exclude_prefix(d, DISPATCHES.moveorder, "SS"), DISPATCHES.depot, "CSL")
    d = (d.select(text("store").alias("depot_id"),
                  short_moveorder(text("move_order")).alias("moveorder_short"),
                  text("item_no").alias("_sku"),
                  clean_quantity("qty").alias("_qty"))
         .join(prices, F.col("_sku") == F.col("price_sku"), "left")
         .join(fresh_depots, "depot_id"))
    case = F.coalesce(price_value("case_price"), F.lit(0).cast(PRICE))
    tp = transfer_value(F.col("_qty"), case)
    dispatch_sums = (d.select("depot_category", "moveorder_short", "_qty", tp.alias("_tp"))
                     .groupBy("depot_category", "moveorder_short")
                     .agg(F.sum("_qty").alias("pkrd_quantity"), _money("_tp").alias("pkrd_value_tp"),
                          _money(F.round("_tp", 4)).alias("variance_tp")))

    r = spark.readStream.schema(schemas["receipts_fresh"]).parquet(landing["receipts_fresh"])
    r = (r.select(normalize_depot(RECEIPTS_FRESH).alias("depot_id"),
                  text("order_no").alias("order_key"),
                  clean_quantity("packs_received").alias("_qty"),
                  clean_amount("total_cost").alias("_val"))
         .join(fresh_depots, "depot_id"))
    receipt_sums = (r.groupBy("depot_category", "order_key")
                    .agg(F.sum("_qty").alias("nfsi_quantity"), _money("_val").alias("nfsi_value"),
                         _money(F.round("_val", 4)).alias("variance_tp")))

    s = spark.readStream.schema(schemas["sales_orders"]).parquet(landing["sales_orders"])
    pick = (s.select(text("sms_order_number").alias("order_key"),
                     F.struct(composite_key(text("partno"), short_moveorder(text("sordno_itm1")))
                              .alias("_k"), F.col("sordno_itm1")).alias("_p"))
            .groupBy("order_key").agg(F.min("_p").alias("_pick")))

    return [start_kept_aggregate(updates, state, name, keys, available_now)
            for updates, (name, keys) in zip((dispatch_sums, receipt_sums, pick), KEPT_KEYS.items())]


# The kept aggregates and their keys.
KEPT_KEYS = {
    "dispatch_sums": ["depot_category", "moveorder_short"],
    "receipt_sums": ["depot_category", "order_key"],
    "sales_pick": ["order_key"],
}
# Schemas of the kept aggregates as written (batch_id is the partition column).
KEPT_SCHEMAS = {
    "dispatch_sums": "depot_category string, moveorder_short string, pkrd_quantity bigint, "
                     "pkrd_value_tp decimal(38,0), variance_tp decimal(38,0), batch_id bigint",
    "receipt_sums": "depot_category string, order_key string, nfsi_quantity bigint, "
                    "nfsi_value decimal(38,0), variance_tp decimal(38,0), batch_id bigint",
    "sales_pick": "order_key string, _pick struct<_k:string,sordno_itm1:string>, batch_id bigint",
}


def fresh_moveorder_groups(spark: SparkSession, state: VarianceState) -> DataFrame:
    """The Fresh move-order report's groups with unit totals and transit flags."""
    dispatch, receipts, pick = (read_kept(spark, state, name, KEPT_SCHEMAS[name], keys)
                                for name, keys in KEPT_KEYS.items())
    pick = pick.withColumn("_hit", F.lit(True))
    routed = receipts.join(pick, "order_key", "left").select(
        "depot_category",
        F.when(F.col("_hit"), text(F.col("_pick.sordno_itm1"))).otherwise(F.lit(MISSING_MO))
        .alias("moveorder_short"),
        F.lit(0).cast("long").alias("pkrd_quantity"), F.lit(0).cast("long").alias("pkrd_value_tp"),
        "nfsi_quantity", "nfsi_value", "variance_tp")
    sides = dispatch.select(
        "depot_category", "moveorder_short", "pkrd_quantity", "pkrd_value_tp",
        F.lit(0).cast("long").alias("nfsi_quantity"), F.lit(0).cast("long").alias("nfsi_value"),
        "variance_tp").unionByName(routed)
    return report_groups(sides, FRESH_MOVEORDER)


def report_groups(sides: DataFrame, report) -> DataFrame:
    """Side sums (unit money) of one report summed per group, shaped and classified."""
    grouped = sides.groupBy(*report.keys).agg(
        F.sum("pkrd_quantity").alias("total_pkrd_quantity"),
        F.sum("pkrd_value_tp").alias("total_pkrd_value_tp"),
        F.sum("nfsi_quantity").alias("total_nfsi_quantity"),
        F.sum("nfsi_value").alias("total_nfsi_value"),
        (F.sum("pkrd_quantity") + F.sum("nfsi_quantity")).alias("total_quantity_variance"),
        F.sum("variance_tp").alias("total_value_variance_tp"))
    keyed = grouped.select(
        F.lit(report.variance_type).alias("variance_type"),
        *[(F.col(k) if k in report.keys else F.lit(None).cast(t)).alias(k)
          for k, t in REPORT_KEYS.items()],
        *SUMS)
    return classify_units(keyed)


def current_moveorder_variance(spark: SparkSession, state: VarianceState) -> DataFrame:
    """The Fresh move-order report in the 17 variance columns, from the kept aggregates."""
    return to_variance_rows(fresh_moveorder_groups(spark, state))
