"""Alerts for goods not received in time, kept current while feed files land.

A dispatch learns its order number from a sales order that may arrive later.
So three streaming aggregations keep state at keys that never change:
dispatches per product and move order, the chosen order number per product and
move order, and the first receipt per product and order number.  The alerts
follow from joining the three.  Each refresh reports what changed since the
last one, and keeps its reports as the state that the next one compares with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_recon.functions.cleansing import (
    PRICE,
    SENTINEL_DATE,
    clean_date,
    clean_quantity,
    price_value,
    text,
    transfer_value,
)
from ledger_recon.functions.keys import composite_key, normalize_depot, normalize_sku, short_moveorder
from ledger_recon.functions.money import from_units, units
from ledger_recon.operators.filters import exclude_prefix
from ledger_recon.operators.matching import depot_lookup, price_lookup
from ledger_recon.session import shared_folder
from ledger_recon.sources.feeds import DISPATCHES, INVOICES, NON_NFSI, RECEIPTS_FRESH, RECEIPTS_FROZEN
from ledger_recon.streaming.kept_state import VarianceState, keep_updates, read_kept, start_kept_aggregate

DAYS_ALLOWED = 14
KEPT = {
    "consignments_sent": (["sku", "sku_moveorder"], "sku string, sku_moveorder string, "
                          "first struct<record_date:date,depot_id:string>, value decimal(38,0), batch_id bigint"),
    "consignment_orders": (["sku_moveorder"], "sku_moveorder string, "
                           "row struct<sms_order_number:string,sordno_itm1:string>, batch_id bigint"),
    "consignments_received": (["sku", "order_id"], "sku string, order_id string, receipt_date date, batch_id bigint"),
}
ALERT_KEYS = ["sku", "order_id"]
ALERT = "sku string, order_id string, depot_id string, dispatch_date date, due_date date, receipt_date date, status string, value double"
REPORTED = f"{ALERT}, event string, batch_id bigint"


def start_overdue_streams(spark: SparkSession, landing: dict[str, str], schemas: dict, depots: DataFrame,
                          price_list: DataFrame, state: VarianceState, *, available_now: bool = True) -> list[StreamingQuery]:
    """Start the three aggregations over the landed files of all five feeds."""
    shared_folder(spark)
    known = depot_lookup(depots).where("depot_name is not null or depot_category is not null").select(
        "depot_id", "depot_category").checkpoint()
    prices = price_lookup(price_list).checkpoint()

    def landed(feed: str) -> DataFrame:
        return spark.readStream.schema(schemas[feed]).parquet(landing[feed])

    d = exclude_prefix(exclude_prefix(landed("dispatches"), DISPATCHES.moveorder, "SS"), DISPATCHES.depot, "CSL")
    d = (d.join(prices, F.col("item_no") == F.col("price_sku"), "left").select(
        normalize_sku(DISPATCHES).alias("sku"), short_moveorder(text("move_order")).alias("moveorder_short"),
        clean_date("move_date").alias("record_date"), normalize_depot(DISPATCHES).alias("depot_id"),
        transfer_value(clean_quantity("qty"), F.coalesce(price_value("case_price"), F.lit(0).cast(PRICE))).alias("value"))
        .where(F.col("record_date") != SENTINEL_DATE).join(known, "depot_id"))
    sent = d.groupBy("sku", composite_key(F.col("sku"), F.col("moveorder_short")).alias("sku_moveorder")).agg(
        F.min(F.struct("record_date", "depot_id")).alias("first"), F.sum(units("value")).alias("value"))

    orders = landed("sales_orders").groupBy(
        composite_key(text("partno"), short_moveorder(text("sordno_itm1"))).alias("sku_moveorder")).agg(
        F.min(F.struct("sms_order_number", "sordno_itm1")).alias("row"))

    received = None
    for spec in (RECEIPTS_FRESH, RECEIPTS_FROZEN, INVOICES):
        rows = landed(spec.table).select(
            normalize_sku(spec).alias("sku"), F.col(spec.order).alias("order_id"), clean_date(spec.date).alias("record_date"),
            normalize_depot(spec).alias("depot_id")).where("order_id != ''")
        rows = rows.join(known, "depot_id")
        if spec is INVOICES:
            rows = rows.where(F.col("depot_category").startswith(NON_NFSI))
        received = rows if received is None else received.unionByName(rows)
    received = received.groupBy("sku", "order_id").agg(F.min("record_date").alias("receipt_date"))
    return [start_kept_aggregate(updates, state, name, keys, available_now)
            for updates, (name, (keys, _)) in zip((sent, orders, received), KEPT.items())]


def overdue_alerts(spark: SparkSession, state: VarianceState, today: dt.date) -> DataFrame:
    """Consignments not received within fourteen days of dispatch: 'open', or 'cleared' by a late receipt."""
    sent, orders, received = (read_kept(spark, state, name, schema, keys) for name, (keys, schema) in KEPT.items())
    consignments = (sent.join(orders, "sku_moveorder").where("row.sms_order_number != ''")
                    .groupBy("sku", F.col("row.sms_order_number").alias("order_id"))
                    .agg(F.min("first").alias("first"), F.sum("value").alias("value")))
    due = F.date_add("first.record_date", DAYS_ALLOWED)
    return (consignments.where(due < F.lit(today)).join(received, ALERT_KEYS, "left")
            .where(F.col("receipt_date").isNull() | (F.col("receipt_date") > due))
            .select("sku", "order_id", "first.depot_id", F.col("first.record_date").alias("dispatch_date"), due.alias("due_date"),
                    "receipt_date", F.when(F.col("receipt_date").isNull(), "open").otherwise("cleared").alias("status"),
                    from_units("value").alias("value")))


def report_alerts(spark: SparkSession, state: VarianceState, today: dt.date, refresh: int) -> DataFrame:
    """Report every alert that was raised, cleared or taken back since the last refresh.

    Called after each trigger, with ``refresh`` counting up.  A refresh that
    stopped can be repeated: it replaces its own reports.  Returns them with
    the ``event`` and the alert as it is now, or as it was before it was taken back.
    """
    before = read_kept(spark, state, "alerts", REPORTED, ALERT_KEYS, before=refresh).where("event != 'taken_back'")
    now = overdue_alerts(spark, state, today)
    both = now.select(*ALERT_KEYS, F.struct(*now.columns).alias("now")).join(
        before.select(*ALERT_KEYS, F.struct(*now.columns).alias("before")), ALERT_KEYS, "full")
    event = (F.when(F.col("now").isNull(), "taken_back").when(F.col("now.status") == "open", "raised").otherwise("cleared"))
    changes = both.where(~F.col("now.status").eqNullSafe(F.col("before.status"))).select(
        F.coalesce("now", "before").alias("alert"), event.alias("event")).select("alert.*", "event")
    keep_updates(state, "alerts", ALERT_KEYS)(changes, refresh)
    return spark.read.schema(REPORTED).parquet(state.table("alerts")).where(F.col("batch_id") == refresh).drop("batch_id")
