"""As-of prices: each ledger line valued at the transfer price in force on its own date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import AMOUNT, PRICE, transfer_value
from ledger_recon.operators.lookups import pick_per_key
from ledger_recon.operators.versions import ACTIVE
from ledger_recon.sources.feeds import PKRD


def price_periods(prices: DataFrame, until: dt.date) -> DataFrame:
    """When each case price was in force: ``price_sku, price_month, price_date, price_end, case_price``.

    Of several active rows with one SKU and pricing date, the one stored last
    counts.  A price holds until the SKU's next pricing date (``price_end``,
    exclusive).  It gets one row for each calendar month it holds in, up to
    ``until``, so a SKU with a long history is looked up a month at a time.
    """
    chosen = pick_per_key(prices.where(F.col("record_status") == ACTIVE), ["sku", "pricing_date"],
                          ["created_ts", "correlation_id", "total_case"], ["total_case"], last=True)
    following = F.lead("pricing_date").over(Window.partitionBy("sku").orderBy("pricing_date"))
    end = F.coalesce(following, F.date_add(F.lit(until), 1))
    month = F.expr("interval 1 month")
    periods = chosen.withColumn("price_end", end).where(F.col("pricing_date") < F.col("price_end"))
    months = F.sequence(F.trunc("pricing_date", "month"), F.trunc(F.date_sub("price_end", 1), "month"), month)
    return periods.select(F.col("sku").alias("price_sku"), F.explode(months).alias("price_month"),
                          F.col("pricing_date").alias("price_date"), "price_end",
                          F.col("total_case").alias("case_price"))


def asof_revaluation(ledger: DataFrame, prices: DataFrame, until: dt.date) -> DataFrame:
    """Dispatch lines dated up to ``until``, revalued at the price of their own date.

    A line's price is that of its exact SKU with the latest pricing date on or
    before its record date; without one the price columns are null.  Every line
    gives one row.
    """
    lines = ledger.where(F.col("source_data_type") == PKRD).select(
        "record_date", "fingerprint", "sku", "depot_id", "pkrd_quantity", "pkrd_value_tp")
    periods = price_periods(prices, until)
    in_force = ((F.col("sku") == F.col("price_sku"))
                & (F.trunc("record_date", "month") == F.col("price_month"))
                & (F.col("record_date") >= F.col("price_date"))
                & (F.col("record_date") < F.col("price_end")))
    value = transfer_value(F.col("pkrd_quantity"), F.col("case_price").cast(PRICE))
    return lines.join(periods, in_force, "left").select(
        *lines.columns, "price_date", "case_price",
        F.when(F.col("case_price").isNotNull(), value).cast("double").alias("asof_value"),
        F.when(F.col("case_price").isNotNull(), F.round(value - F.col("pkrd_value_tp").cast(AMOUNT), 5))
        .cast("double").alias("value_change"))
