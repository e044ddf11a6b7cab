"""The typed transfer-price list built from the raw price feed, and what a new price run changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import (
    clean_amount,
    clean_description,
    clean_quantity,
    nullif_blank,
    parse_iso_date,
)
from ledger_recon.operators.lookups import pick_per_key
from ledger_recon.sources.feeds import PKRD

# Raw price-feed columns cleaned as amounts, in output order, with their
# output names (the feed and the list share names).
AMOUNT_COLUMNS = ("pack_weight", "case_weight", "rm", "pack", "lab", "dist", "oh", "depot_loss",
                  "total", "rm_case", "pack_case", "lab_case", "dist_case", "oh_case",
                  "depot_loss_case", "total_case")


def price_list(raw: DataFrame, run_date: dt.date) -> DataFrame:
    """The 25-column typed price list, one row per feed row.

    ``pricing_date`` is the ISO date text, or ``run_date`` when blank or
    invalid; texts are cleaned of quotes and trailing white space; amounts
    use the accounting scrub and ``case_size`` the quantity rule.
    """
    amount = {c: clean_amount(c).cast("double").alias(c) for c in AMOUNT_COLUMNS}
    return raw.select(
        F.coalesce(parse_iso_date("pricing_date"), F.lit(run_date)).alias("pricing_date"),
        F.col("fb_ref").alias("sku"),
        nullif_blank("min").alias("min"),
        nullif_blank("pin").alias("pin"),
        clean_description("description").alias("long_desc"),
        clean_description("room").alias("room"),
        nullif_blank(clean_description("room_2")).alias("room_two"),
        clean_description("trading_category").alias("trading_category"),
        amount["pack_weight"],
        clean_quantity("case_size").alias("case_size"),
        *[amount[c] for c in AMOUNT_COLUMNS[1:]],
    )


CASE_PRICES = ("rm", "pack", "lab", "dist", "oh", "depot_loss", "total")


def price_change_impact(prices: DataFrame, ledger: DataFrame, new_date: dt.date) -> DataFrame:
    """What the prices of ``new_date`` change in the cost of the dispatches in ``ledger``, by category and cost component.

    ``prices`` are current prices, one run per SKU and date; where several rows
    remain the greatest counts.  Only SKUs with an earlier price take part, and
    the latest earlier one is the old price.
    """
    columns = [f"{c}_case" for c in CASE_PRICES]
    chosen = pick_per_key(prices.where(F.col("pricing_date") <= F.lit(new_date)), ["sku", "pricing_date"],
                          ["correlation_id", *columns, "trading_category"], [*columns, "trading_category"], last=True)
    priced = F.struct("pricing_date", *columns, "trading_category")
    is_new = F.col("pricing_date") == F.lit(new_date)
    both = (chosen.groupBy("sku").agg(F.max(F.when(is_new, priced)).alias("new"), F.max(F.when(~is_new, priced)).alias("old"))
            .where("new is not null and old is not null"))
    sent = (ledger.where(F.col("source_data_type") == PKRD).groupBy(F.col("sku").alias("sent_sku"))
            .agg((-F.sum("pkrd_quantity")).alias("cases")))
    repriced = both.join(sent, F.col("sku") == F.col("sent_sku"), "left").withColumn("cases", F.coalesce("cases", F.lit(0)))

    def cost(side: str, name: str) -> Column:
        return F.col("cases").cast("decimal(18,0)") * F.col(f"{side}.{name}_case").cast("decimal(18,8)")

    components = F.array(*[F.struct(F.lit(c).alias("component"), cost("old", c).alias("old"), cost("new", c).alias("new")) for c in CASE_PRICES])
    rows = repriced.select(F.col("new.trading_category").alias("trading_category"), "cases", F.explode(components).alias("c"))
    return rows.groupBy("trading_category", F.col("c.component").alias("component")).agg(
        F.count("*").alias("skus"), F.sum("cases").alias("cases"), F.sum("c.old").cast("double").alias("old_cost"),
        F.sum("c.new").cast("double").alias("new_cost"), (F.sum("c.new") - F.sum("c.old")).cast("double").alias("cost_change"))
