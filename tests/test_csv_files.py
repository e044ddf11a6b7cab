"""Feeds read from delivered CSV files give the same ledger as the same rows read as tables."""

from __future__ import annotations

import csv
import os
import tempfile
from collections import Counter

from ledger_recon.operators.ledger import build_ledger
from ledger_recon.sources.csv_files import read_feed_folders, snake_case
from tests.helpers import feeds
from tests.test_ledger import DEPOTS, DISPATCH, FRESH, FROZEN, INVOICE, PRICES, SALES

# Header rows as the feeds deliver them.
HEADERS = {
    "dispatches": ["Move Date", "Item No.", "Move Order", "Lot Number", "Store", "Qty", "Value"],
    "receipts_fresh": ["ACTUAL_TRAN_DATE", "LPC", "DEPOT", "ORDER_NO", "PACKS_RECEIVED", "TOTAL_COST"],
    "receipts_frozen": ["ACTUAL_TRAN_DATE", "LPC", "DEPOT", "ORDER_NO", "PACKS_RECEIVED", "TOTAL_COST"],
    "invoices": ["Invoice Date", "Customer No", "Item No", "Sales Order No", "PO # (1)",
                 "QTY In Cases", "Total Price"],
    "sales_orders": ["SORDNO_ITM1", "PARTNO", "Textbox268", "SMS_ORDER_NUMBER"],
    "price_list": ["pricing_date", "FB Ref", "Total", "Total_case"],
}


def test_snake_case_names():
    assert [snake_case(h) for h in ["\ufeffMove Date", "Item No.", "PO # (1)", "Depot Loss_case",
                                     "Room 2", "Textbox268"]] == [
        "move_date", "item_no", "po_no", "depot_loss_case", "room_2", "textbox268"]


def _write(root, name, header, rows, bom=False):
    os.makedirs(f"{root}/{name}", exist_ok=True)
    with open(f"{root}/{name}/{name}_20260615.csv", "w", newline="", encoding="utf-8") as fh:
        if bom:
            fh.write("\ufeff")
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_ledger_from_csv_folders(spark):
    root = tempfile.mkdtemp()
    # Made-up delivery: a quoted value with a comma and a blank lot in the dispatch file.
    dispatch2 = ("02/01/2023", "60330045", "MM012345/006", "", "709", "-1,000", "-1,234.50", "d1")
    rows = {"dispatches": [DISPATCH[:7], dispatch2[:7]], "receipts_fresh": [FRESH[:6]],
            "receipts_frozen": [FROZEN[:6]], "invoices": [INVOICE[:7]],
            "sales_orders": [s[:4] for s in SALES], "price_list": PRICES}
    for name, header in HEADERS.items():
        _write(root, name, header, rows[name], bom=name == "dispatches")
    _write(root, "depots", ["depot_id", "depot_name", "depot_category"], DEPOTS)
    from_files = read_feed_folders(spark, root)
    assert from_files.dispatches.where("lot_number IS NULL OR lot_number = ''").count() == 1
    expected = feeds(spark, [DISPATCH, dispatch2], [FRESH], [FROZEN], [INVOICE], SALES, DEPOTS, PRICES)
    cols = [c for c in build_ledger(expected).ledger.columns]
    got = Counter(map(tuple, build_ledger(from_files).ledger.select(*cols).collect()))
    want = Counter(map(tuple, build_ledger(expected).ledger.collect()))
    assert got == want
