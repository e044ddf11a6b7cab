"""Golden ledger rows, exclusions, quarantine and the row laws of the ledger."""

from __future__ import annotations

import datetime as dt

from ledger_recon.operators.ledger import LEDGER_COLUMNS, build_ledger, ledger_rows
from tests.helpers import feeds

# Made-up feed rows for the test, one per feed, that reconcile with each other.
DISPATCH = ("01/01/2023", "60330045", "MM012345/005", "T123456789", "709", "-123", "-560.88", "d1")
FRESH = ("12/02/2024", "330045", "100987", "8811223", "123", "560.88", "r1")
FROZEN = ("14/01/2023", "441156", "100988", "88223344", "567", "3963.33", "r2")
INVOICE = ("05/06/2024", "XYZ", "60112345", "MM023456", "88223344", "567", "3963.33", "i1")
SALES = [("MM012345", "60330045", "709", "8811223", "s1"),
         ("MM045678/002", "60441156", "988", "88223344", "s1")]
DEPOTS = [("709", "Depot A", "NFSI Fresh"), ("987", "Depot B", "NFSI Fresh"),
          ("988", "Depot B2", "NFSI Frozen"), ("XYZ", "Depot C", "Non-NFSI")]
PRICES = [("2024-01-01", "60330045", "1.23", "4.56")]


def _golden(spark):
    return feeds(spark, [DISPATCH], [FRESH], [FROZEN], [INVOICE], SALES, DEPOTS, PRICES)


def test_golden_rows(spark):
    rows = {r["source_data_type"]: r.asDict() for r in build_ledger(_golden(spark)).ledger.collect()}
    d = rows["PKRD"]
    assert d["record_date"] == dt.date(2023, 1, 1)
    assert (d["sku"], d["moveorder_short"], d["lot_number"], d["depot_id"]) == \
        ("60330045", "MM012345", "T123456789", "709")
    assert (d["depot_name"], d["depot_category"], d["order_id"]) == ("Depot A", "NFSI Fresh", "8811223")
    assert (d["sku_moveorder"], d["sku_and_order"]) == ("60330045_MM012345", "60330045_8811223")
    assert (d["pkrd_unit_price"], d["pkrd_case_price"], d["pkrd_quantity"]) == (1.23, 4.56, -123)
    assert (d["pkrd_value"], d["pkrd_value_tp"], d["value_variance"]) == (-560.88, -560.88, -560.88)
    assert d["fingerprint"] == "009c429759eda16fa62ea85059259039d9ff61b7686e6420788999e5ec8e436d"
    f = rows["NFSI Fresh"]
    assert (f["sku"], f["moveorder_short"], f["depot_id"], f["order_id"]) == \
        ("60330045", "MM012345", "987", "8811223")
    assert (f["nfsi_quantity"], f["nfsi_value"], f["pkrd_value_tp"], f["quantity_variance"]) == \
        (123, 560.88, 0.0, 123)
    z = rows["NFSI Frozen"]
    assert z["moveorder_short"] == "MM045678/002", "receipt keeps the sales move order unsplit"
    assert z["sku_moveorder"] == "60441156_MM045678/002"
    i = rows["Non-NFSI"]
    assert (i["sku"], i["moveorder_short"], i["depot_id"], i["order_id"], i["nfsi_value"]) == \
        ("60112345", "MM023456", "XYZ", "88223344", 3963.33)
    assert list(build_ledger(_golden(spark)).ledger.columns) == list(LEDGER_COLUMNS)


def test_exclusions_and_quarantine(spark):
    ss = ("01/01/2023", "60330045", "SS1/001", "", "709", "-1", "-1", "d1")
    csl = ("01/01/2023", "60330045", "MM9/001", "", "CSL1", "-1", "-1", "d1")
    unknown = ("01/01/2023", "60330045", "MM8/001", "", "555", "-1", "-1", "d1")
    export = ("05/06/2024", "EXP", "60112345", "MM7", "", "1", "1", "i1")
    nowhere = ("05/06/2024", "QQQ", "60112345", "MM7", "", "1", "1", "i1")
    f = feeds(spark, [DISPATCH, ss, csl, unknown], [], [], [INVOICE, export, nowhere], SALES,
              DEPOTS + [("EXP", "Export", "Non-NFSI Export"), ("CSL1", "Loan", "NFSI Fresh")],
              PRICES)
    built = build_ledger(f)
    got = sorted((r["source_data_type"], r["depot_id"]) for r in built.ledger.collect())
    assert got == [("Non-NFSI", "EXP"), ("Non-NFSI", "XYZ"), ("PKRD", "709")]
    assert [(r["depot_id"]) for r in built.quarantine.collect()] == ["555"]
    assert ledger_rows(f).count() == 7


def test_repeated_rows_stay_and_laws_hold(spark):
    f = feeds(spark, [DISPATCH, DISPATCH], [FRESH, FRESH, FRESH], [], [], SALES * 2, DEPOTS, PRICES)
    led = build_ledger(f).ledger
    assert led.count() == 5
    for r in led.collect():
        assert r["quantity_variance"] == r["pkrd_quantity"] + r["nfsi_quantity"]
        if r["source_data_type"] == "PKRD":
            assert (r["nfsi_quantity"], r["nfsi_value"]) == (0, 0.0)
        else:
            assert (r["pkrd_quantity"], r["pkrd_value"], r["pkrd_unit_price"]) == (0, 0.0, 0.0)


def test_unmatched_and_unpriced_dispatch(spark):
    lone = ("02/01/2023", "60999999", "MM777/001", None, "709", "(12)", "£(56.78)", "d1")
    led = build_ledger(feeds(spark, [lone], depots=DEPOTS)).ledger.first()
    assert led["order_id"] is None and led["sku_and_order"] == "60999999_MISSING"
    assert (led["pkrd_case_price"], led["pkrd_value_tp"], led["pkrd_value"]) == (0.0, 0.0, -56.78)
    assert led["lot_number"] == "" and led["pkrd_quantity"] == -12


def test_ledger_survives_repartitioning(spark):
    f = _golden(spark)
    a = sorted(tuple(r) for r in build_ledger(f).ledger.collect())
    f2 = type(f)(**{k: getattr(f, k).repartition(7) for k in f.__dataclass_fields__})
    b = sorted(tuple(r) for r in build_ledger(f2).ledger.collect())
    assert a == b


def test_building_a_ledger_starts_no_job(spark, small_dir):
    from ledger_recon.sources.feeds import read_feeds

    f = read_feeds(spark, small_dir)
    spark.sparkContext.setJobGroup("build", "building only")
    build_ledger(f)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("build")
    spark.sparkContext.setJobGroup("rest", "other tests")

