"""The learned checks on made-up ledgers with known outcomes."""

from __future__ import annotations

import datetime as dt

from ledger_recon.operators import models

COLUMNS = ("record_date date, source_data_type string, moveorder_short string, depot_id string, "
           "depot_category string, pkrd_quantity long, value_variance_tp double")
START = dt.date(2026, 1, 1)


def _day(n):
    return START + dt.timedelta(days=n)


def _shipment(name, depot, sent, lag):
    rows = [(_day(sent), "PKRD", name, depot, "NFSI Fresh", -5, -10.0)]
    if lag is not None:
        # A receipt may carry a line number after its move order.
        rows.append((_day(sent + lag), "NFSI Fresh", f"{name}/002", depot, "NFSI Fresh", 0, 10.0))
    return rows


def test_clearance_learns_each_depots_ways(spark):
    history = []
    for i in range(60):
        history += _shipment(f"Q{i}", "quick", i, 2)
        history += _shipment(f"S{i}", "slow", i, 40)
    history += _shipment("last", "other", 120, None)
    current = (_shipment("A", "quick", 119, None) + _shipment("B", "slow", 119, None)
               + _shipment("C", "slow", 90, None) + _shipment("D", "slow", 90, 3))
    got = {r["moveorder_short"]: r for r in models.transit_clearance_model(
        spark.createDataFrame(history, COLUMNS), spark.createDataFrame(current, COLUMNS), _day(120)).collect()}
    assert set(got) == {"A", "B", "C"}, "a received move order is no longer in transit"
    assert got["A"]["predicted_clear"] and not got["B"]["predicted_clear"]
    assert got["C"]["predicted_clear"], "slow shipments arrive 40 days after dispatch, and 30 have passed"
    assert got["A"]["holdout_accuracy"] > got["A"]["commoner_outcome_accuracy"]


def test_anomalies_and_depots_without_training_days(spark):
    rows = [(_day(i), "PKRD", f"M{i}", "D1", "NFSI Fresh", -1, float(10 + i % 3)) for i in range(30)]
    rows += [(_day(31), "PKRD", "X", "D1", "NFSI Fresh", -1, 500.0), (_day(32), "PKRD", "Y", "D1", "NFSI Fresh", -1, 11.0),
             (_day(31), "PKRD", "Z", "NEW", "NFSI Fresh", -1, 5.0)]
    got = {(r["depot_id"], r["record_date"]): (r["is_anomaly"], r["training_days"])
           for r in models.variance_anomaly_model(spark.createDataFrame(rows, COLUMNS), _day(30)).collect()}
    assert got == {("D1", _day(31)): (True, 30), ("D1", _day(32)): (False, 30), ("NEW", _day(31)): (None, 0)}
