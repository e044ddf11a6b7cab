"""Value-by-value checks of the text cleaning and key rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledger_recon.functions import cleansing as C
from ledger_recon.functions import keys as K
from ledger_recon.functions.money import exact_sum
from ledger_recon.sources import feeds as S


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_amount_examples(spark):
    values = ["1,234,567.89", "£(56,789.12)", "Answer=42 !", "#N/A", "$5", "1e5", "", None,
              "£123.45", "(123.45)", "123,456.78912", "invalid", "12-", "(-5)", "-1,234.50",
              "0.000005", "٣", "1.234565"]
    got = _one(spark, values, lambda c: C.clean_amount(c).cast("double"))
    assert got == [1234567.89, -56789.12, 42.0, 0.0, 0.0, 15.0, 0.0, 0.0, 123.45, -123.45,
                   123456.78912, 0.0, 0.0, 0.0, -1234.5, 0.00001, 0.0, 1.23457]


def test_clean_quantity_examples(spark):
    values = ["123,456", "987,654.22", "(123.99)", "-1,234", "invalid", "", None, "(12)", "1.", "-"]
    assert _one(spark, values, C.clean_quantity) == [123456, 987654, -123, -1234, 0, 0, 0, -12, 1, 0]


def test_clean_date_examples(spark):
    values = ["29/02/2024", "1/2/2024", "29/02/2023", "30-06-2024", "2024-01-31", "2023/01/01", "",
              None, " 1/2/2024", "01/02/24"]
    sentinel = dt.date(2099, 12, 31)
    assert _one(spark, values, C.clean_date) == [
        dt.date(2024, 2, 29), dt.date(2024, 2, 1)] + [sentinel] * 8


def test_clean_description(spark):
    values = ['"Pie, Chicken"\n', "Tart  \t\r\n", 'He said "hi" ', None, "inner  space",
              "trail  ", "keep\u001f"]
    got = _one(spark, values, C.clean_description)
    assert got == ["Pie, Chicken", "Tart", "He said hi", None, "inner  space", "trail", "keep"]
    again = _one(spark, [g for g in got if g is not None], C.clean_description)
    assert again == [g for g in got if g is not None]


@pytest.mark.parametrize("spec,code,expected", [
    (S.RECEIPTS_FRESH, "330045", "60330045"),
    (S.RECEIPTS_FRESH, "0330045", "60330045"),
    (S.RECEIPTS_FROZEN, "", ""),
    (S.RECEIPTS_FROZEN, "12A", "12A"),
    (S.INVOICES, "0998877", "60998877"),
    (S.INVOICES, "60897654", "60897654"),
    (S.INVOICES, "7", "7"),
    (S.DISPATCHES, "60330045 ", "60330045 "),
])
def test_normalize_sku(spark, spec, code, expected):
    df = spark.createDataFrame([(code,)], f"{spec.sku} string")
    assert df.select(K.normalize_sku(spec)).first()[0] == expected


def test_moveorder_and_depot_rules(spark):
    d = spark.createDataFrame([("MM050123/003", "222")], "move_order string, store string")
    assert d.select(K.normalize_moveorder(S.DISPATCHES), K.normalize_depot(S.DISPATCHES)).first() \
        == ("MM050123", "222")
    r = spark.createDataFrame([("100456",), ("45",), ("",)], "depot string")
    got = [x[0] for x in r.select(K.normalize_depot(S.RECEIPTS_FRESH)).collect()]
    assert got == ["456", "45", ""]
    assert r.select(K.normalize_moveorder(S.RECEIPTS_FRESH)).first()[0] == "MISSING_MO"
    inv = spark.createDataFrame([("MM023456/002",)], "sales_order_no string")
    assert inv.select(K.normalize_moveorder(S.INVOICES)).first()[0] == "MM023456/002"


def test_composite_keys(spark):
    df = spark.createDataFrame([("prefix", ""), ("", ""), ("60112345", None)], "a string, b string")
    got = [r[0] for r in df.select(K.composite_key(F.col("a"), F.col("b"))).collect()]
    assert got == ["prefix_MISSING", "MISSING_MISSING", "60112345_MISSING"]


def test_price_value_reads_plain_numbers_first(spark):
    got = _one(spark, ["1e-3", "4.56", "£1.23", "", None], lambda c: C.price_value(c).cast("double"))
    assert got == [0.001, 4.56, 1.23, 0.0, None]


def test_amounts_round_once_and_take_no_line_end(spark):
    rows = spark.createDataFrame([("1.00000499999999",), ("1.000005",), ("12\n",)], "v string")
    found = rows.select(C.clean_amount("v").cast("string"), C.clean_quantity("v")).collect()
    assert [tuple(r) for r in found] == [("1.00000", 1), ("1.00001", 1), ("0.00000", 0)]


def test_large_prices_are_valued_exactly(spark):
    rows = spark.createDataFrame([("123456789.5", 3), ("100000000", -2), ("4.56", -123), ("-0.000005", 1), ("1e-3", 5)],
                                 "price string, quantity long")
    got = rows.select(C.transfer_value(F.col("quantity"), C.price_value("price")).cast("double")).collect()
    assert [r[0] for r in got] == [370370368.5, -200000000.0, -560.88, -0.00001, 0.005]


def test_totals_have_no_ceiling(spark):
    rows = spark.createDataFrame([(5e13,)] * 4, "amount double")
    assert rows.agg(exact_sum("amount")).first()[0] == 2e14
