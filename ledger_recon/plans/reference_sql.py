"""Reference SQL for the jobs, written independently in DuckDB's dialect.

Each constant states what one job returns, over the same tables registered
as views under their own names.  The tests run these in DuckDB and compare
the results with the Spark jobs; they are a second, plain-SQL statement of
the rules, not part of the Spark plans.
"""

from __future__ import annotations

# Characters deleted by the accounting scrub: symbols, the 52 ASCII letters, the space.
_JUNK = ",)£*_?/\\!#@%^&+={}<>~`abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ "


def _scrub(col: str) -> str:
    return f"translate(coalesce({col}, ''), '({_JUNK}', '-')"


def _amount(col: str) -> str:
    t = _scrub(col)
    return (f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN coalesce(CAST(round(TRY_CAST({t} AS DECIMAL(38,10)), 5) AS DECIMAL(28,5)), 0) "
            f"ELSE CAST(0 AS DECIMAL(28,5)) END)")


def _quantity(col: str) -> str:
    h = f"split_part({_scrub(col)}, '.', 1)"
    return (f"(CASE WHEN regexp_full_match({h}, '-?[0-9]+') "
            f"THEN coalesce(TRY_CAST({h} AS BIGINT), 0) ELSE 0 END)")


def _day_first(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN coalesce(CAST(try_strptime({col}, '%d/%m/%Y') AS DATE), DATE '2099-12-31') "
            f"ELSE DATE '2099-12-31' END)")


def _shift(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '\\s*[+-]?[0-9]+\\s*') THEN coalesce(CAST("
            f"TRY_CAST(regexp_extract({col}, '[+-]?[0-9]+') AS DECIMAL(38,0)) + 60000000 "
            f"AS VARCHAR), {col}) ELSE {col} END)")


def _part(col: str) -> str:
    return f"(CASE WHEN coalesce({col}, '') = '' THEN 'MISSING' ELSE {col} END)"


def _composite(a: str, b: str) -> str:
    return f"({_part(a)} || '_' || {_part(b)})"


def _price(col: str) -> str:
    plain = f"TRY_CAST({col} AS DOUBLE)"
    return (f"(CASE WHEN {col} IS NULL THEN NULL "
            f"WHEN {plain} IS NOT NULL AND NOT isnan({plain}) AND abs({plain}) < 1e8 "
            f"THEN CAST({plain} AS DECIMAL(18,10)) "
            f"ELSE CAST({_amount(col)} AS DECIMAL(18,10)) END)")


CLEANED_DISPATCH_AMOUNTS = f"""
SELECT move_order, value, CAST({_amount('value')} AS DOUBLE) AS amount FROM dispatches
"""

CLEANED_DISPATCH_QUANTITIES = f"""
SELECT move_order, qty, {_quantity('qty')} AS quantity FROM dispatches
"""

CLEANED_DISPATCH_DATES = f"""
SELECT move_order, move_date, {_day_first('move_date')} AS record_date FROM dispatches
"""

CLEANED_DESCRIPTIONS = r"""
SELECT fb_ref, description,
       regexp_replace(replace(description, '"', ''),
         '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
         '') AS long_desc
FROM price_list
"""

NORMALIZED_SKUS = f"""
SELECT 'NFSI Fresh' AS source_data_type, coalesce(lpc, '') AS code,
       CASE WHEN length(coalesce(lpc, '')) > 0 THEN {_shift("coalesce(lpc, '')")} ELSE '' END AS sku
FROM receipts_fresh
UNION ALL
SELECT 'NFSI Frozen', coalesce(lpc, ''),
       CASE WHEN length(coalesce(lpc, '')) > 0 THEN {_shift("coalesce(lpc, '')")} ELSE '' END
FROM receipts_frozen
UNION ALL
SELECT 'Non-NFSI', coalesce(item_no, ''),
       CASE WHEN length(coalesce(item_no, '')) BETWEEN 2 AND 7 THEN {_shift("coalesce(item_no, '')")}
            ELSE coalesce(item_no, '') END
FROM invoices
"""

NORMALIZED_MOVEORDERS = """
SELECT 'PKRD' AS source_data_type, coalesce(move_order, '') AS move_order,
       split_part(coalesce(move_order, ''), '/', 1) AS moveorder_short FROM dispatches
UNION ALL
SELECT 'SALES', coalesce(sordno_itm1, ''), split_part(coalesce(sordno_itm1, ''), '/', 1) FROM sales_orders
UNION ALL
SELECT 'Non-NFSI', coalesce(sales_order_no, ''), coalesce(sales_order_no, '') FROM invoices
UNION ALL
SELECT 'NFSI Fresh', '', 'MISSING_MO' FROM receipts_fresh
UNION ALL
SELECT 'NFSI Frozen', '', 'MISSING_MO' FROM receipts_frozen
"""

NORMALIZED_DEPOTS = """
SELECT 'NFSI Fresh' AS source_data_type, coalesce(depot, '') AS depot,
       CASE WHEN coalesce(depot, '') = '' THEN '' ELSE right(depot, 3) END AS depot_id FROM receipts_fresh
UNION ALL
SELECT 'NFSI Frozen', coalesce(depot, ''),
       CASE WHEN coalesce(depot, '') = '' THEN '' ELSE right(depot, 3) END FROM receipts_frozen
UNION ALL
SELECT 'PKRD', coalesce(store, ''), coalesce(store, '') FROM dispatches
UNION ALL
SELECT 'Non-NFSI', coalesce(customer_no, ''), coalesce(customer_no, '') FROM invoices
"""

_LPC = "coalesce(lpc, '')"
_ITEM = "coalesce(item_no, '')"
_RECEIPT_SKU = f"CASE WHEN length({_LPC}) > 0 THEN {_shift(_LPC)} ELSE '' END"
_INVOICE_SKU = (f"CASE WHEN length({_ITEM}) BETWEEN 2 AND 7 THEN {_shift(_ITEM)} "
                f"ELSE {_ITEM} END")

MATCH_KEYS = f"""
WITH k AS (
  SELECT 'PKRD' AS source_data_type, coalesce(store, '') AS depot_id,
         split_part(coalesce(move_order, ''), '/', 1) AS moveorder_short,
         CAST(NULL AS VARCHAR) AS order_id, coalesce(item_no, '') AS sku FROM dispatches
  UNION ALL
  SELECT 'NFSI Fresh', CASE WHEN coalesce(depot, '') = '' THEN '' ELSE right(depot, 3) END,
         'MISSING_MO', order_no, {_RECEIPT_SKU} FROM receipts_fresh
  UNION ALL
  SELECT 'NFSI Frozen', CASE WHEN coalesce(depot, '') = '' THEN '' ELSE right(depot, 3) END,
         'MISSING_MO', order_no, {_RECEIPT_SKU} FROM receipts_frozen
  UNION ALL
  SELECT 'Non-NFSI', coalesce(customer_no, ''), coalesce(sales_order_no, ''), po_no,
         {_INVOICE_SKU} FROM invoices
  UNION ALL
  SELECT 'SALES', coalesce(textbox268, ''), split_part(coalesce(sordno_itm1, ''), '/', 1),
         sms_order_number, coalesce(partno, '') FROM sales_orders)
SELECT source_data_type, depot_id, moveorder_short, order_id, sku,
       {_composite('sku', 'moveorder_short')} AS sku_moveorder,
       {_composite('sku', 'order_id')} AS sku_and_order_id
FROM k
"""

_PRICE_PICK = """
price_pick AS (
  SELECT fb_ref, total, total_case FROM (
    SELECT fb_ref, total, total_case,
           row_number() OVER (PARTITION BY fb_ref ORDER BY
             (CASE WHEN regexp_full_match(pricing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(pricing_date, '%Y-%m-%d') AS DATE) END) DESC NULLS LAST,
             total_case DESC NULLS LAST, total DESC NULLS LAST) AS rn
    FROM price_list) WHERE rn = 1)"""

_SALES_BY_MO = f"""
sales_by_mo AS (
  SELECT k, sms_order_number FROM (
    SELECT {_composite('partno', "split_part(coalesce(sordno_itm1, ''), '/', 1)")} AS k,
           sms_order_number,
           row_number() OVER (PARTITION BY {_composite('partno', "split_part(coalesce(sordno_itm1, ''), '/', 1)")}
                              ORDER BY sms_order_number NULLS FIRST, sordno_itm1 NULLS FIRST) AS rn
    FROM sales_orders) WHERE rn = 1)"""

_SALES_BY_ORDER = f"""
sales_by_order AS (
  SELECT k, sordno_itm1 FROM (
    SELECT coalesce(sms_order_number, '') AS k, sordno_itm1,
           row_number() OVER (PARTITION BY coalesce(sms_order_number, '') ORDER BY
             {_composite('partno', "split_part(coalesce(sordno_itm1, ''), '/', 1)")} NULLS FIRST,
             sordno_itm1 NULLS FIRST) AS rn
    FROM sales_orders) WHERE rn = 1)"""

_DEPOT_PICK = """
depot_pick AS (
  SELECT depot_id, depot_name, depot_category FROM (
    SELECT *, row_number() OVER (PARTITION BY depot_id ORDER BY pos DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM depots)) WHERE rn = 1)"""

ENRICHED_PRICES = f"""
WITH {_PRICE_PICK}
SELECT d.move_order, d.item_no, p.total AS unit_price, p.total_case AS case_price
FROM dispatches d LEFT JOIN price_pick p ON d.item_no = p.fb_ref
"""

DISPATCH_SALES_MATCHES = f"""
WITH {_SALES_BY_MO}
SELECT d.move_order, d.item_no,
       {_composite('d.item_no', "split_part(coalesce(d.move_order, ''), '/', 1)")} AS sku_moveorder,
       s.sms_order_number AS order_id, CAST(s.k IS NOT NULL AS INTEGER) AS join_match
FROM dispatches d LEFT JOIN sales_by_mo s
  ON {_composite('d.item_no', "split_part(coalesce(d.move_order, ''), '/', 1)")} = s.k
"""

RECEIPT_SALES_MATCHES = f"""
WITH {_SALES_BY_ORDER},
r AS (SELECT 'NFSI Fresh' AS source_data_type, order_no, lpc FROM receipts_fresh
      UNION ALL SELECT 'NFSI Frozen', order_no, lpc FROM receipts_frozen)
SELECT r.source_data_type, r.order_no, r.lpc,
       CASE WHEN s.k IS NULL THEN 'MISSING_MO' ELSE coalesce(s.sordno_itm1, '') END AS moveorder_short,
       CAST(s.k IS NOT NULL AS INTEGER) AS join_match
FROM r LEFT JOIN sales_by_order s ON coalesce(r.order_no, '') = s.k
"""

FIRST_MATCH_INVOICES = """
WITH pick AS (
  SELECT sms_order_number, sordno_itm1, textbox268 FROM (
    SELECT sms_order_number, sordno_itm1, textbox268,
           row_number() OVER (PARTITION BY sms_order_number
                              ORDER BY sordno_itm1 NULLS FIRST, textbox268 NULLS FIRST) AS rn
    FROM sales_orders) WHERE rn = 1),
keyed AS (SELECT *, true AS hit FROM pick)
SELECT i.invoice_date, i.customer_no, i.item_no, i.sales_order_no, i.po_no, i.qty_in_cases,
       i.total_price, i.source_file, k.sordno_itm1, k.textbox268,
       CAST(k.hit IS NOT NULL AS INTEGER) AS join_match
FROM invoices i LEFT JOIN keyed k ON i.po_no IS NOT DISTINCT FROM k.sms_order_number
"""

DEPOT_LOOKUP = f"""
WITH {_DEPOT_PICK}
SELECT depot_id, depot_name, depot_category FROM depot_pick
"""


def _staged_feeds(exclusions: bool) -> str:
    dispatch_filter = ("WHERE NOT starts_with(coalesce(x.move_order, ''), 'SS') "
                       "AND NOT starts_with(coalesce(x.store, ''), 'CSL')") if exclusions else ""
    mo_key = _composite('x.item_no', "split_part(coalesce(x.move_order, ''), '/', 1)")
    return f"""
{_PRICE_PICK},
{_SALES_BY_MO},
{_SALES_BY_ORDER},
{_DEPOT_PICK},
staged AS (
  SELECT 'PKRD' AS source_data_type, x.move_date AS date_text, coalesce(x.item_no, '') AS sku,
         split_part(coalesce(x.move_order, ''), '/', 1) AS moveorder_short,
         coalesce(x.lot_number, '') AS lot_number, coalesce(x.store, '') AS depot_id,
         s.sms_order_number AS order_id, p.total AS unit_text, p.total_case AS case_text,
         x.qty AS qty_text, x.value AS value_text, x.source_file
  FROM dispatches x
  LEFT JOIN sales_by_mo s ON {mo_key} = s.k
  LEFT JOIN price_pick p ON x.item_no = p.fb_ref
  {dispatch_filter}
  UNION ALL
  SELECT r.t, r.actual_tran_date,
         CASE WHEN length(coalesce(r.lpc, '')) > 0 THEN {_shift("coalesce(r.lpc, '')")} ELSE '' END,
         CASE WHEN s.k IS NULL THEN 'MISSING_MO' ELSE coalesce(s.sordno_itm1, '') END, '',
         CASE WHEN coalesce(r.depot, '') = '' THEN '' ELSE right(r.depot, 3) END,
         r.order_no, NULL, NULL, r.packs_received, r.total_cost, r.source_file
  FROM (SELECT 'NFSI Fresh' AS t, * FROM receipts_fresh
        UNION ALL BY NAME SELECT 'NFSI Frozen' AS t, * FROM receipts_frozen) r
  LEFT JOIN sales_by_order s ON coalesce(r.order_no, '') = s.k
  UNION ALL
  SELECT 'Non-NFSI', invoice_date,
         CASE WHEN length(coalesce(item_no, '')) BETWEEN 2 AND 7
              THEN {_shift("coalesce(item_no, '')")} ELSE coalesce(item_no, '') END,
         coalesce(sales_order_no, ''), '', coalesce(customer_no, ''), po_no, NULL, NULL,
         qty_in_cases, total_price, source_file
  FROM invoices),
enriched AS (
  SELECT st.*, dp.depot_name, dp.depot_category, dp.depot_id IS NOT NULL AS known
  FROM staged st LEFT JOIN depot_pick dp ON st.depot_id = dp.depot_id),
valued AS (
  SELECT *,
    {_day_first('date_text')} AS record_date,
    {_quantity('qty_text')} AS qty,
    {_amount('value_text')} AS val,
    CASE WHEN source_data_type = 'PKRD' THEN coalesce({_price('unit_text')}, 0) ELSE 0 END AS unit_p,
    CASE WHEN source_data_type = 'PKRD' THEN coalesce({_price('case_text')}, 0) ELSE 0 END AS case_p
  FROM enriched),
sided AS (
  SELECT *,
    CASE WHEN source_data_type = 'PKRD' THEN qty ELSE 0 END AS pkrd_quantity,
    CASE WHEN source_data_type = 'PKRD' THEN 0 ELSE qty END AS nfsi_quantity,
    CASE WHEN source_data_type = 'PKRD' THEN val ELSE 0 END AS pv,
    CASE WHEN source_data_type = 'PKRD' THEN 0 ELSE val END AS nv,
    CASE WHEN source_data_type = 'PKRD'
         THEN round(CAST(qty AS DECIMAL(19,0)) * CAST(case_p AS DECIMAL(18,10)), 5) ELSE 0 END AS tp,
    {_composite('sku', 'moveorder_short')} AS sku_moveorder,
    {_composite('sku', 'order_id')} AS sku_and_order
  FROM valued)"""


def _ledger_select(where: str, also: str = "") -> str:
    return f"""
SELECT {also}record_date, source_data_type, sku, moveorder_short, lot_number, depot_id, depot_name,
       depot_category, sku_moveorder, order_id, sku_and_order,
       CAST(unit_p AS DOUBLE) AS pkrd_unit_price, CAST(case_p AS DOUBLE) AS pkrd_case_price,
       pkrd_quantity, CAST(pv AS DOUBLE) AS pkrd_value, CAST(tp AS DOUBLE) AS pkrd_value_tp,
       nfsi_quantity, CAST(nv AS DOUBLE) AS nfsi_value,
       pkrd_quantity + nfsi_quantity AS quantity_variance,
       CAST(round(pv + nv, 4) AS DOUBLE) AS value_variance,
       CAST(round(tp + nv, 4) AS DOUBLE) AS value_variance_tp,
       sha256(strftime(record_date, '%Y-%m-%d') || source_data_type || sku_moveorder
              || sku_and_order || depot_id || lot_number || CAST(pkrd_quantity AS VARCHAR)
              || CAST(nfsi_quantity AS VARCHAR)) AS fingerprint
FROM sided {where}"""


_LEDGER_WHERE = ("WHERE known AND (source_data_type <> 'Non-NFSI' "
                 "OR starts_with(coalesce(depot_category, ''), 'Non-NFSI'))")

RECONCILIATION_LEDGER = "WITH " + _staged_feeds(True) + _ledger_select(_LEDGER_WHERE)
LEDGER_WITH_FILES = "WITH " + _staged_feeds(True) + _ledger_select(_LEDGER_WHERE, "source_file, ")
LEDGER_ROWS = "WITH " + _staged_feeds(False) + _ledger_select("")
LINE_VARIANCES = f"""
SELECT source_data_type, pkrd_quantity, pkrd_value, pkrd_value_tp, nfsi_quantity, nfsi_value,
       quantity_variance, value_variance, value_variance_tp FROM ({LEDGER_ROWS})
"""
ROW_FINGERPRINTS = f"""
SELECT record_date, source_data_type, sku_moveorder, sku_and_order, depot_id, lot_number,
       pkrd_quantity, nfsi_quantity, fingerprint FROM ({RECONCILIATION_LEDGER})
"""

_SIX = ("pkrd_quantity", "pkrd_value_tp", "nfsi_quantity", "nfsi_value", "quantity_variance",
        "value_variance_tp")


def _variance_report(vtype: str, category: str, keys: list[str], window: str = "") -> str:
    all_keys = {"record_date": "DATE", "depot_id": "VARCHAR", "depot_name": "VARCHAR",
                "depot_category": "VARCHAR", "moveorder_short": "VARCHAR", "sku": "VARCHAR"}
    k = ", ".join(keys)
    sel = {c: (c if c in keys else f"CAST(NULL AS {t})") for c, t in all_keys.items()}
    return f"""
WITH l AS ({RECONCILIATION_LEDGER}),
g AS (
  SELECT {k},
    sum(pkrd_quantity) AS q1, sum(CAST(pkrd_value_tp AS DECIMAL(28,5))) AS v1,
    sum(nfsi_quantity) AS q2, sum(CAST(nfsi_value AS DECIMAL(28,5))) AS v2,
    sum(quantity_variance) AS q3, sum(CAST(value_variance_tp AS DECIMAL(28,5))) AS v3
  FROM l
  WHERE source_data_type IN ('PKRD', '{category}') AND depot_category = '{category}' {window}
  GROUP BY {k}),
c AS (SELECT *, ((q1 = 0 AND v1 = 0) <> (q2 = 0 AND v2 = 0)) AS git FROM g)
SELECT '{vtype}' AS variance_type, CAST(NULL AS VARCHAR) AS source_data_type,
       {sel['record_date']} AS record_date, {sel['depot_id']} AS depot_id,
       {sel['depot_name']} AS depot_name, {sel['depot_category']} AS depot_category,
       CAST(q1 AS BIGINT) AS total_pkrd_quantity, CAST(v1 AS DOUBLE) AS total_pkrd_value_tp,
       CAST(q2 AS BIGINT) AS total_nfsi_quantity, CAST(v2 AS DOUBLE) AS total_nfsi_value,
       CAST(q3 AS BIGINT) AS total_quantity_variance, CAST(v3 AS DOUBLE) AS total_value_variance_tp,
       {sel['moveorder_short']} AS moveorder_short, {sel['sku']} AS sku,
       git AS is_git, CAST(CASE WHEN git THEN q3 ELSE 0 END AS BIGINT) AS git_quantity,
       CAST(CASE WHEN git THEN v3 ELSE 0 END AS DOUBLE) AS git_value
FROM c
"""


_MAY_WINDOW = "AND record_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'"

VARIANCE_FROZEN_DEPOT_SKU = _variance_report(
    "frozen-depot-sku", "NFSI Frozen", ["depot_id", "depot_category", "depot_name", "sku"],
    _MAY_WINDOW)
VARIANCE_FRESH_SKU = _variance_report("fresh-sku", "NFSI Fresh", ["depot_category", "sku"])
VARIANCE_FROZEN_SKU = _variance_report("frozen-sku", "NFSI Frozen", ["depot_category", "sku"])
VARIANCE_FRESH_MOVEORDER = _variance_report("fresh-moveorder", "NFSI Fresh",
                                            ["depot_category", "moveorder_short"])
VARIANCE_NON_NFSI_MOVEORDER = _variance_report("non-nfsi-moveorder", "Non-NFSI",
                                               ["depot_category", "moveorder_short"])
VARIANCE_FROZEN_DEPOT_DATE = _variance_report(
    "frozen-depot-date", "NFSI Frozen", ["depot_category", "depot_id", "depot_name", "record_date"])
GOODS_IN_TRANSIT = _variance_report("fresh-depot-moveorder", "NFSI Fresh",
                                    ["depot_category", "depot_id", "moveorder_short"])
ALL_VARIANCE_REPORTS = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (
        VARIANCE_FROZEN_DEPOT_SKU, VARIANCE_FRESH_SKU, VARIANCE_FROZEN_SKU,
        VARIANCE_FRESH_MOVEORDER, VARIANCE_NON_NFSI_MOVEORDER, VARIANCE_FROZEN_DEPOT_DATE))

FRESH_TOTALS_BY_DEPOT_SKU = f"""
WITH l AS ({RECONCILIATION_LEDGER})
SELECT depot_id, sku,
  CAST(sum(pkrd_quantity) AS BIGINT) AS total_pkrd_quantity,
  CAST(sum(CAST(pkrd_value_tp AS DECIMAL(28,5))) AS DOUBLE) AS total_pkrd_value_tp,
  CAST(sum(nfsi_quantity) AS BIGINT) AS total_nfsi_quantity,
  CAST(sum(CAST(nfsi_value AS DECIMAL(28,5))) AS DOUBLE) AS total_nfsi_value,
  CAST(sum(quantity_variance) AS BIGINT) AS total_quantity_variance,
  CAST(sum(CAST(value_variance_tp AS DECIMAL(28,5))) AS DOUBLE) AS total_value_variance_tp
FROM l
WHERE source_data_type IN ('PKRD', 'NFSI Fresh') AND depot_category = 'NFSI Fresh'
GROUP BY depot_id, sku
"""


def _category_sums(report_sql: str) -> str:
    return f"""
SELECT depot_category AS category,
  CAST(sum(total_pkrd_quantity) AS BIGINT) AS pkrd_quantity_sum,
  CAST(sum(CAST(total_pkrd_value_tp AS DECIMAL(28,5))) AS DOUBLE) AS pkrd_value_tp_sum,
  CAST(sum(total_nfsi_quantity) AS BIGINT) AS nfsi_quantity_sum,
  CAST(sum(CAST(total_nfsi_value AS DECIMAL(28,5))) AS DOUBLE) AS nfsi_value_sum,
  CAST(sum(total_quantity_variance) AS BIGINT) AS quantity_variance_sum,
  CAST(sum(CAST(total_value_variance_tp AS DECIMAL(28,5))) AS DOUBLE) AS value_variance_sum,
  CAST(sum(git_quantity) AS BIGINT) AS git_quantity_sum,
  CAST(sum(CAST(git_value AS DECIMAL(28,5))) AS DOUBLE) AS git_value_sum
FROM ({report_sql}) GROUP BY depot_category"""


FRESH_CATEGORY_TOTALS = _category_sums(VARIANCE_FRESH_MOVEORDER)


def _ratios(sums_sql: str, label: str = "category") -> str:
    return f"""
SELECT 'SUMMARY' AS report_type, {label} AS category, pkrd_quantity_sum, pkrd_value_tp_sum,
  nfsi_quantity_sum, nfsi_value_sum, quantity_variance_sum, value_variance_sum, git_quantity_sum,
  git_value_sum,
  round(CASE WHEN pkrd_value_tp_sum = 0 THEN NULL ELSE value_variance_sum / pkrd_value_tp_sum * 100 END, 6) AS pct_of_sales,
  CAST(CAST(value_variance_sum AS DECIMAL(28,5)) - CAST(git_value_sum AS DECIMAL(28,5)) AS DOUBLE) AS ptd_ex_git,
  round(CASE WHEN pkrd_value_tp_sum = 0 THEN NULL ELSE
    CAST(CAST(value_variance_sum AS DECIMAL(28,5)) - CAST(git_value_sum AS DECIMAL(28,5)) AS DOUBLE)
    / pkrd_value_tp_sum * 100 END, 6) AS pct_of_sales_ex_git
FROM ({sums_sql})"""


_CATEGORY_ROWS = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_category_sums(q)})" for q in (
        VARIANCE_FRESH_MOVEORDER, VARIANCE_NON_NFSI_MOVEORDER, VARIANCE_FROZEN_DEPOT_DATE))

SUMMARY_ROWS_BY_CATEGORY = _ratios(_CATEGORY_ROWS)

_GRAND_SUMS = f"""
SELECT CAST(sum(pkrd_quantity_sum) AS BIGINT) AS pkrd_quantity_sum,
  CAST(sum(CAST(pkrd_value_tp_sum AS DECIMAL(28,5))) AS DOUBLE) AS pkrd_value_tp_sum,
  CAST(sum(nfsi_quantity_sum) AS BIGINT) AS nfsi_quantity_sum,
  CAST(sum(CAST(nfsi_value_sum AS DECIMAL(28,5))) AS DOUBLE) AS nfsi_value_sum,
  CAST(sum(quantity_variance_sum) AS BIGINT) AS quantity_variance_sum,
  CAST(sum(CAST(value_variance_sum AS DECIMAL(28,5))) AS DOUBLE) AS value_variance_sum,
  CAST(sum(git_quantity_sum) AS BIGINT) AS git_quantity_sum,
  CAST(sum(CAST(git_value_sum AS DECIMAL(28,5))) AS DOUBLE) AS git_value_sum
FROM ({_CATEGORY_ROWS}) HAVING count(*) > 0"""

GRAND_TOTAL_ROW = _ratios(_GRAND_SUMS, "'SUMMARY'")
PERIOD_SUMMARY = f"SELECT * FROM ({SUMMARY_ROWS_BY_CATEGORY}) UNION ALL SELECT * FROM ({GRAND_TOTAL_ROW})"

# Stored ledger and prices; the clock is 2026-06-15 12:00 UTC.
_LEDGER_COLS = """created_ts, correlation_id, record_status, record_date, source_data_type, sku,
  moveorder_short, lot_number, depot_id, depot_name, depot_category, sku_moveorder, order_id,
  sku_and_order, pkrd_unit_price, pkrd_case_price, pkrd_quantity, pkrd_value, pkrd_value_tp,
  nfsi_quantity, nfsi_value, quantity_variance, value_variance, value_variance_tp, fingerprint"""

CURRENT_LEDGER = f"""
WITH latest AS (
  SELECT record_date, fingerprint, max(created_ts) AS ts FROM ledger_store
  WHERE record_status = 'ACTIVE' AND record_date > DATE '2025-06-15'
    AND valid_from >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY record_date, fingerprint)
SELECT {_LEDGER_COLS.replace('created_ts,', 's.created_ts,').replace('record_date,', 's.record_date,', 1).replace(' fingerprint', ' s.fingerprint')}
FROM ledger_store s JOIN latest l
  ON s.record_date = l.record_date AND s.fingerprint = l.fingerprint AND s.created_ts = l.ts
"""


def _ledger_range(start: str, end: str) -> str:
    return f"""
SELECT * FROM ({CURRENT_LEDGER}) WHERE record_date BETWEEN DATE '{start}' AND DATE '{end}'
UNION ALL
SELECT {_LEDGER_COLS} FROM ledger_archive WHERE record_date BETWEEN DATE '{start}' AND DATE '{end}'
"""


LEDGER_FOR_DATES = _ledger_range("2025-05-01", "2026-06-14")
_ANALYST_RANGE = _ledger_range("2026-05-01", "2026-06-14")

_PRICE_COLS = """pricing_date, sku, created_ts, correlation_id, record_status, min, pin, long_desc,
  room, room_two, trading_category, pack_weight, case_size, case_weight, rm, pack, lab, dist, oh,
  depot_loss, total, rm_case, pack_case, lab_case, dist_case, oh_case, depot_loss_case, total_case"""


def _current_prices(keys: list[str]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"s.{c} = l.{c}" for c in keys)
    cols = ", ".join(f"s.{c.strip()}" for c in _PRICE_COLS.split(","))
    return f"""
WITH latest AS (
  SELECT {k}, max(created_ts) AS ts FROM price_store
  WHERE record_status = 'ACTIVE' AND pricing_date > DATE '2025-06-15' GROUP BY {k})
SELECT {cols} FROM price_store s JOIN latest l ON {on} AND s.created_ts = l.ts
"""


CURRENT_PRICES = _current_prices(["pricing_date", "sku", "correlation_id"])
CURRENT_PRICES_ACROSS_RUNS = _current_prices(["pricing_date", "sku"])
PRICES_ON_DATES = f"""
SELECT * FROM (SELECT * FROM ({CURRENT_PRICES}) UNION ALL SELECT {_PRICE_COLS} FROM price_archive)
WHERE pricing_date IN (DATE '2026-04-29', DATE '2026-05-27')
"""


def _strict(keys: list[str], category: str, order: str) -> str:
    k = ", ".join(keys)
    return f"""
WITH g AS (
  SELECT {k}, CAST(sum(pkrd_quantity) AS BIGINT) AS sum_pkrd_qty,
    sum(CAST(pkrd_value_tp AS DECIMAL(28,5))) AS pv,
    CAST(sum(nfsi_quantity) AS BIGINT) AS sum_nfsi_qty,
    sum(CAST(nfsi_value AS DECIMAL(28,5))) AS nv,
    CAST(sum(quantity_variance) AS BIGINT) AS sum_qty_variance,
    sum(CAST(value_variance_tp AS DECIMAL(28,5))) AS vv
  FROM ({_ANALYST_RANGE}) WHERE depot_category = '{category}' GROUP BY {k}),
f AS (SELECT *, ((sum_pkrd_qty = 0 AND pv = 0 AND sum_nfsi_qty <> 0 AND nv <> 0)
              OR (sum_pkrd_qty <> 0 AND pv <> 0 AND sum_nfsi_qty = 0 AND nv = 0)) AS t FROM g)
SELECT {k}, sum_pkrd_qty, CAST(pv AS DOUBLE) AS sum_pkrd_value, sum_nfsi_qty,
  CAST(nv AS DOUBLE) AS sum_nfsi_value, sum_qty_variance, CAST(vv AS DOUBLE) AS sum_val_variance,
  CAST(CASE WHEN t THEN sum_pkrd_qty + sum_nfsi_qty ELSE 0 END AS BIGINT) AS sum_git_qty,
  CAST(CASE WHEN t THEN pv + nv ELSE 0 END AS DOUBLE) AS sum_git_value
FROM f ORDER BY {order}
"""


FRESH_MOVEORDER_ANALYST_REPORT = _strict(["depot_category", "moveorder_short"], "NFSI Fresh",
                                         "moveorder_short")
FROZEN_SKU_ANALYST_REPORT = _strict(["depot_category", "sku"], "NFSI Frozen", "sku")
FROZEN_DEPOT_DATE_ANALYST_REPORT = _strict(
    ["depot_category", "depot_id", "depot_name", "record_date"], "NFSI Frozen",
    "depot_name, record_date")

DEPOT_DAILY_VARIANCE = f"""
SELECT record_date, depot_name, CAST(sum(quantity_variance) AS BIGINT) AS qty_var,
       CAST(sum(CAST(value_variance_tp AS DECIMAL(28,5))) AS DOUBLE) AS val_var
FROM ({_ANALYST_RANGE}) GROUP BY record_date, depot_name ORDER BY record_date, depot_name
"""

DEPOT_TIERS = f"""
WITH n AS (
  SELECT depot_name, CAST(sum(CAST(value_variance_tp AS DECIMAL(28,5))) AS DOUBLE) AS variance
  FROM ({_ANALYST_RANGE}) GROUP BY depot_name),
t AS (SELECT *, abs(variance) AS a FROM n)
SELECT depot_name, variance,
  CASE WHEN a = 0 THEN 'Match' WHEN a <= 100 THEN '<100' WHEN a <= 1000 THEN '<1k'
       WHEN a <= 5000 THEN '<5k' WHEN a <= 10000 THEN '<10k' WHEN a <= 15000 THEN '<15k'
       WHEN a <= 20000 THEN '<20k' WHEN a <= 50000 THEN '<50k' WHEN a <= 100000 THEN '<100k'
       WHEN a <= 250000 THEN '<250k' WHEN a <= 500000 THEN '<500k' WHEN a <= 750000 THEN '<750k'
       WHEN a <= 1000000 THEN '<1m' ELSE '>1m' END AS tier,
  CAST(CASE WHEN a = 0 THEN 1 WHEN a <= 100 THEN 2 WHEN a <= 1000 THEN 3 WHEN a <= 5000 THEN 4
       WHEN a <= 10000 THEN 5 WHEN a <= 15000 THEN 6 WHEN a <= 20000 THEN 7 WHEN a <= 50000 THEN 8
       WHEN a <= 100000 THEN 9 WHEN a <= 250000 THEN 10 WHEN a <= 500000 THEN 11
       WHEN a <= 750000 THEN 12 WHEN a <= 1000000 THEN 13 ELSE 14 END AS INTEGER) AS tier_id,
  a AS abs_variance
FROM t ORDER BY tier_id, abs_variance
"""

TOP_MOVEORDER_VARIANCE = f"""
SELECT depot_category, moveorder_short, sum_qty_variance AS qty_variance,
       sum_val_variance AS val_variance, abs(sum_val_variance) AS val_variance_abs
FROM ({FRESH_MOVEORDER_ANALYST_REPORT})
ORDER BY val_variance_abs DESC, moveorder_short ASC LIMIT 50
"""

TOP_MOVEORDER_IN_TRANSIT = f"""
SELECT moveorder_short, sum_git_qty AS git_qty, sum_git_value AS git_val,
       abs(sum_git_value) AS git_val_abs
FROM ({FRESH_MOVEORDER_ANALYST_REPORT})
ORDER BY git_val_abs DESC, moveorder_short ASC LIMIT 50
"""

_STORE_COLS = "created_ts, correlation_id, record_status, valid_from, " + \
    _LEDGER_COLS.split("record_status, ", 1)[1]

SOURCE_CATEGORY_ROWS = f"""
SELECT {_STORE_COLS} FROM ledger_store
WHERE source_data_type IN ('PKRD', 'NFSI Fresh') AND depot_category = 'NFSI Fresh'
"""

CATEGORY_PREFIX_ROWS = f"""
SELECT {_STORE_COLS} FROM ledger_store WHERE starts_with(depot_category, 'Non-NFSI')
"""

REPORT_WINDOW_ROWS = f"""
SELECT {_STORE_COLS} FROM ledger_store
WHERE record_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
"""

DISPATCHES_WITHOUT_SS = """
SELECT * FROM dispatches WHERE move_order IS NULL OR NOT starts_with(move_order, 'SS')
"""

DISPATCHES_WITHOUT_CSL = """
SELECT * FROM dispatches WHERE store IS NULL OR NOT starts_with(store, 'CSL')
"""

CLOSED_MONTH_ROWS = f"""
SELECT {_STORE_COLS} FROM ledger_store WHERE valid_from < TIMESTAMPTZ '2026-06-01 00:00:00+00'
"""

UNPRICED_DISPATCHES = f"""
SELECT coalesce(item_no, '') AS item_no, count(*) AS dispatch_rows,
       CAST(sum({_quantity('qty')}) AS BIGINT) AS total_quantity,
       CAST(sum({_amount('value')}) AS DOUBLE) AS total_value
FROM dispatches d WHERE NOT EXISTS (SELECT 1 FROM price_list p WHERE p.fb_ref = d.item_no)
GROUP BY coalesce(item_no, '')
"""

DEPOT_CONFLICTS = """
SELECT depot_id, count(*) AS row_count, list_sort(list_distinct(list(depot_name))) AS names,
       list_sort(list_distinct(list(depot_category))) AS categories
FROM depots GROUP BY depot_id
HAVING count(*) > 1 OR bool_or(depot_category IS NULL OR depot_category NOT IN
       ('NFSI Fresh', 'NFSI Frozen', 'Non-NFSI', 'Non-NFSI Export'))
"""

UNKNOWN_DEPOT_ROWS = """
WITH r AS (
  SELECT 'PKRD' AS source_data_type, coalesce(store, '') AS depot_id FROM dispatches
  UNION ALL SELECT 'NFSI Fresh', CASE WHEN coalesce(depot, '') = '' THEN '' ELSE right(depot, 3) END FROM receipts_fresh
  UNION ALL SELECT 'NFSI Frozen', CASE WHEN coalesce(depot, '') = '' THEN '' ELSE right(depot, 3) END FROM receipts_frozen
  UNION ALL SELECT 'Non-NFSI', coalesce(customer_no, '') FROM invoices)
SELECT source_data_type, depot_id, count(*) AS row_count FROM r
WHERE depot_id NOT IN (SELECT depot_id FROM depots WHERE depot_id IS NOT NULL)
GROUP BY source_data_type, depot_id
"""

UNMATCHED_RECEIPTS = f"""
WITH r AS (
  SELECT 'NFSI Fresh' AS source_data_type, * FROM receipts_fresh
  UNION ALL BY NAME SELECT 'NFSI Frozen' AS source_data_type, * FROM receipts_frozen)
SELECT source_data_type,
       CASE WHEN coalesce(depot, '') = '' THEN '' ELSE right(depot, 3) END AS depot_id,
       count(*) AS receipt_rows, CAST(sum({_quantity('packs_received')}) AS BIGINT) AS received_quantity,
       CAST(sum({_amount('total_cost')}) AS DOUBLE) AS received_value
FROM r WHERE coalesce(order_no, '') NOT IN (SELECT coalesce(sms_order_number, '') FROM sales_orders)
GROUP BY 1, 2
"""

CROSS_CATEGORY_RECEIPTS = f"""
WITH {_DEPOT_PICK},
r AS (
  SELECT 'NFSI Fresh' AS source_data_type, * FROM receipts_fresh
  UNION ALL BY NAME SELECT 'NFSI Frozen' AS source_data_type, * FROM receipts_frozen),
k AS (SELECT source_data_type, CASE WHEN coalesce(depot, '') = '' THEN '' ELSE right(depot, 3) END AS depot_id,
             {_quantity('packs_received')} AS q FROM r)
SELECT k.source_data_type, k.depot_id, d.depot_category, count(*) AS receipt_rows,
       CAST(sum(q) AS BIGINT) AS received_quantity
FROM k JOIN depot_pick d ON k.depot_id = d.depot_id
WHERE d.depot_category <> k.source_data_type
GROUP BY 1, 2, 3
"""


def _sentinel(feed: str, col: str) -> str:
    return f"""
SELECT '{feed}' AS feed, source_file,
       CAST(sum(CASE WHEN {_day_first(col)} = DATE '2099-12-31' THEN 1 ELSE 0 END) AS BIGINT) AS bad_rows,
       count(*) AS total_rows
FROM {feed} GROUP BY source_file
HAVING sum(CASE WHEN {_day_first(col)} = DATE '2099-12-31' THEN 1 ELSE 0 END) > 0"""


SENTINEL_DATE_FILES = "\nUNION ALL\n".join(
    _sentinel(f, c) for f, c in (("dispatches", "move_date"), ("receipts_fresh", "actual_tran_date"),
                                 ("receipts_frozen", "actual_tran_date"),
                                 ("invoices", "invoice_date")))

LEDGER_RUN_DIFF = """
WITH r AS (
  SELECT record_date, fingerprint,
         struct_pack(a := pkrd_unit_price, b := pkrd_case_price, c := pkrd_value,
                     d := pkrd_value_tp, e := nfsi_value, f := value_variance,
                     g := value_variance_tp, h := depot_name, i := depot_category) AS v,
         CAST(created_ts AT TIME ZONE 'UTC' AS DATE) AS d
  FROM ledger_store),
a AS (SELECT DISTINCT record_date, fingerprint, v FROM r WHERE d = DATE '2026-06-02'),
b AS (SELECT DISTINCT record_date, fingerprint, v FROM r WHERE d = DATE '2026-06-09'),
al AS (SELECT DISTINCT record_date, fingerprint FROM a),
bl AS (SELECT DISTINCT record_date, fingerprint FROM b),
same AS (SELECT DISTINCT b.record_date, b.fingerprint FROM b JOIN a
         ON a.record_date = b.record_date AND a.fingerprint = b.fingerprint AND a.v = b.v)
SELECT bl.record_date, bl.fingerprint,
       CASE WHEN al.fingerprint IS NULL THEN 'new'
            WHEN s.fingerprint IS NOT NULL THEN 'unchanged' ELSE 'value_changed' END AS status
FROM bl LEFT JOIN al ON al.record_date = bl.record_date AND al.fingerprint = bl.fingerprint
LEFT JOIN same s ON s.record_date = bl.record_date AND s.fingerprint = bl.fingerprint
UNION ALL
SELECT al.record_date, al.fingerprint, 'absent' FROM al
WHERE NOT EXISTS (SELECT 1 FROM bl WHERE bl.record_date = al.record_date AND bl.fingerprint = al.fingerprint)
"""


def _tier_sql(a: str) -> str:
    return (f"CAST(CASE WHEN {a} = 0 THEN 1 WHEN {a} <= 100 THEN 2 WHEN {a} <= 1000 THEN 3 "
            f"WHEN {a} <= 5000 THEN 4 WHEN {a} <= 10000 THEN 5 WHEN {a} <= 15000 THEN 6 "
            f"WHEN {a} <= 20000 THEN 7 WHEN {a} <= 50000 THEN 8 WHEN {a} <= 100000 THEN 9 "
            f"WHEN {a} <= 250000 THEN 10 WHEN {a} <= 500000 THEN 11 WHEN {a} <= 750000 THEN 12 "
            f"WHEN {a} <= 1000000 THEN 13 ELSE 14 END AS INTEGER)")


TRANSFER_VALUES = f"""
WITH {_PRICE_PICK}
SELECT d.move_order, d.item_no,
       CAST(coalesce({_price('p.total')}, 0) AS DOUBLE) AS pkrd_unit_price,
       CAST(coalesce({_price('p.total_case')}, 0) AS DOUBLE) AS pkrd_case_price,
       {_quantity('d.qty')} AS pkrd_quantity,
       CAST(round(CAST({_quantity('d.qty')} AS DECIMAL(19,0))
                  * CAST(coalesce({_price('p.total_case')}, 0) AS DECIMAL(18,10)), 5) AS DOUBLE)
         AS pkrd_value_tp
FROM dispatches d LEFT JOIN price_pick p ON d.item_no = p.fb_ref
"""

ENRICHED_DEPOTS = f"""
WITH {_DEPOT_PICK},
r AS (
  SELECT 'PKRD' AS source_data_type, coalesce(store, '') AS depot_id FROM dispatches
  UNION ALL SELECT 'NFSI Fresh', CASE WHEN coalesce(depot, '') = '' THEN '' ELSE right(depot, 3) END FROM receipts_fresh
  UNION ALL SELECT 'NFSI Frozen', CASE WHEN coalesce(depot, '') = '' THEN '' ELSE right(depot, 3) END FROM receipts_frozen
  UNION ALL SELECT 'Non-NFSI', coalesce(customer_no, '') FROM invoices)
SELECT r.source_data_type, r.depot_id, d.depot_name, d.depot_category
FROM r LEFT JOIN depot_pick d ON r.depot_id = d.depot_id
"""

DEPOT_MONTH_SCORECARD = f"""
WITH l AS ({RECONCILIATION_LEDGER}),
g AS (
  SELECT depot_id, CAST(date_trunc('month', record_date) AS DATE) AS month,
         min(depot_name) AS depot_name, min(depot_category) AS depot_category,
         CAST(sum(pkrd_quantity) AS BIGINT) AS dispatched_quantity,
         CAST(sum(nfsi_quantity) AS BIGINT) AS received_quantity,
         CAST(sum(CAST(pkrd_value_tp AS DECIMAL(28,5))) AS DOUBLE) AS dispatched_value,
         CAST(sum(CAST(nfsi_value AS DECIMAL(28,5))) AS DOUBLE) AS received_value,
         CAST(sum(CAST(value_variance_tp AS DECIMAL(28,5))) AS DOUBLE) AS value_variance
  FROM l WHERE record_date <> DATE '2099-12-31' GROUP BY 1, 2)
SELECT *, {_tier_sql('abs(value_variance)')} AS tier_id FROM g
"""

TRANSIT_AGES = f"""
WITH l AS ({RECONCILIATION_LEDGER}),
g AS (
  SELECT moveorder_short,
    sum(pkrd_quantity) AS q1, sum(CAST(pkrd_value_tp AS DECIMAL(28,5))) AS v1,
    sum(nfsi_quantity) AS q2, sum(CAST(nfsi_value AS DECIMAL(28,5))) AS v2,
    sum(quantity_variance) AS q3, sum(CAST(value_variance_tp AS DECIMAL(28,5))) AS v3,
    min(CASE WHEN source_data_type = 'PKRD' THEN record_date END) AS first_dispatch_date
  FROM l WHERE source_data_type IN ('PKRD', 'NFSI Fresh') AND depot_category = 'NFSI Fresh'
  GROUP BY moveorder_short),
a AS (SELECT *, CAST(DATE '2026-06-15' - first_dispatch_date AS INTEGER) AS age_days FROM g
      WHERE ((q1 = 0 AND v1 = 0) <> (q2 = 0 AND v2 = 0)) AND q2 = 0 AND v2 = 0)
SELECT moveorder_short, first_dispatch_date, age_days,
       CASE WHEN age_days <= 7 THEN '0-7' WHEN age_days <= 14 THEN '8-14'
            WHEN age_days <= 30 THEN '15-30' ELSE '31+' END AS bucket,
       CAST(q3 AS BIGINT) AS git_quantity, CAST(v3 AS DOUBLE) AS git_value
FROM a
"""

RECEIPT_LAGS = f"""
WITH l AS (
  SELECT * FROM ({RECONCILIATION_LEDGER})
  WHERE record_date <> DATE '2099-12-31' AND order_id IS NOT NULL
    AND source_data_type IN ('PKRD', 'NFSI Fresh', 'NFSI Frozen')),
k AS (
  SELECT sku_and_order,
         min(CASE WHEN source_data_type = 'PKRD' THEN record_date END) AS d,
         min(CASE WHEN source_data_type <> 'PKRD' THEN record_date END) AS r
  FROM l GROUP BY sku_and_order),
m AS (
  SELECT k.sku_and_order, min(l.depot_id) AS depot_id, CAST(any_value(k.r - k.d) AS INTEGER) AS lag
  FROM k JOIN l ON l.sku_and_order = k.sku_and_order AND l.source_data_type = 'PKRD'
                AND l.record_date = k.d
  WHERE k.r IS NOT NULL
  GROUP BY k.sku_and_order)
SELECT depot_id, count(*) AS matched_keys, avg(lag) AS avg_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days,
       CAST(sum(CASE WHEN lag > 14 THEN 1 ELSE 0 END) AS BIGINT) AS late_keys
FROM m GROUP BY depot_id
"""

_FEED_COLUMNS = {
    "dispatches": ("move_date", "item_no", "move_order", "lot_number", "store", "qty", "value",
                   "source_file"),
    "receipts_fresh": ("actual_tran_date", "lpc", "depot", "order_no", "packs_received",
                       "total_cost", "source_file"),
    "receipts_frozen": ("actual_tran_date", "lpc", "depot", "order_no", "packs_received",
                        "total_cost", "source_file"),
    "invoices": ("invoice_date", "customer_no", "item_no", "sales_order_no", "po_no",
                 "qty_in_cases", "total_price", "source_file"),
    "sales_orders": ("sordno_itm1", "sordno_itm", "custreqdte_sor", "socldate", "sordno_itm4",
                     "textbox274", "textbox277", "textbox268", "textbox271", "textbox280",
                     "partno", "textbox265", "sordqty", "qty_in_kg", "so_despatched_quantity",
                     "despatched_qty_in_kg", "sellprice", "unitcost_cc", "sms_order_number",
                     "promised", "sostatus1", "textbox34", "qty_in_kg1", "textbox36",
                     "despatched_qty_in_kg1", "textbox39", "textbox40", "source_file"),
}


def _duplicates(feed: str) -> str:
    cols = _FEED_COLUMNS[feed]
    text = ", ".join(f"coalesce({c}, '')" for c in cols)
    return f"""
SELECT '{feed}' AS feed, source_file, concat_ws(chr(31), {text}) AS row_text, count(*) AS copies
FROM {feed} GROUP BY {", ".join(cols)} HAVING count(*) > 1"""


DUPLICATE_ROWS = "\nUNION ALL\n".join(_duplicates(f) for f in _FEED_COLUMNS)

PRICE_INTERVALS = f"""
WITH c AS ({CURRENT_PRICES_ACROSS_RUNS}),
p AS (
  SELECT sku, pricing_date, total_case FROM (
    SELECT sku, pricing_date, total_case,
           row_number() OVER (PARTITION BY sku, pricing_date
                              ORDER BY correlation_id DESC, total_case DESC) AS rn
    FROM c) WHERE rn = 1),
s AS (
  SELECT *, lag(total_case) OVER (PARTITION BY sku ORDER BY pricing_date) AS prev,
         row_number() OVER (PARTITION BY sku ORDER BY pricing_date) AS pos
  FROM p),
starts AS (SELECT sku, pricing_date, total_case FROM s
           WHERE pos = 1 OR prev IS DISTINCT FROM total_case)
SELECT sku, pricing_date AS valid_from,
       CAST(lead(pricing_date) OVER (PARTITION BY sku ORDER BY pricing_date) - INTERVAL 1 DAY AS DATE)
         AS valid_to,
       total_case
FROM starts
"""

_CATEGORY_PARTS = f"""
SELECT depot_category, sum_pkrd_qty, sum_pkrd_value, sum_nfsi_qty, sum_nfsi_value,
       sum_qty_variance, sum_val_variance, sum_git_qty, sum_git_value
FROM ({FRESH_MOVEORDER_ANALYST_REPORT})
UNION ALL
SELECT depot_category, sum_pkrd_qty, sum_pkrd_value, sum_nfsi_qty, sum_nfsi_value,
       sum_qty_variance, sum_val_variance, sum_git_qty, sum_git_value
FROM ({_strict(["depot_category", "moveorder_short"], "Non-NFSI", "moveorder_short")})
UNION ALL
SELECT depot_category, sum_pkrd_qty, sum_pkrd_value, sum_nfsi_qty, sum_nfsi_value,
       sum_qty_variance, sum_val_variance, sum_git_qty, sum_git_value
FROM ({FROZEN_DEPOT_DATE_ANALYST_REPORT})"""

ANALYST_CATEGORY_SUMMARY = f"""
WITH p AS ({_CATEGORY_PARTS}),
t AS (
  SELECT coalesce(depot_category, 'Total') AS depot_category,
    CAST(sum(sum_pkrd_qty) AS BIGINT) AS total_pkrd_qty,
    sum(CAST(sum_pkrd_value AS DECIMAL(28,5))) AS pv,
    CAST(sum(sum_nfsi_qty) AS BIGINT) AS total_nfsi_qty,
    sum(CAST(sum_nfsi_value AS DECIMAL(28,5))) AS nv,
    CAST(sum(sum_qty_variance) AS BIGINT) AS total_qty_variance,
    sum(CAST(sum_val_variance AS DECIMAL(28,5))) AS vv,
    CAST(sum(sum_git_qty) AS BIGINT) AS total_git_qty,
    sum(CAST(sum_git_value AS DECIMAL(28,5))) AS gv
  FROM p GROUP BY ROLLUP (depot_category))
SELECT depot_category, total_pkrd_qty, CAST(pv AS DOUBLE) AS total_pkrd_value, total_nfsi_qty,
       CAST(nv AS DOUBLE) AS total_nfsi_value, total_qty_variance,
       CAST(vv AS DOUBLE) AS total_value_variance, total_git_qty,
       CAST(gv AS DOUBLE) AS total_git_value,
       round(CASE WHEN pv = 0 THEN NULL ELSE CAST(vv AS DOUBLE) / CAST(pv AS DOUBLE) * 100 END, 6) AS pct_sales,
       CAST(vv - gv AS DOUBLE) AS ptd_ex_git,
       round(CASE WHEN pv = 0 THEN NULL ELSE CAST(vv - gv AS DOUBLE) / CAST(pv AS DOUBLE) * 100 END, 6) AS pct_sales_ex_git
FROM t ORDER BY depot_category
"""

_DESC = ("regexp_replace(replace({c}, '\"', ''), '[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}"
         "\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}"
         "\\x{{3000}}]+$', '')")
_PRICE_AMOUNTS = ("case_weight", "rm", "pack", "lab", "dist", "oh", "depot_loss", "total",
                  "rm_case", "pack_case", "lab_case", "dist_case", "oh_case", "depot_loss_case",
                  "total_case")

TYPED_PRICE_LIST = f"""
SELECT coalesce(CASE WHEN regexp_full_match(pricing_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN CAST(try_strptime(pricing_date, '%Y-%m-%d') AS DATE) END,
                DATE '2026-06-15') AS pricing_date,
       fb_ref AS sku, nullif(min, '') AS min, nullif(pin, '') AS pin,
       {_DESC.format(c='description')} AS long_desc, {_DESC.format(c='room')} AS room,
       nullif({_DESC.format(c='room_2')}, '') AS room_two,
       {_DESC.format(c='trading_category')} AS trading_category,
       CAST({_amount('pack_weight')} AS DOUBLE) AS pack_weight,
       {_quantity('case_size')} AS case_size,
       {", ".join(f"CAST({_amount(c)} AS DOUBLE) AS {c}" for c in _PRICE_AMOUNTS)}
FROM price_list
"""

APPENDED_LEDGER = f"""
SELECT {_STORE_COLS} FROM ledger_store
UNION ALL
SELECT {_STORE_COLS} FROM ledger_archive
"""

PRICE_EXTRACT = """
SELECT pricing_date, sku, total, total_case,
       TIMESTAMPTZ '2026-06-15 12:00:00+00' AS submission_datetime
FROM price_store
"""


def stamped_ledger(run_id: str) -> str:
    """The stored ledger lines re-stamped as the run ``run_id`` at the standing clock."""
    cols = _STORE_COLS.split("valid_from, ", 1)[1]
    return f"""
SELECT TIMESTAMPTZ '2026-06-15 12:00:00+00' AS created_ts, '{run_id}' AS correlation_id,
       'ACTIVE' AS record_status, TIMESTAMPTZ '2026-06-15 12:00:00+00' AS valid_from, {cols}
FROM ledger_store
"""


EXPORTED_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({sql})" for name, sql in (
        ("ledger-data", RECONCILIATION_LEDGER),
        ("frozen-var-depot-sku", VARIANCE_FROZEN_DEPOT_SKU),
        ("fresh-var-sku", VARIANCE_FRESH_SKU),
        ("frozen-var-sku", VARIANCE_FROZEN_SKU),
        ("fresh-var-mo", VARIANCE_FRESH_MOVEORDER),
        ("non-nfsi-var-mo", VARIANCE_NON_NFSI_MOVEORDER),
        ("frozen-var-depot-date", VARIANCE_FROZEN_DEPOT_DATE),
        ("report-totals", PERIOD_SUMMARY)))


def _standing_run_id() -> str:
    from ledger_recon.operators.stamping import RunContext
    from ledger_recon.plans.settings import STANDING

    return RunContext.pinned(STANDING.clock).run_id


STAMPED_LEDGER = stamped_ledger(_standing_run_id())

NESTED_PRICE_HISTORY = """
SELECT sku,
  first(min ORDER BY pricing_date DESC, created_ts DESC, correlation_id ASC) AS min,
  first(pin ORDER BY pricing_date DESC, created_ts DESC, correlation_id ASC) AS pin,
  first(long_desc ORDER BY pricing_date DESC, created_ts DESC, correlation_id ASC) AS long_desc,
  first(room ORDER BY pricing_date DESC, created_ts DESC, correlation_id ASC) AS room,
  first(room_two ORDER BY pricing_date DESC, created_ts DESC, correlation_id ASC) AS room_two,
  first(trading_category ORDER BY pricing_date DESC, created_ts DESC, correlation_id ASC)
    AS trading_category,
  first(pack_weight ORDER BY pricing_date DESC, created_ts DESC, correlation_id ASC) AS pack_weight,
  first(case_size ORDER BY pricing_date DESC, created_ts DESC, correlation_id ASC) AS case_size,
  first(case_weight ORDER BY pricing_date DESC, created_ts DESC, correlation_id ASC) AS case_weight,
  list(struct_pack(created_ts := created_ts, correlation_id := correlation_id,
                   record_status := record_status, pricing_date := pricing_date,
                   unit_price := total, case_price := total_case)
       ORDER BY pricing_date, created_ts, correlation_id, record_status, total, total_case)
    AS prices
FROM price_store GROUP BY sku
"""

MOVEORDER_GROUPS = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT split_part(coalesce(sordno_itm1, ''), '/', 1) AS mo,
                  coalesce(sms_order_number, '') AS ord
  FROM sales_orders),
linked AS (SELECT * FROM edges WHERE mo <> '' AND ord <> ''),
pairs AS (SELECT DISTINCT a.mo AS a, b.mo AS b FROM linked a JOIN linked b ON a.ord = b.ord),
reach(a, b) AS (
  SELECT a, b FROM pairs
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a),
groups AS (SELECT a AS moveorder_short, min(b) AS group_id FROM reach GROUP BY a),
sizes AS (SELECT group_id, count(*) AS group_moveorders FROM groups GROUP BY group_id),
orders AS (SELECT g.group_id, count(DISTINCT l.ord) AS group_orders
           FROM linked l JOIN groups g ON l.mo = g.moveorder_short GROUP BY g.group_id)
SELECT g.moveorder_short, g.group_id, s.group_moveorders, o.group_orders
FROM groups g JOIN sizes s USING (group_id) JOIN orders o USING (group_id)
"""

GROUP_VARIANCES = f"""
WITH grp AS ({MOVEORDER_GROUPS}),
edges AS (
  SELECT DISTINCT split_part(coalesce(sordno_itm1, ''), '/', 1) AS mo,
                  coalesce(sms_order_number, '') AS ord
  FROM sales_orders),
og AS (SELECT e.ord, min(g.group_id) AS gid FROM edges e JOIN grp g ON e.mo = g.moveorder_short
       WHERE e.mo <> '' AND e.ord <> '' GROUP BY e.ord),
l AS ({RECONCILIATION_LEDGER}),
r AS (SELECT l.*, coalesce(g1.group_id, og.gid) AS group_id
      FROM l LEFT JOIN grp g1 ON l.moveorder_short = g1.moveorder_short
             LEFT JOIN og ON l.order_id = og.ord)
SELECT group_id, CAST(sum(pkrd_quantity) AS BIGINT) AS dispatched_quantity,
       CAST(sum(nfsi_quantity) AS BIGINT) AS received_quantity,
       CAST(sum(CAST(value_variance_tp AS DECIMAL(28,5))) AS DOUBLE) AS value_variance,
       ((sum(pkrd_quantity) = 0 AND sum(CAST(pkrd_value_tp AS DECIMAL(28,5))) = 0)
        <> (sum(nfsi_quantity) = 0 AND sum(CAST(nfsi_value AS DECIMAL(28,5))) = 0)) AS is_git
FROM r WHERE group_id IS NOT NULL GROUP BY group_id
"""

QUARANTINED_ROWS = "WITH " + _staged_feeds(True) + """
SELECT source_data_type, source_file, record_date, sku, moveorder_short, lot_number, depot_id,
       order_id, qty_text AS quantity_text, value_text
FROM sided
WHERE NOT known AND (source_data_type <> 'Non-NFSI'
                     OR starts_with(coalesce(depot_category, ''), 'Non-NFSI'))
"""

DEPOT_WEEKLY_TREND = f"""
WITH w AS (
  SELECT depot_id, CAST(date_trunc('week', record_date) AS DATE) AS week,
         sum(CAST(value_variance_tp AS DECIMAL(28,5))) AS v,
         CAST(sum(quantity_variance) AS BIGINT) AS quantity_variance
  FROM ({LEDGER_FOR_DATES}) GROUP BY 1, 2)
SELECT w.depot_id, w.week, CAST(w.v AS DOUBLE) AS value_variance,
       CAST(coalesce(p.v, 0) AS DOUBLE) AS previous_value_variance,
       CAST(w.v - coalesce(p.v, 0) AS DOUBLE) AS change, w.quantity_variance
FROM w LEFT JOIN w p ON p.depot_id = w.depot_id AND p.week + INTERVAL 7 DAY = w.week
"""
