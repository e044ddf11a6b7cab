"""Reference SQL (DuckDB) for the control jobs, stated without the shortcuts that make them scale."""

from __future__ import annotations

from ledger_recon.plans import reference_sql as base

ASOF_REVALUATION = f"""
WITH lines AS (SELECT row_number() OVER () AS id, * FROM ({base.LEDGER_FOR_DATES}) WHERE source_data_type = 'PKRD'),
prices AS (SELECT * FROM price_store WHERE record_status = 'ACTIVE' UNION ALL BY NAME
           SELECT * FROM price_archive WHERE record_status = 'ACTIVE'),
ranked AS (
  SELECT l.*, p.pricing_date AS price_date, p.total_case AS case_price, row_number() OVER (
    PARTITION BY l.id ORDER BY p.pricing_date DESC, p.created_ts DESC, p.correlation_id DESC, p.total_case DESC) AS n
  FROM lines l LEFT JOIN prices p ON p.sku = l.sku AND p.pricing_date <= l.record_date)
SELECT record_date, fingerprint, sku, depot_id, pkrd_quantity, pkrd_value_tp, price_date, case_price,
  CAST(round(pkrd_quantity * CAST(case_price AS DECIMAL(18,8)), 5) AS DOUBLE) AS asof_value,
  CAST(round(pkrd_quantity * CAST(case_price AS DECIMAL(18,8)), 5) - CAST(pkrd_value_tp AS DECIMAL(28,5)) AS DOUBLE) AS value_change
FROM ranked WHERE n = 1
"""

RECEIPT_SUGGESTIONS = f"""
WITH ledger AS ({base.RECONCILIATION_LEDGER}),
open_receipts AS (SELECT row_number() OVER () AS id, * FROM ledger
                  WHERE source_data_type IN ('NFSI Fresh', 'NFSI Frozen') AND moveorder_short = 'MISSING_MO'),
received AS (SELECT DISTINCT sku, order_id FROM ledger WHERE source_data_type IN ('NFSI Fresh', 'NFSI Frozen')),
open_dispatches AS (
  SELECT * FROM ledger d WHERE source_data_type = 'PKRD' AND record_date <> DATE '2099-12-31'
    AND (coalesce(order_id, '') = '' OR NOT EXISTS (SELECT 1 FROM received r WHERE r.sku = d.sku AND r.order_id = d.order_id))),
ranked AS (
  SELECT r.*, d.moveorder_short AS suggested_moveorder, d.record_date AS dispatch_date,
    r.nfsi_quantity + d.pkrd_quantity AS quantity_gap, count(d.sku) OVER (PARTITION BY r.id) AS candidates,
    row_number() OVER (PARTITION BY r.id ORDER BY abs(r.nfsi_quantity + d.pkrd_quantity), d.record_date DESC,
                       d.moveorder_short, r.nfsi_quantity + d.pkrd_quantity) AS n
  FROM open_receipts r LEFT JOIN open_dispatches d ON d.sku = r.sku AND d.depot_id = r.depot_id
    AND r.record_date <> DATE '2099-12-31' AND d.record_date BETWEEN r.record_date - 14 AND r.record_date)
SELECT fingerprint, source_data_type, record_date, sku, depot_id, nfsi_quantity, candidates,
  suggested_moveorder, dispatch_date, quantity_gap
FROM ranked WHERE n = 1
"""

VARIANCE_RESTATEMENT = """
WITH active AS (SELECT *, CAST(created_ts AT TIME ZONE 'UTC' AS DATE) AS stored_on FROM ledger_store WHERE record_status = 'ACTIVE'),
run_dates AS (SELECT stored_on AS run_date, row_number() OVER (ORDER BY stored_on) AS n FROM (SELECT DISTINCT stored_on FROM active)),
known AS (
  SELECT d.run_date, d.n, a.*, max(created_ts) OVER (PARTITION BY d.run_date, record_date, fingerprint) AS latest
  FROM run_dates d JOIN active a ON a.stored_on <= d.run_date),
sums AS (
  SELECT run_date, n, CAST(date_trunc('month', record_date) AS DATE) AS month, depot_category,
    CAST(sum(quantity_variance) AS BIGINT) AS quantity_variance, sum(CAST(value_variance_tp AS DECIMAL(28,5))) AS v
  FROM known WHERE created_ts = latest GROUP BY ALL)
SELECT s.run_date, s.month, s.depot_category, s.quantity_variance, CAST(s.v AS DOUBLE) AS value_variance,
  CAST(round(s.v - p.v, 4) AS DOUBLE) AS value_change
FROM sums s LEFT JOIN sums p ON p.n = s.n - 1 AND p.month = s.month AND p.depot_category = s.depot_category
"""

LEDGER_WITHOUT_FAULTY_RUN = base.CURRENT_LEDGER.replace("WITH latest AS (", """
WITH faulty AS (SELECT DISTINCT correlation_id FROM ledger_store WHERE CAST(created_ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-06-09'),
kept AS (SELECT * REPLACE (CASE WHEN correlation_id IN (FROM faulty) THEN 'INACTIVE' ELSE record_status END AS record_status)
         FROM ledger_store),
latest AS (""", 1).replace("FROM ledger_store\n  WHERE", "FROM kept\n  WHERE").replace("FROM ledger_store s", "FROM kept s")


def _outcomes(table: str, source: str, depot: str, quantity: str, value: str, left_out: str = "") -> str:
    return f"""
SELECT '{source}' AS source_data_type, source_file, CASE {left_out} WHEN d.depot_id IS NULL THEN 'quarantined'
    {"WHEN d.depot_category NOT LIKE 'Non-NFSI%' THEN 'excluded_category'" if table == "invoices" else ""} ELSE 'ledger' END AS outcome,
  {base._quantity(quantity)} AS q, {base._amount(value)} AS v
FROM {table} f LEFT JOIN depot_pick d ON d.depot_id = {depot}"""


_RECEIPT_DEPOT = "right(coalesce(f.depot, ''), 3)"
CONTROL_TOTALS = f"""
WITH {base._DEPOT_PICK}
SELECT source_data_type, source_file, outcome, count(*) AS row_count, CAST(sum(q) AS BIGINT) AS quantity, CAST(sum(v) AS DOUBLE) AS value
FROM ({" UNION ALL ".join([
    _outcomes("dispatches", "PKRD", "coalesce(f.store, '')", "qty", "value",
              "WHEN move_order LIKE 'SS%' THEN 'excluded_moveorder' WHEN store LIKE 'CSL%' THEN 'excluded_depot'"),
    _outcomes("receipts_fresh", "NFSI Fresh", _RECEIPT_DEPOT, "packs_received", "total_cost"),
    _outcomes("receipts_frozen", "NFSI Frozen", _RECEIPT_DEPOT, "packs_received", "total_cost"),
    _outcomes("invoices", "Non-NFSI", "coalesce(f.customer_no, '')", "qty_in_cases", "total_price")])})
GROUP BY ALL
"""

SALES_AGAINST_DISPATCHES = f"""
WITH filled AS (SELECT coalesce(COLUMNS(*), '') FROM sales_orders),
s AS (SELECT partno AS sku, split_part(sordno_itm1, '/', 1) AS mo, count(DISTINCT sms_order_number) AS orders,
        sum({base._quantity("sordqty")}) AS ordered, sum({base._quantity("so_despatched_quantity")}) AS despatched
      FROM (SELECT DISTINCT * FROM filled) GROUP BY ALL),
d AS (SELECT coalesce(item_no, '') AS sku, split_part(coalesce(move_order, ''), '/', 1) AS mo, sum({base._quantity("qty")}) AS dispatched
      FROM dispatches GROUP BY ALL)
SELECT coalesce(s.sku, d.sku) AS sku, coalesce(s.mo, d.mo) AS moveorder_short, coalesce(orders, 0) AS order_numbers,
  CAST(coalesce(ordered, 0) AS BIGINT) AS ordered_quantity, CAST(coalesce(despatched, 0) AS BIGINT) AS despatched_quantity,
  CAST(coalesce(dispatched, 0) AS BIGINT) AS dispatched_quantity,
  CASE WHEN s.sku IS NULL THEN 'dispatch_only' WHEN d.sku IS NULL THEN 'sales_only'
       WHEN despatched + dispatched = 0 THEN 'agree' ELSE 'differ' END AS status
FROM s FULL JOIN d ON s.sku = d.sku AND s.mo = d.mo
"""

SUBMITTED_PRICES = """
WITH files AS (SELECT file_name, CAST(ltrim(content, chr(65279)) AS JSON) AS doc FROM json_docs),
records AS (SELECT *, row_number() OVER () AS id FROM (SELECT file_name, unnest(CAST(doc->'records' AS JSON[])) AS record FROM files)),
pairs AS (SELECT file_name, id, unnest(CAST(record AS JSON[])) AS pair, generate_subscripts(CAST(record AS JSON[]), 1) AS place FROM records),
named AS (SELECT file_name, id, pair->>'name' AS name, pair->>'value' AS value, place FROM pairs),
lasting AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY id, name ORDER BY place DESC) = 1),
wide AS (
  SELECT file_name, id, count(*) FILTER (name IN ('sku', 'pricing_date', 'room', 'total', 'total_case')) AS found,
    max(value) FILTER (name = 'sku') AS sku, max(value) FILTER (name = 'pricing_date') AS pricing_date,
    max(value) FILTER (name = 'room') AS room, max(value) FILTER (name = 'total') AS total, max(value) FILTER (name = 'total_case') AS total_case
  FROM lasting GROUP BY ALL)
SELECT sku, pricing_date, room, total, total_case, TIMESTAMPTZ '2026-06-15 12:00:00+00' AS submission_datetime
FROM wide WHERE file_name NOT IN (SELECT file_name FROM wide WHERE found < 5)
"""

ATTRIBUTED_VARIANCE = f"""
WITH g AS (
  SELECT sku, coalesce(order_id, '') AS order_id, CAST(sum(pkrd_quantity) AS BIGINT) AS dq, sum(CAST(pkrd_value_tp AS DECIMAL(28,5))) AS dv,
    CAST(sum(nfsi_quantity) AS BIGINT) AS rq, sum(CAST(nfsi_value AS DECIMAL(28,5))) AS rv,
    bool_or(source_data_type = 'PKRD') AS sent, bool_or(source_data_type <> 'PKRD') AS got
  FROM ({base.RECONCILIATION_LEDGER}) GROUP BY ALL),
n AS (SELECT *, CASE WHEN dq = 0 THEN 1 ELSE dq END AS d,
    CASE WHEN dq = 0 THEN CAST((dv + rv) * 100000 AS HUGEINT) ELSE (dq + rq) * CAST(dv * 100000 AS HUGEINT) END AS a,
    CAST((dv + rv) * 100000 AS HUGEINT) AS t FROM g),
parts AS (SELECT *, CASE WHEN dq = 0 THEN 0 ELSE t * d - a END AS b FROM n)
SELECT sku, order_id, dq AS dispatched_quantity, CAST(dv AS DOUBLE) AS dispatched_value, rq AS received_quantity,
  CAST(rv AS DOUBLE) AS received_value, CAST(dv + rv AS DOUBLE) AS value_variance,
  sign(a) * sign(d) * ((2 * abs(a) + 1000 * abs(d)) // (2000 * abs(d))) / 100 AS quantity_effect,
  sign(b) * sign(d) * ((2 * abs(b) + 1000 * abs(d)) // (2000 * abs(d))) / 100 AS price_effect,
  CASE WHEN order_id = '' THEN 'no_order' WHEN NOT got THEN 'not_received' WHEN NOT sent THEN 'not_dispatched'
       WHEN dq + rq < 0 THEN 'short' WHEN dq + rq > 0 THEN 'over' ELSE 'quantity_agrees' END AS cause
FROM parts
"""

FIFO_SETTLEMENT = f"""
WITH daily AS (
  SELECT depot_id, sku, source_data_type = 'PKRD' AS sent, record_date AS day,
    sum(CASE WHEN source_data_type = 'PKRD' THEN -pkrd_quantity ELSE nfsi_quantity END) AS cases
  FROM ({base.RECONCILIATION_LEDGER}) WHERE record_date <> DATE '2099-12-31'
    AND CASE WHEN source_data_type = 'PKRD' THEN -pkrd_quantity ELSE nfsi_quantity END > 0 GROUP BY ALL),
numbered AS (SELECT *, sum(cases) OVER (PARTITION BY depot_id, sku, sent ORDER BY day) AS b,
               sum(cases) OVER (PARTITION BY depot_id, sku, sent) AS total FROM daily),
d AS (SELECT depot_id, sku, day, b - cases AS a, b, total FROM numbered WHERE sent),
r AS (SELECT depot_id, sku, day, b - cases AS a, b, total FROM numbered WHERE NOT sent),
settled AS (SELECT d.depot_id, d.sku, d.day AS dispatch_date, r.day AS receipt_date, least(d.b, r.b) - greatest(d.a, r.a) AS cases
            FROM d JOIN r ON d.depot_id = r.depot_id AND d.sku = r.sku AND d.a < r.b AND r.a < d.b),
left_d AS (SELECT d.depot_id, d.sku, d.day, NULL, d.b - greatest(d.a, coalesce(t.total, 0)) AS cases
           FROM d LEFT JOIN (SELECT DISTINCT depot_id, sku, total FROM r) t ON d.depot_id = t.depot_id AND d.sku = t.sku),
left_r AS (SELECT r.depot_id, r.sku, NULL, r.day, r.b - greatest(r.a, coalesce(t.total, 0)) AS cases
           FROM r LEFT JOIN (SELECT DISTINCT depot_id, sku, total FROM d) t ON r.depot_id = t.depot_id AND r.sku = t.sku)
SELECT depot_id, sku, dispatch_date, receipt_date, CAST(cases AS BIGINT) AS cases
FROM (FROM settled UNION ALL FROM left_d UNION ALL FROM left_r) WHERE cases > 0
"""

MONTH_END_TRANSIT = f"""
WITH ledger AS ({base.RECONCILIATION_LEDGER}),
ends AS (SELECT last_day(CAST(m AS DATE)) AS month_end FROM generate_series(DATE '2025-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(m)),
received AS (SELECT sku, order_id, min(record_date) AS received FROM ledger
             WHERE source_data_type <> 'PKRD' AND coalesce(order_id, '') <> '' GROUP BY ALL)
SELECT month_end, depot_id, CASE WHEN coalesce(d.order_id, '') = '' THEN 'no_order' WHEN received IS NULL THEN 'not_received'
    ELSE 'received_later' END AS outcome,
  count(*) AS dispatch_rows, CAST(sum(pkrd_quantity) AS BIGINT) AS quantity, CAST(sum(CAST(pkrd_value_tp AS DECIMAL(28,5))) AS DOUBLE) AS value
FROM ends JOIN ledger d ON d.source_data_type = 'PKRD' AND d.record_date <= month_end
LEFT JOIN received r ON r.sku = d.sku AND r.order_id = d.order_id
WHERE received IS NULL OR received > month_end GROUP BY ALL
"""

_COMPONENTS = ("rm", "pack", "lab", "dist", "oh", "depot_loss", "total")
PRICE_CHANGE_IMPACT = f"""
WITH chosen AS (
  SELECT * FROM ({base.CURRENT_PRICES_ACROSS_RUNS}) QUALIFY row_number() OVER (PARTITION BY sku, pricing_date ORDER BY correlation_id DESC,
    {", ".join(f"{c}_case DESC" for c in _COMPONENTS)}, trading_category DESC) = 1),
n AS (SELECT * FROM chosen WHERE pricing_date = DATE '2026-05-27'),
o AS (SELECT * FROM chosen WHERE pricing_date < DATE '2026-05-27' QUALIFY row_number() OVER (PARTITION BY sku ORDER BY pricing_date DESC) = 1),
sent AS (SELECT sku, -sum(pkrd_quantity) AS cases FROM ({base._ledger_range("2025-05-27", "2026-05-26")})
         WHERE source_data_type = 'PKRD' GROUP BY sku),
parts AS ({" UNION ALL ".join(f"""
  SELECT n.trading_category, '{c}' AS component, coalesce(cases, 0) AS cases, coalesce(cases, 0) * CAST(o.{c}_case AS DECIMAL(18,8)) AS a,
    coalesce(cases, 0) * CAST(n.{c}_case AS DECIMAL(18,8)) AS b FROM n JOIN o ON n.sku = o.sku LEFT JOIN sent s ON s.sku = n.sku""" for c in _COMPONENTS)})
SELECT trading_category, component, count(*) AS skus, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(a) AS DOUBLE) AS old_cost,
  CAST(sum(b) AS DOUBLE) AS new_cost, CAST(sum(b) - sum(a) AS DOUBLE) AS cost_change
FROM parts GROUP BY ALL
"""


def _profile(feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, source_file, name AS column_name, count(*) AS total_rows, count(*) FILTER (value = '') AS blank_cells,
  count(DISTINCT value) FILTER (value <> '') AS distinct_values, count(DISTINCT value) FILTER (value <> '' AND files = 1) AS new_values,
  CAST(min(length(value)) FILTER (value <> '') AS INTEGER) AS min_length, CAST(max(length(value)) FILTER (value <> '') AS INTEGER) AS max_length
FROM (SELECT c.*, files FROM cells_{feed} c JOIN (SELECT name, value, count(DISTINCT source_file) AS files FROM cells_{feed} GROUP BY ALL) f
      ON c.name = f.name AND c.value = f.value) GROUP BY ALL"""


_PROFILED = ("dispatches", "receipts_fresh", "receipts_frozen", "invoices", "sales_orders")
FEED_PROFILE = "WITH " + ", ".join(f"""
cells_{f} AS (UNPIVOT (SELECT source_file, coalesce(COLUMNS(* EXCLUDE source_file), '') FROM {f}) ON * EXCLUDE source_file INTO NAME name VALUE value)"""
                                   for f in _PROFILED) + " UNION ALL ".join(map(_profile, _PROFILED))

_NEW_DEPOTS = """(SELECT depot_id, depot_name, depot_category FROM depots UNION ALL
  SELECT x, 'Depot ' || x, CASE WHEN x IN (SELECT coalesce(customer_no, '') FROM invoices) THEN 'Non-NFSI' ELSE 'NFSI Fresh' END FROM (
    SELECT coalesce(store, '') AS x FROM dispatches UNION SELECT right(coalesce(depot, ''), 3) FROM receipts_fresh
    UNION SELECT right(coalesce(depot, ''), 3) FROM receipts_frozen UNION SELECT coalesce(customer_no, '') FROM invoices)
  WHERE x NOT IN (SELECT depot_id FROM depots))"""
RELEASED_LEDGER_ROWS = (base.RECONCILIATION_LEDGER.replace("FROM depots)", f"FROM {_NEW_DEPOTS})")
                        .join(("SELECT * FROM (", ") WHERE depot_id NOT IN (SELECT depot_id FROM depots)")))

_SALES_KEYS = f"""
sales AS (SELECT source_file AS f, sms_order_number AS o, sordno_itm1 AS m, coalesce(sms_order_number, '') AS order_key,
            {base._composite("partno", "split_part(coalesce(sordno_itm1, ''), '/', 1)")} AS sku_mo FROM sales_orders)"""


def _without_each_file(key: str, order: str) -> str:
    """Per key and sales file that has it: the smallest row of all other files."""
    return f"""(SELECT * FROM (
  SELECT a.k, a.f, s.f AS other, s.o, s.m, row_number() OVER (PARTITION BY a.k, a.f ORDER BY {order}) AS n
  FROM (SELECT DISTINCT {key} AS k, f FROM sales) a LEFT JOIN sales s ON s.{key} = a.k AND s.f <> a.f) WHERE n = 1)"""


WITHDRAWN_FILES = f"""
WITH ledger AS ({base.LEDGER_WITH_FILES}), {_SALES_KEYS},
files AS ({" UNION ALL ".join(f"SELECT '{t}' AS feed, '{s}' AS source, source_file, count(*) AS feed_rows FROM {t} GROUP BY ALL"
          for t, s in (("dispatches", "PKRD"), ("receipts_fresh", "NFSI Fresh"), ("receipts_frozen", "NFSI Frozen"),
                       ("invoices", "Non-NFSI"), ("sales_orders", "")))}),
lost AS (SELECT source_data_type AS source, source_file, count(*) AS lines, sum(quantity_variance) AS q,
           sum(CAST(value_variance_tp AS DECIMAL(28,5))) AS v FROM ledger GROUP BY ALL),
changed AS (
  SELECT f, count(*) AS n FROM (
    SELECT w.f FROM ledger l JOIN {_without_each_file("sku_mo", "s.o NULLS FIRST, s.m NULLS FIRST")} w
      ON l.source_data_type = 'PKRD' AND l.sku_moveorder = w.k WHERE l.order_id IS DISTINCT FROM w.o
    UNION ALL
    SELECT w.f FROM ledger l JOIN {_without_each_file("order_key", "s.sku_mo, s.m NULLS FIRST")} w
      ON l.source_data_type IN ('NFSI Fresh', 'NFSI Frozen') AND coalesce(l.order_id, '') = w.k
    WHERE l.moveorder_short <> CASE WHEN w.other IS NULL THEN 'MISSING_MO' ELSE coalesce(w.m, '') END)
  GROUP BY f)
SELECT feed, source_file, feed_rows, coalesce(lines, 0) AS lines_lost, CAST(coalesce(q, 0) AS BIGINT) AS quantity_lost,
  CAST(coalesce(v, 0) AS DOUBLE) AS value_lost, CASE WHEN feed = 'sales_orders' THEN coalesce(n, 0) ELSE 0 END AS lines_changed
FROM files LEFT JOIN lost USING (source, source_file) LEFT JOIN changed ON f = source_file
"""

OVERDUE_CONSIGNMENTS = f"""
WITH ledger AS (SELECT * FROM ({base.RECONCILIATION_LEDGER}) WHERE coalesce(order_id, '') <> ''),
sent AS (SELECT sku, order_id, min(record_date) AS dispatch_date, substr(min(CAST(record_date AS VARCHAR) || depot_id), 11) AS depot_id,
           sum(CAST(pkrd_value_tp AS DECIMAL(28,5))) AS value
         FROM ledger WHERE source_data_type = 'PKRD' AND record_date <> DATE '2099-12-31' GROUP BY ALL),
received AS (SELECT sku, order_id, min(record_date) AS receipt_date FROM ledger WHERE source_data_type <> 'PKRD' GROUP BY ALL)
SELECT sku, order_id, depot_id, dispatch_date, dispatch_date + 14 AS due_date, receipt_date,
  CASE WHEN receipt_date IS NULL THEN 'open' ELSE 'cleared' END AS status, CAST(value AS DOUBLE) AS value
FROM sent LEFT JOIN received USING (sku, order_id)
WHERE dispatch_date + 14 < DATE '2026-06-15' AND (receipt_date IS NULL OR receipt_date > dispatch_date + 14)
"""
