"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each constant is a complete query over the raw tables registered as views under their
own names. The tests run them next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

# Calls classified by the six checks in order, with resolved ids and priced value.
CLASSIFIED_CALLS_CTE = r"""
b_lk AS (
  SELECT 'i:' || CAST(num AS VARCHAR) AS k, num AS v FROM (SELECT DISTINCT num FROM brokers WHERE num IS NOT NULL)
  UNION ALL
  SELECT 'n:' || nk, v FROM (
    SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS nk, min(num) AS v, count(*) AS n
    FROM brokers WHERE name IS NOT NULL GROUP BY 1) WHERE n = 1
),
s_lk AS (
  SELECT 'i:' || CAST(num AS VARCHAR) AS k, num AS v FROM (SELECT DISTINCT num FROM stocks WHERE num IS NOT NULL)
  UNION ALL
  SELECT 'n:' || nk, v FROM (
    SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS nk, min(num) AS v, count(*) AS n
    FROM stocks WHERE name IS NOT NULL GROUP BY 1) WHERE n = 1
),
sp AS (
  SELECT num, d, max(value) AS spot FROM (
    SELECT num, CAST(try_strptime(time, '%d/%m/%Y') AS DATE) AS d, value FROM stock_spots)
  WHERE d IS NOT NULL GROUP BY num, d HAVING count(*) = 1
),
c0 AS (
  SELECT *,
    regexp_replace(broker, '^\s+|\s+$', '', 'g') AS bt,
    regexp_replace(stock, '^\s+|\s+$', '', 'g') AS st,
    regexp_replace(value, '^\s+|\s+$', '', 'g') AS vt,
    CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS d
  FROM trade_calls
),
c1 AS (
  SELECT *,
    CASE WHEN regexp_full_match(bt, '[0-9]+') THEN 'i:' || CAST(TRY_CAST(bt AS BIGINT) AS VARCHAR) ELSE 'n:' || lower(bt) END AS bkey,
    CASE WHEN st = '0' THEN NULL
         WHEN regexp_full_match(st, '[0-9]+') THEN 'i:' || CAST(TRY_CAST(st AS BIGINT) AS VARCHAR)
         ELSE 'n:' || lower(st) END AS skey,
    contains(vt, '-') AS is_sell,
    contains(vt, '$') AS is_dollar,
    regexp_replace(vt, '[-$ ]', '', 'g') AS body
  FROM c0
),
c2 AS (
  SELECT *, CASE WHEN (regexp_full_match(body, '[0-9]*\.?[0-9]+') OR regexp_full_match(body, '[0-9]+\.'))
                  AND TRY_CAST(body AS DECIMAL(24,6)) > 0 THEN TRY_CAST(body AS DECIMAL(24,6)) END AS amt
  FROM c1
),
classified AS (
  SELECT c2.broker, c2.date, c2.stock, c2.value, c2.iid, b_lk.v AS broker_id, s_lk.v AS stock_id,
    c2.d AS trade_date, inv.num AS investor_id, c2.is_sell, c2.is_dollar, c2.amt, sp.spot,
    CASE WHEN b_lk.v IS NULL THEN 'broker'
         WHEN s_lk.v IS NULL THEN 'stock'
         WHEN c2.amt IS NULL THEN 'value'
         WHEN c2.d IS NULL THEN 'date'
         WHEN inv.num IS NULL THEN 'investor'
         WHEN sp.spot IS NULL THEN 'spot' END AS reason,
    CAST(round(CASE WHEN c2.is_dollar AND NOT c2.is_sell THEN c2.amt ELSE c2.amt * sp.spot END, 2) AS DECIMAL(18,2))
      AS transaction_value
  FROM c2
  LEFT JOIN b_lk ON c2.bkey = b_lk.k
  LEFT JOIN s_lk ON c2.skey = s_lk.k
  LEFT JOIN (SELECT DISTINCT num FROM past_investors WHERE num IS NOT NULL) inv ON c2.iid = inv.num
  LEFT JOIN sp ON s_lk.v = sp.num AND c2.d = sp.d
),
trades AS (
  SELECT broker_id, trade_date AS date, stock_id, investor_id, is_sell, transaction_value
  FROM classified WHERE reason IS NULL
)
"""

STOCK_DIMENSION_CTE = r"""
stock_n AS (SELECT num, count(*) AS n FROM stocks GROUP BY num),
stock_kept AS (
  SELECT s.* FROM stocks s JOIN stock_n USING (num) WHERE s.num IS NOT NULL AND stock_n.n = 1 AND s.type IS NOT NULL
),
stock_types AS (
  SELECT type AS type_name, CAST(row_number() OVER (ORDER BY type) AS INTEGER) AS type_code
  FROM (SELECT DISTINCT type FROM stock_kept)
),
stock_dim AS (
  SELECT k.num AS stock_id, regexp_replace(k.name, '^\s+|\s+$', '', 'g') AS name, t.type_code, t.type_name
  FROM stock_kept k JOIN stock_types t ON k.type = t.type_name
)
"""

LOAD_TRADE_FACTS_SQL = "WITH " + CLASSIFIED_CALLS_CTE + " SELECT * FROM trades"

REJECTED_CALLS_SQL = (
    "WITH "
    + CLASSIFIED_CALLS_CTE
    + " SELECT broker, date, stock, value, iid, reason, broker_id FROM classified WHERE reason IS NOT NULL"
)

MONTHLY_BROKER_SALARY_SQL = (
    "WITH "
    + CLASSIFIED_CALLS_CTE
    + ","
    + STOCK_DIMENSION_CTE
    + r"""
SELECT CAST(month(t.date) AS INTEGER) AS month, t.broker_id,
  CAST(count(DISTINCT t.date) AS BIGINT) AS active_days,
  CAST(100 * count(DISTINCT t.date)
       + sum(CASE WHEN s.type_code = 1 THEN t.transaction_value * 0.01
                  WHEN s.type_code = 2 THEN t.transaction_value * 0.5 ELSE 0 END) AS DECIMAL(22,4)) AS salary
FROM trades t JOIN stock_dim s USING (stock_id)
GROUP BY 1, 2
"""
)

BUILD_STOCK_DIMENSION_SQL = "WITH " + STOCK_DIMENSION_CTE + " SELECT * FROM stock_dim"

LOAD_BROKER_DIMENSION_SQL = r"""
WITH n AS (SELECT num, count(*) AS c FROM brokers GROUP BY num)
SELECT b.num AS broker_id, regexp_replace(b.name, '^\s+|\s+$', '', 'g') AS name, b.managerid AS manager_id,
  CAST(try_strptime(b.bdate, '%d/%m/%Y') AS DATE) AS birth_date
FROM brokers b JOIN n USING (num) WHERE b.num IS NOT NULL AND n.c = 1
"""

LOAD_STOCK_SPOTS_SQL = r"""
WITH s AS (
  SELECT sp.*, CAST(try_strptime(sp.time, '%d/%m/%Y') AS DATE) AS d,
    sp.num IN (SELECT num FROM stocks WHERE num IS NOT NULL) AS known
  FROM stock_spots sp
),
early AS (
  SELECT *, CASE WHEN d IS NULL THEN 'bad_date' WHEN d > DATE '2024-01-01' THEN 'future'
                 WHEN NOT known THEN 'unknown_stock' END AS reason FROM s
),
dups AS (SELECT num, d FROM early WHERE reason IS NULL GROUP BY num, d HAVING count(*) > 1)
SELECT e.num AS stock_id, e.d AS spot_date, CAST(e.value AS DECIMAL(18,2)) AS price
FROM early e LEFT JOIN dups ON e.num = dups.num AND e.d = dups.d
WHERE e.reason IS NULL AND dups.num IS NULL
"""

KEY_VIOLATION_REPORT_SQL = r"""
SELECT table_name, key_text, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT 'brokers' AS table_name, CAST(num AS VARCHAR) AS key_text FROM brokers
  UNION ALL SELECT 'stocks', CAST(num AS VARCHAR) FROM stocks
  UNION ALL SELECT 'past_investors', CAST(num AS VARCHAR) FROM past_investors
  UNION ALL SELECT 'stock_spots', CASE WHEN num IS NOT NULL AND time IS NOT NULL THEN CAST(num AS VARCHAR) || '|' || time END
  FROM stock_spots)
GROUP BY 1, 2 HAVING key_text IS NULL OR count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS_SQL = r"""
SELECT check_name, child_value, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT 'manager' AS check_name, managerid AS child_value FROM brokers
    WHERE managerid IS NOT NULL AND managerid NOT IN (SELECT num FROM brokers WHERE num IS NOT NULL)
  UNION ALL SELECT 'spot_stock', num FROM stock_spots
    WHERE num IS NOT NULL AND num NOT IN (SELECT num FROM stocks WHERE num IS NOT NULL)
  UNION ALL SELECT 'call_investor', iid FROM trade_calls
    WHERE iid IS NOT NULL AND iid NOT IN (SELECT num FROM past_investors WHERE num IS NOT NULL))
GROUP BY 1, 2
"""

CALL_VALUE_SHAPES_SQL = r"""
WITH c AS (
  SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS vt, regexp_replace(stock, '^\s+|\s+$', '', 'g') AS st
  FROM trade_calls
),
p AS (
  SELECT *, regexp_replace(vt, '[-$ ]', '', 'g') AS body FROM c
),
shaped AS (
  SELECT st,
    CASE WHEN vt IS NULL OR vt = '' THEN 'empty'
         WHEN NOT ((regexp_full_match(body, '[0-9]*\.?[0-9]+') OR regexp_full_match(body, '[0-9]+\.'))
                   AND TRY_CAST(body AS DECIMAL(24,6)) > 0) THEN 'invalid'
         ELSE (CASE WHEN contains(vt, '$') THEN 'dollar_' ELSE 'share_' END)
              || (CASE WHEN contains(vt, '-') THEN 'sell' ELSE 'buy' END) END AS shape
  FROM p
)
SELECT shape, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE st IS NOT NULL AND st <> '' AND NOT regexp_full_match(st, '[0-9]+')
     AND lower(st) NOT IN (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) FROM stocks WHERE name IS NOT NULL))
     AS BIGINT) AS n_free_text_stock
FROM shaped GROUP BY shape
"""

CUSTOMER_VALIDATION_SQL = r"""
SELECT Investor_Name, Email, Phone, State, income,
  CASE WHEN coalesce(length(rtrim(Investor_Name)) > 0, false) AND coalesce(length(rtrim(Email)) > 0, false)
        AND coalesce(length(rtrim(Phone)) > 0, false) AND coalesce(length(rtrim(State)) > 0, false)
        AND coalesce(income > 0, false) THEN 'TRUE' ELSE 'error' END AS verdict
FROM new_customers
"""


def all_sql() -> dict[str, str]:
    return {
        "monthly_broker_salary": MONTHLY_BROKER_SALARY_SQL,
        "load_trade_facts": LOAD_TRADE_FACTS_SQL,
        "rejected_calls": REJECTED_CALLS_SQL,
        "build_stock_dimension": BUILD_STOCK_DIMENSION_SQL,
        "load_broker_dimension": LOAD_BROKER_DIMENSION_SQL,
        "load_stock_spots": LOAD_STOCK_SPOTS_SQL,
        "key_violation_report": KEY_VIOLATION_REPORT_SQL,
        "foreign_key_violations": FOREIGN_KEY_VIOLATIONS_SQL,
        "call_value_shapes": CALL_VALUE_SHAPES_SQL,
        "customer_validation": CUSTOMER_VALIDATION_SQL,
    }
