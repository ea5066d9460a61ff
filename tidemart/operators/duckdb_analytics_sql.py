"""DuckDB SQL stating what the analytics and audit jobs return (see ``duckdb_sql``)."""

from __future__ import annotations

from tidemart.operators.duckdb_sql import (
    CUSTOMER_RAW,
    MART_CTES,
    ORDER_RAW,
    PRODUCT_RAW,
    STAGED_CTES,
    cents_div_sql,
    parse_date_sql,
    parse_id_sql,
)

REVENUE_MONTHLY_SQL = STAGED_CTES + f"""
, m AS (SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS total_orders, sum(quantity) AS total_quantity,
               CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue
        FROM rev_orders WHERE order_date IS NOT NULL GROUP BY 1)
SELECT *, {cents_div_sql('total_revenue', 'total_orders')} AS average_order_value FROM m"""

REVENUE_RUNNING_TOTAL_SQL = MART_CTES + """
SELECT order_date, total_revenue,
       CAST(sum(coalesce(total_revenue, 0)) OVER (ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2))
         AS cumulative_revenue
FROM mart_revenue_daily WHERE order_date IS NOT NULL"""

REVENUE_7DAY_AVERAGE_SQL = MART_CTES + f"""
, d AS (SELECT order_date, coalesce(total_revenue, 0) AS revenue FROM mart_revenue_daily WHERE order_date IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
filled AS (SELECT cal.day, coalesce(d.revenue, 0) AS revenue FROM cal LEFT JOIN d ON cal.day = d.order_date),
w AS (SELECT day, revenue, sum(revenue) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS r7
      FROM filled)
SELECT day, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(r7 AS DECIMAL(38,2)) AS revenue_7d,
       {cents_div_sql('r7', '7', 'DECIMAL(38,2)')} AS avg_7d
FROM w"""

REVENUE_BY_CATEGORY_MONTH_SQL = STAGED_CTES + """
SELECT p.category, date_trunc('month', o.order_date)::DATE AS month, count(*) AS orders, sum(o.quantity) AS quantity,
       CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS revenue
FROM rev_orders o JOIN stg_products p ON o.product_id = p.product_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2"""

REVENUE_BY_COUNTRY_MONTH_SQL = STAGED_CTES + """
SELECT c.country, date_trunc('month', o.order_date)::DATE AS month, count(*) AS orders,
       count(DISTINCT o.customer_id) AS customers, CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS revenue
FROM rev_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2"""

SUPPLIER_PERFORMANCE_SQL = STAGED_CTES + """
SELECT p.supplier, count(DISTINCT o.product_id) AS products_sold, sum(o.quantity) AS quantity,
       CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(CASE WHEN o.total_amount IS NOT NULL THEN o.total_amount - o.quantity * p.cost END) AS DECIMAL(38,2))
         AS gross_margin
FROM rev_orders o JOIN stg_products p ON o.product_id = p.product_id GROUP BY 1"""

GROSS_MARGIN_BY_CATEGORY_SQL = STAGED_CTES + """
, g AS (SELECT p.category, p.subcategory, CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS revenue,
               CAST(sum(o.quantity * p.cost) AS DECIMAL(38,2)) AS cogs
        FROM rev_orders o JOIN stg_products p ON o.product_id = p.product_id
        WHERE o.total_amount IS NOT NULL GROUP BY 1, 2)
SELECT category, subcategory, revenue, cogs, CAST(revenue - cogs AS DECIMAL(38,2)) AS margin,
       CASE WHEN revenue <> 0 THEN CAST(sign(revenue - cogs) * sign(revenue) *
            ((2 * abs(CAST((revenue - cogs) * 100 AS HUGEINT)) * 10000 + abs(CAST(revenue * 100 AS HUGEINT)))
             // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END
         AS margin_pct
FROM g"""

STOCK_VALUE_BY_CATEGORY_SQL = STAGED_CTES + """
SELECT category, count(*) AS products, sum(stock_quantity) AS units,
       CAST(sum(stock_quantity * cost) AS DECIMAL(38,2)) AS value_at_cost,
       CAST(sum(stock_quantity * price) AS DECIMAL(38,2)) AS value_at_price,
       count(*) FILTER (WHERE stock_quantity = 0) AS out_of_stock
FROM stg_products GROUP BY 1"""

TOP_PRODUCTS_PER_CATEGORY_SQL = STAGED_CTES + """
, per AS (SELECT p.category, o.product_id, p.product_name, CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS revenue,
                 sum(o.quantity) AS quantity
          FROM rev_orders o JOIN stg_products p ON o.product_id = p.product_id GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER)
        AS rank FROM per)
SELECT category, rank, product_id, product_name, revenue, quantity FROM r WHERE rank <= 5"""

PRODUCTS_NEVER_SOLD_SQL = STAGED_CTES + """
SELECT product_id, product_name, category, stock_quantity, price FROM stg_products p
WHERE NOT EXISTS (SELECT 1 FROM rev_orders o WHERE o.product_id = p.product_id)"""

STATUS_MIX_DAILY_SQL = STAGED_CTES + """
SELECT order_date, order_status, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM stg_orders GROUP BY 1, 2"""

ORPHAN_ORDERS_SQL = STAGED_CTES + """
, f AS (SELECT o.*, c.customer_id IS NULL AS no_c, p.product_id IS NULL AS no_p
        FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
        LEFT JOIN stg_products p ON o.product_id = p.product_id)
SELECT order_id, customer_id, product_id,
       CASE WHEN no_c AND no_p THEN 'both' WHEN no_c THEN 'customer' ELSE 'product' END AS missing,
       order_status IN ('COMPLETED', 'DELIVERED', 'SHIPPED', 'PAID') AS revenue_status, total_amount
FROM f WHERE no_c OR no_p"""

MART_CONSISTENCY_AUDIT_SQL = MART_CTES + """
, t AS (SELECT (SELECT coalesce(sum(total_revenue), 0) FROM mart_revenue_daily) AS d,
               (SELECT coalesce(sum(lifetime_value), 0) FROM mart_customer_ltv) AS l,
               (SELECT coalesce(sum(total_revenue), 0) FROM product_all) AS p)
SELECT CAST(d AS DECIMAL(38,2)) AS daily_revenue, CAST(l AS DECIMAL(38,2)) AS ltv_revenue,
       CAST(p AS DECIMAL(38,2)) AS product_revenue, CAST(d - l AS DECIMAL(38,2)) AS orphan_customer_revenue,
       CAST(d - p AS DECIMAL(38,2)) AS orphan_product_revenue
FROM t"""

CUSTOMERS_WITHOUT_ORDERS_SQL = STAGED_CTES + """
SELECT customer_id, full_name, email, country, created_at FROM stg_customers c
WHERE NOT EXISTS (SELECT 1 FROM rev_orders o WHERE o.customer_id = c.customer_id)"""

NEW_CUSTOMERS_DAILY_SQL = MART_CTES + """
SELECT first_order_date, count(*) AS new_customers, CAST(sum(lifetime_value) AS DECIMAL(38,2)) AS first_period_value
FROM mart_customer_ltv WHERE first_order_date IS NOT NULL GROUP BY 1"""

REPEAT_PURCHASE_RATE_SQL = MART_CTES + """
SELECT date_trunc('month', first_order_date)::DATE AS cohort_month, count(*) AS customers,
       count(*) FILTER (WHERE total_orders >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE total_orders >= 2))::DOUBLE / count(*) AS repeat_rate
FROM mart_customer_ltv WHERE first_order_date IS NOT NULL GROUP BY 1"""

COHORT_REVENUE_SQL = STAGED_CTES + """
, o AS (SELECT r.customer_id, r.order_date, r.total_amount FROM rev_orders r
        JOIN stg_customers c ON r.customer_id = c.customer_id WHERE r.order_date IS NOT NULL),
k AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM o GROUP BY 1)
SELECT k.cohort_month, date_trunc('month', o.order_date)::DATE AS order_month,
       CAST(date_diff('month', k.cohort_month, date_trunc('month', o.order_date)::DATE) AS INTEGER) AS months_since,
       count(DISTINCT o.customer_id) AS customers, count(*) AS orders, CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS revenue
FROM o JOIN k ON o.customer_id = k.customer_id GROUP BY 1, 2, 3"""

LTV_DECILES_SQL = MART_CTES + """
, v AS (SELECT customer_id, lifetime_value,
               row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS i, count(*) OVER () AS n
        FROM mart_customer_ltv WHERE lifetime_value IS NOT NULL),
b AS (SELECT CAST(ceil(10.0 * i / n) AS INTEGER) AS decile, count(*) AS customers,
             CAST(min(lifetime_value) AS DECIMAL(28,2)) AS min_ltv, CAST(max(lifetime_value) AS DECIMAL(28,2)) AS max_ltv,
             CAST(sum(lifetime_value) AS DECIMAL(38,2)) AS total_ltv
      FROM v GROUP BY 1)
SELECT *, total_ltv::DOUBLE / (sum(total_ltv) OVER ())::DOUBLE AS share FROM b"""

CUSTOMER_ORDER_GAPS_SQL = STAGED_CTES + """
, o AS (SELECT customer_id, order_date,
               order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
        FROM rev_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_id, count(*) AS orders, avg(gap)::DOUBLE AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM o GROUP BY 1 HAVING count(*) >= 2"""

SIGNUP_TO_FIRST_ORDER_SQL = MART_CTES + """
, d AS (SELECT date_trunc('month', c.created_at)::DATE AS signup_month, l.first_order_date - c.created_at AS days
        FROM mart_customer_ltv l JOIN stg_customers c ON l.customer_id = c.customer_id
        WHERE c.created_at IS NOT NULL AND l.first_order_date IS NOT NULL)
SELECT signup_month, count(*) AS customers,
       CAST(list_sort(list(days))[CAST(ceil(count(*) / 2.0) AS INTEGER)] AS INTEGER) AS median_days,
       count(*) FILTER (WHERE days < 0) AS negative
FROM d GROUP BY 1"""

CUSTOMER_EMAIL_DUPLICATES_SQL = STAGED_CTES + """
SELECT email, count(*) AS accounts, list_sort(list(customer_id)) AS customer_ids
FROM stg_customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

HOT_CUSTOMER_SHARE_SQL = STAGED_CTES + """
, per AS (SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
          FROM rev_orders GROUP BY 1),
t AS (SELECT sum(orders) AS all_orders, sum(revenue) AS all_revenue FROM per)
SELECT customer_id, orders, orders::DOUBLE / all_orders AS order_share, revenue,
       revenue::DOUBLE / all_revenue::DOUBLE AS revenue_share
FROM (SELECT * FROM per ORDER BY orders DESC, customer_id NULLS LAST LIMIT 20), t"""

PAYMENT_METHOD_DAILY_SQL = STAGED_CTES + """
SELECT payment_date, payment_method, payment_status, count(*) AS payments,
       CAST(sum(payment_amount) AS DECIMAL(28,2)) AS amount
FROM stg_payments GROUP BY 1, 2, 3"""

PAYMENT_FAILURE_RATE_SQL = STAGED_CTES + """
SELECT payment_method, date_trunc('month', payment_date)::DATE AS month, count(*) AS attempts,
       count(*) FILTER (WHERE payment_status = 'FAILED') AS failed,
       (count(*) FILTER (WHERE payment_status = 'FAILED'))::DOUBLE / count(*) AS failure_rate
FROM stg_payments WHERE payment_date IS NOT NULL GROUP BY 1, 2"""

PAYMENT_RECONCILIATION_SQL = STAGED_CTES + """
, p AS (SELECT order_id, sum(payment_amount) FILTER (WHERE payment_status = 'COMPLETED') AS completed,
               count(*) AS attempts FROM stg_payments WHERE order_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(o.order_id, p.order_id) AS order_id, o.total_amount AS order_total,
             CAST(coalesce(p.completed, 0) AS DECIMAL(28,2)) AS paid, coalesce(p.attempts, 0) AS attempts,
             o.order_id IS NOT NULL AS known
      FROM stg_orders o FULL JOIN p ON o.order_id = p.order_id)
SELECT order_id, order_total, paid, attempts,
       CASE WHEN paid = 0 THEN 'unpaid' WHEN paid = order_total THEN 'paid' WHEN paid < order_total THEN 'underpaid'
            WHEN paid > order_total THEN 'overpaid' WHEN NOT known THEN 'unknown_order' ELSE 'no_total' END AS state
FROM j"""


def _raw_counts(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, _execution_date AS execution_date, count(*) AS row_count,
       count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows, count(DISTINCT _source_file) AS source_files,
       CAST(min(_loaded_at) AS TIMESTAMP) AS first_loaded_at, CAST(max(_loaded_at) AS TIMESTAMP) AS last_loaded_at
FROM {table} GROUP BY 2"""


RAW_PARTITION_COUNTS_SQL = "\nUNION ALL\n".join(
    _raw_counts(t, k)
    for t, k in [("raw_orders", "order_id"), ("raw_customers", "customer_id"), ("raw_products", "product_id"), ("raw_payments", "payment_id")]
)


def _dup_audit(table: str, key: str) -> str:
    return f"""SELECT * FROM (
  WITH d AS (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL),
  per_date AS (SELECT _execution_date, sum(copies) AS rows, sum(copies) - count(*) AS exact_repeats FROM d GROUP BY 1),
  k AS (SELECT _execution_date, {parse_id_sql(key)} AS key, count(*) AS n FROM d WHERE {key} IS NOT NULL GROUP BY 1, 2),
  f AS (SELECT key, min(_execution_date) AS first_date FROM k GROUP BY 1),
  ks AS (SELECT k._execution_date, count(*) FILTER (WHERE n > 1) AS repeated_keys,
                count(*) FILTER (WHERE f.first_date < k._execution_date) AS keys_seen_earlier
         FROM k JOIN f ON k.key = f.key GROUP BY 1)
  SELECT '{table}' AS table_name, per_date._execution_date AS execution_date, CAST(rows AS BIGINT) AS rows,
         CAST(exact_repeats AS BIGINT) AS exact_repeats, CAST(coalesce(repeated_keys, 0) AS BIGINT) AS repeated_keys,
         CAST(coalesce(keys_seen_earlier, 0) AS BIGINT) AS keys_seen_earlier
  FROM per_date LEFT JOIN ks ON per_date._execution_date = ks._execution_date)"""


DUPLICATE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    _dup_audit(t, k)
    for t, k in [("raw_orders", "order_id"), ("raw_customers", "customer_id"), ("raw_products", "product_id"), ("raw_payments", "payment_id")]
)


def _id_texts(table: str, column: str) -> str:
    digits = f"regexp_extract(raw_text, '^ *([+-]?[0-9]+)', 1)"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, raw_text, {parse_id_sql('raw_text')} AS parsed_id,
       regexp_matches(raw_text, '^[0-9]+$') AND raw_text = CAST({parse_id_sql('raw_text')} AS VARCHAR) AS clean,
       TRY_CAST({digits} AS BIGINT) IS NULL AS junk, occurrences
FROM (SELECT {column} AS raw_text, count(*) AS occurrences FROM {table} WHERE {column} IS NOT NULL GROUP BY 1)"""


PARSE_RAW_IDS_SQL = "\nUNION ALL\n".join(
    _id_texts(t, c)
    for t, c in [
        ("raw_orders", "order_id"), ("raw_orders", "customer_id"), ("raw_orders", "product_id"),
        ("raw_customers", "customer_id"), ("raw_products", "product_id"),
        ("raw_payments", "payment_id"), ("raw_payments", "order_id"),
    ]
)

_ORDER_SORT = ", ".join(f"{c} ASC NULLS LAST" for c in ORDER_RAW)
_ORDER_SORT_REVERSED = ", ".join(f"{c} DESC NULLS FIRST" for c in ORDER_RAW)
_STATUS = "coalesce(upper(trim(order_status, ' ')), 'UNKNOWN')"

RAW_ORDER_VERSIONS_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM raw_orders WHERE order_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, {parse_id_sql('order_id')} AS key,
             row_number() OVER (PARTITION BY {parse_id_sql('order_id')}
                                ORDER BY _execution_date DESC, _loaded_at DESC, {_ORDER_SORT}) AS version_rank,
             count(*) OVER (PARTITION BY {parse_id_sql('order_id')}) AS versions
      FROM d)
SELECT r.key AS order_id, r.order_id AS raw_order_id, r._execution_date, CAST(r._loaded_at AS TIMESTAMP) AS _loaded_at,
       r.order_status, r.quantity, r.total_amount, CAST(r.version_rank AS INTEGER) AS version_rank,
       CAST(r.versions AS INTEGER) AS versions, r.copies,
       coalesce(upper(trim(r.order_status, ' ')), 'UNKNOWN') <> coalesce(upper(trim(s.order_status, ' ')), 'UNKNOWN')
         AS status_changed
FROM r JOIN r s ON r.key = s.key AND s.version_rank = 1"""

ORDER_RESTATEMENTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL),
r AS (SELECT *, {parse_id_sql('order_id')} AS key, {_STATUS} AS status,
             row_number() OVER (PARTITION BY {parse_id_sql('order_id')}
                                ORDER BY _execution_date DESC, _loaded_at DESC, {_ORDER_SORT}) AS last_rank,
             row_number() OVER (PARTITION BY {parse_id_sql('order_id')}
                                ORDER BY _execution_date ASC, _loaded_at ASC, {_ORDER_SORT_REVERSED}) AS first_rank
      FROM d)
SELECT key AS order_id, count(*) AS versions, max(status) FILTER (WHERE first_rank = 1) AS first_status,
       max(status) FILTER (WHERE last_rank = 1) AS last_status, min(_execution_date) AS first_execution_date,
       max(_execution_date) AS last_execution_date, count(DISTINCT total_amount) > 1 AS amount_changed
FROM r GROUP BY key HAVING count(*) >= 2"""

LATE_ARRIVING_ORDERS_SQL = STAGED_CTES + f"""
, d AS (SELECT {parse_id_sql('order_id')} AS order_id, _execution_date, {parse_date_sql('order_date')} AS od
        FROM raw_orders WHERE order_id IS NOT NULL),
p AS (SELECT order_id, CAST(min(_execution_date) - min(od) AS INTEGER) AS lateness_days FROM d
      WHERE od IS NOT NULL GROUP BY 1),
l AS (SELECT lateness_days, count(*) AS orders, sum(s.total_amount) AS revenue
      FROM p LEFT JOIN stg_orders s ON p.order_id = s.order_id GROUP BY 1)
SELECT lateness_days, orders, revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS revenue_share FROM l"""

CUSTOMER_HISTORY_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT {parse_id_sql('customer_id')} AS customer_id, _execution_date, lower(trim(email, ' ')) AS email, phone, address,
           coalesce(upper(trim(country, ' ')), 'UNKNOWN') AS country,
           row_number() OVER (PARTITION BY {parse_id_sql('customer_id')}, _execution_date
                              ORDER BY _loaded_at DESC, {", ".join(c + " ASC NULLS LAST" for c in CUSTOMER_RAW)}) AS r
    FROM raw_customers WHERE customer_id IS NOT NULL) WHERE r = 1),
c AS (
  SELECT *, lag(email) OVER w AS pe, lag(phone) OVER w AS pp, lag(address) OVER w AS pa, lag(country) OVER w AS pc,
         row_number() OVER w AS n
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY _execution_date)),
s AS (
  SELECT * FROM c WHERE n = 1 OR email IS DISTINCT FROM pe OR phone IS DISTINCT FROM pp
                      OR address IS DISTINCT FROM pa OR country IS DISTINCT FROM pc)
SELECT customer_id, _execution_date AS valid_from,
       lead(_execution_date) OVER (PARTITION BY customer_id ORDER BY _execution_date) AS valid_to,
       email, phone, address, country,
       lead(_execution_date) OVER (PARTITION BY customer_id ORDER BY _execution_date) IS NULL AS is_current
FROM s"""

CUSTOMER_RFM_SCORES_SQL = MART_CTES + """
, c AS (SELECT p.* FROM per_customer p JOIN stg_customers USING (customer_id)
        WHERE last_order_date IS NOT NULL AND lifetime_value IS NOT NULL)
SELECT customer_id, DATE '2026-12-31' - last_order_date AS recency_days, total_orders, lifetime_value,
       1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // count(*) OVER () AS monetary_score
FROM c"""

RESTOCK_LIST_SQL = STAGED_CTES + """
, s AS (SELECT product_id, sum(quantity) AS units_sold FROM rev_orders
        WHERE order_date BETWEEN DATE '2026-12-04' AND DATE '2026-12-31' GROUP BY 1)
SELECT product_id, product_name, supplier, stock_quantity, units_sold, units_sold - stock_quantity AS shortfall
FROM stg_products JOIN s USING (product_id) WHERE units_sold > 0 AND stock_quantity < units_sold"""

LOAD_VOLUME_CHECK_SQL = """
WITH loads AS (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, _execution_date AS day, count(*) AS n FROM {t} GROUP BY 2"
    for t in ["raw_orders", "raw_customers", "raw_products", "raw_payments"]
) + """),
span AS (SELECT table_name, min(day) AS first, max(day) AS last FROM loads GROUP BY 1),
days AS (SELECT table_name, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
counted AS (SELECT d.*, coalesce(n, 0) AS row_count FROM days d LEFT JOIN loads USING (table_name, day)),
judged AS (SELECT a.table_name, a.day, a.row_count, CAST(median(b.row_count) AS DOUBLE) AS usual
           FROM counted a JOIN counted b ON a.table_name = b.table_name AND b.day BETWEEN a.day - 28 AND a.day - 1
           WHERE a.day >= a.first + 28 GROUP BY ALL)
SELECT *, row_count / nullif(usual, 0) AS ratio,
       CASE WHEN row_count = 0 AND usual <> 0 THEN 'missing' WHEN row_count / nullif(usual, 0) < 0.5 THEN 'low'
            WHEN row_count / nullif(usual, 0) > 2 THEN 'high' END AS problem
FROM judged"""

DISCOUNT_BY_CATEGORY_MONTH_SQL = STAGED_CTES + f"""
, o AS (SELECT * FROM rev_orders WHERE order_date IS NOT NULL AND unit_price > 0),
loads AS (SELECT * FROM (
    SELECT {parse_id_sql('product_id')} AS product_id, _execution_date, price,
           row_number() OVER (PARTITION BY {parse_id_sql('product_id')}, _execution_date
                              ORDER BY _loaded_at DESC, {", ".join(c + " ASC NULLS LAST" for c in PRODUCT_RAW)}) AS r
    FROM raw_products WHERE product_id IS NOT NULL AND price > 0) WHERE r = 1),
p AS (SELECT o.*, l.price AS list_price FROM o ASOF LEFT JOIN loads l
      ON o.product_id = l.product_id AND o.order_date >= l._execution_date),
t AS (SELECT s.category, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders, count(list_price) AS priced,
             CAST(coalesce(sum(quantity * list_price), 0) AS DECIMAL(38,2)) AS list_value,
             CAST(coalesce(sum(quantity * unit_price) FILTER (WHERE list_price IS NOT NULL), 0) AS DECIMAL(38,2)) AS sold_value
      FROM p JOIN stg_products s ON p.product_id = s.product_id GROUP BY 1, 2)
SELECT *, CAST(round(CAST((list_value - sold_value) * 100 AS DOUBLE) / nullif(CAST(list_value AS DOUBLE), 0), 2) AS DECIMAL(38,2)) AS discount_pct
FROM t"""

PRODUCTS_BOUGHT_TOGETHER_SQL = STAGED_CTES + """
, b AS (SELECT DISTINCT customer_id, product_id FROM rev_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT customer_id) AS n FROM b),
own AS (SELECT product_id, count(*) / any_value(n) AS share FROM b, n GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, customers, customers / n AS share, customers / n / (u.share * v.share) AS lift
FROM p, n, own u, own v WHERE u.product_id = product_a AND v.product_id = product_b AND customers / n >= 0.005::DOUBLE"""

REVENUE_AS_REPORTED_SQL = f"""
WITH v AS (
  SELECT *, lead(_execution_date) OVER (PARTITION BY id ORDER BY _execution_date) AS until FROM (
    SELECT {parse_id_sql('order_id')} AS id, _execution_date, {parse_date_sql('order_date')} AS order_date,
           upper(trim(order_status, ' ')) AS status,
           coalesce(total_amount, TRY_CAST(quantity * unit_price AS DECIMAL(18,2))) AS amount,
           row_number() OVER (PARTITION BY {parse_id_sql('order_id')}, _execution_date
                              ORDER BY _loaded_at DESC, {", ".join(c + " ASC NULLS LAST" for c in ORDER_RAW)}) AS r
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE r = 1),
loads AS (SELECT DISTINCT _execution_date AS d FROM raw_orders),
days AS (SELECT DISTINCT order_date FROM v),
mart AS (SELECT order_date, d, count(*) AS n, sum(amount) AS revenue
         FROM v JOIN loads ON d >= _execution_date AND (until IS NULL OR d < until)
         WHERE status IN ('COMPLETED', 'DELIVERED', 'SHIPPED', 'PAID') GROUP BY 1, 2),
full_mart AS (SELECT days.order_date, loads.d, coalesce(n, 0) AS n, revenue FROM days CROSS JOIN loads
              LEFT JOIN mart ON mart.order_date IS NOT DISTINCT FROM days.order_date AND mart.d = loads.d),
c AS (SELECT *, lag(n, 1, 0) OVER w AS n0, lag(revenue) OVER w AS revenue0
      FROM full_mart WINDOW w AS (PARTITION BY order_date ORDER BY d))
SELECT order_date, d AS reported_on, n AS total_orders, revenue AS total_revenue, n - n0 AS orders_change,
       coalesce(revenue, 0) - coalesce(revenue0, 0) AS revenue_change
FROM c WHERE n <> n0 OR revenue IS DISTINCT FROM revenue0"""
