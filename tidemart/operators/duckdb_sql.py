"""DuckDB SQL that states what the staging, mart, report and check jobs return.

Each constant is one statement over the raw tables registered as views under
their own names. The tests run it next to the Spark job and compare results,
so the two are independent statements of the same rules. Money ratios divide
in integer cents to round half up exactly, as the Spark decimal path does.
"""

from __future__ import annotations


def parse_id_sql(c: str) -> str:
    """Leading signed integer of an id text; 0 for junk or 64-bit overflow; null for null."""
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL ELSE "
        f"coalesce(TRY_CAST(regexp_extract({c}, '^ *([+-]?[0-9]+)', 1) AS BIGINT), 0) END)"
    )


def parse_date_sql(c: str) -> str:
    """Leading yyyy-m-d of the space-trimmed text, alone or before a space or T; null if no such day."""
    head = f"regexp_extract(trim({c}, ' '), '(?s)^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})(?:[ T].*)?$', 1)"
    return f"CAST(try_strptime(nullif({head}, ''), '%Y-%m-%d') AS DATE)"


def cents_div_sql(total: str, count: str, dtype: str = "DECIMAL(28,2)") -> str:
    """``total / count`` rounded half up to cents, computed in integer cents."""
    r, n = total, count
    return (
        f"CAST(CAST(sign({r}) * ((2 * abs(CAST({r} * 100 AS HUGEINT)) + {n}) // (2 * {n})) AS DECIMAL(38,0)) "
        f"* CAST(0.01 AS DECIMAL(3,2)) AS {dtype})"
    )


def _latest_rank(key: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns)
    return (
        f"row_number() OVER (PARTITION BY {parse_id_sql(key)} ORDER BY _execution_date DESC NULLS LAST, "
        f"_loaded_at DESC NULLS LAST, {order})"
    )


ORDER_RAW = [
    "order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount", "order_date",
    "order_status", "shipping_address", "_source_file",
]
CUSTOMER_RAW = [
    "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "country", "created_at",
    "_source_file",
]
PRODUCT_RAW = [
    "product_id", "product_name", "category", "subcategory", "price", "cost", "stock_quantity", "supplier",
    "_source_file",
]
PAYMENT_RAW = [
    "payment_id", "order_id", "payment_method", "payment_amount", "payment_date", "payment_status", "_source_file",
]


def staged_orders_sql(clean: bool = True) -> str:
    """SELECT producing ``stg_orders`` (``clean``) or the lighter-profile orders."""
    if clean:
        body = (
            "coalesce(quantity, 1) AS quantity, CAST(coalesce(unit_price, 0) AS DECIMAL(18,2)) AS unit_price, "
            "CAST(coalesce(total_amount, TRY_CAST(quantity * unit_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount, "
            f"{parse_date_sql('order_date')} AS order_date, "
            "coalesce(upper(trim(order_status, ' ')), 'UNKNOWN') AS order_status, "
            "trim(shipping_address, ' ') AS shipping_address"
        )
    else:
        body = (
            "quantity, unit_price, total_amount, "
            f"{parse_date_sql('order_date')} AS order_date, upper(order_status) AS order_status, shipping_address"
        )
    return f"""
    SELECT * EXCLUDE (_rn) FROM (
      SELECT {parse_id_sql('order_id')} AS order_id, {parse_id_sql('customer_id')} AS customer_id,
             {parse_id_sql('product_id')} AS product_id, {body},
             CAST(_loaded_at AS TIMESTAMP) AS _loaded_at, _execution_date,
             {_latest_rank('order_id', ORDER_RAW)} AS _rn
      FROM raw_orders WHERE order_id IS NOT NULL) WHERE _rn = 1"""


def staged_customers_sql(clean: bool = True) -> str:
    if clean:
        body = (
            "trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, "
            "trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name, lower(trim(email, ' ')) AS email, "
            "phone, address, city, coalesce(upper(trim(country, ' ')), 'UNKNOWN') AS country"
        )
    else:
        body = (
            "first_name, last_name, first_name || ' ' || last_name AS full_name, lower(email) AS email, "
            "phone, address, city, upper(country) AS country"
        )
    return f"""
    SELECT * EXCLUDE (_rn) FROM (
      SELECT {parse_id_sql('customer_id')} AS customer_id, {body},
             {parse_date_sql('created_at')} AS created_at,
             CAST(_loaded_at AS TIMESTAMP) AS _loaded_at, _execution_date,
             {_latest_rank('customer_id', CUSTOMER_RAW)} AS _rn
      FROM raw_customers WHERE customer_id IS NOT NULL) WHERE _rn = 1"""


def staged_products_sql(clean: bool = True) -> str:
    a, b = "CAST((price - cost) * 100 AS HUGEINT)", "CAST(price * 100 AS HUGEINT)"
    pct = (
        f"CASE WHEN price > 0 THEN CAST(CAST(sign({a}) * ((2 * abs({a}) * 10000 + {b}) // (2 * {b})) AS DECIMAL(38,0)) "
        "* CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END"
    )
    if clean:
        body = (
            "trim(product_name, ' ') AS product_name, trim(category, ' ') AS category, "
            "trim(subcategory, ' ') AS subcategory, CAST(coalesce(price, 0) AS DECIMAL(18,2)) AS price, "
            "CAST(coalesce(cost, 0) AS DECIMAL(18,2)) AS cost, "
            "CAST(coalesce(price, 0) - coalesce(cost, 0) AS DECIMAL(18,2)) AS margin, "
            f"{pct} AS margin_pct, coalesce(stock_quantity, 0) AS stock_quantity"
        )
    else:
        body = (
            "product_name, category, subcategory, price, cost, CAST(price - cost AS DECIMAL(18,2)) AS margin, "
            f"{pct} AS margin_pct, stock_quantity"
        )
    return f"""
    SELECT * EXCLUDE (_rn) FROM (
      SELECT {parse_id_sql('product_id')} AS product_id, {body}, supplier,
             CAST(_loaded_at AS TIMESTAMP) AS _loaded_at, _execution_date,
             {_latest_rank('product_id', PRODUCT_RAW)} AS _rn
      FROM raw_products WHERE product_id IS NOT NULL) WHERE _rn = 1"""


def staged_payments_sql(clean: bool = True) -> str:
    if clean:
        body = (
            "upper(trim(payment_method, ' ')) AS payment_method, "
            "CAST(coalesce(payment_amount, 0) AS DECIMAL(18,2)) AS payment_amount, "
            f"{parse_date_sql('payment_date')} AS payment_date, "
            "coalesce(upper(trim(payment_status, ' ')), 'PENDING') AS payment_status"
        )
    else:
        body = (
            "upper(payment_method) AS payment_method, payment_amount, "
            f"{parse_date_sql('payment_date')} AS payment_date, upper(payment_status) AS payment_status"
        )
    return f"""
    SELECT * EXCLUDE (_rn) FROM (
      SELECT {parse_id_sql('payment_id')} AS payment_id, {parse_id_sql('order_id')} AS order_id, {body},
             CAST(_loaded_at AS TIMESTAMP) AS _loaded_at, _execution_date,
             {_latest_rank('payment_id', PAYMENT_RAW)} AS _rn
      FROM raw_payments WHERE payment_id IS NOT NULL) WHERE _rn = 1"""


REVENUE_STATUSES = "('COMPLETED', 'DELIVERED', 'SHIPPED', 'PAID')"
BASIC_REVENUE_STATUSES = "('COMPLETED', 'DELIVERED', 'SHIPPED')"

STAGED_CTES = f"""
WITH stg_orders AS ({staged_orders_sql()}),
stg_customers AS ({staged_customers_sql()}),
stg_products AS ({staged_products_sql()}),
stg_payments AS ({staged_payments_sql()}),
rev_orders AS (SELECT * FROM stg_orders WHERE order_status IN {REVENUE_STATUSES})
"""

BASIC_CTES = f"""
WITH stg_orders AS ({staged_orders_sql(False)}),
stg_customers AS ({staged_customers_sql(False)}),
stg_products AS ({staged_products_sql(False)}),
rev_orders AS (SELECT * FROM stg_orders WHERE order_status IN {BASIC_REVENUE_STATUSES})
"""

STAGE_ORDERS_SQL = STAGED_CTES + "SELECT * FROM stg_orders"
STAGE_CUSTOMERS_SQL = STAGED_CTES + "SELECT * FROM stg_customers"
STAGE_PRODUCTS_SQL = STAGED_CTES + "SELECT * FROM stg_products"
STAGE_PAYMENTS_SQL = STAGED_CTES + "SELECT * FROM stg_payments"
BASIC_STAGE_ORDERS_SQL = BASIC_CTES + "SELECT * FROM stg_orders"
BASIC_STAGE_PRODUCTS_SQL = BASIC_CTES + "SELECT * FROM stg_products"
BASIC_STAGE_CUSTOMERS_SQL = BASIC_CTES + "SELECT * FROM stg_customers"
BASIC_STAGE_PAYMENTS_SQL = f"WITH stg_payments AS ({staged_payments_sql(False)}) SELECT * FROM stg_payments"

_DAILY_BODY = f"""
daily AS (
  SELECT order_date, count(*) AS total_orders, sum(quantity) AS total_quantity,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue
  FROM rev_orders GROUP BY order_date)
SELECT order_date, total_orders, total_quantity, total_revenue,
       {cents_div_sql('total_revenue', 'total_orders')} AS average_order_value,
       CAST(NULL AS TIMESTAMP) AS _updated_at
FROM daily"""

REVENUE_DAILY_SQL = STAGED_CTES + "," + _DAILY_BODY
BASIC_REVENUE_DAILY_SQL = BASIC_CTES + "," + _DAILY_BODY


def _top_products_body(limit: int, period_filter: str = "", as_of: str = "current_date") -> str:
    return f"""
per_product AS (
  SELECT product_id, sum(quantity) AS total_quantity, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue,
         count(*) AS order_count
  FROM rev_orders {period_filter} GROUP BY product_id),
ranked AS (
  SELECT p.product_id, s.product_name, s.category, p.total_quantity, p.total_revenue, p.order_count,
         CAST(row_number() OVER (ORDER BY p.total_revenue DESC NULLS LAST, p.product_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM per_product p JOIN stg_products s ON p.product_id = s.product_id)
SELECT *, CAST({as_of} - INTERVAL 7 DAY AS DATE) AS period_start, CAST({as_of} AS DATE) AS period_end,
       CAST(NULL AS TIMESTAMP) AS _updated_at
FROM ranked WHERE rank <= {limit}"""


TOP_PRODUCTS_SQL = STAGED_CTES + "," + _top_products_body(50)
BASIC_TOP_PRODUCTS_SQL = BASIC_CTES + "," + _top_products_body(20)
TOP_PRODUCTS_LAST_WEEK_SQL = (
    STAGED_CTES
    + ","
    + _top_products_body(
        50,
        "WHERE order_date BETWEEN DATE '2026-12-31' - INTERVAL 7 DAY AND DATE '2026-12-31'",
        "DATE '2026-12-31'",
    ).replace("CAST(NULL AS TIMESTAMP) AS _updated_at", "1 AS _drop")
    .replace("SELECT *, CAST", "SELECT * EXCLUDE (_drop) FROM (SELECT *, CAST")
    + ")"
)

_LTV_BODY = f"""
per_customer AS (
  SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         count(*) AS total_orders, sum(quantity) AS total_quantity,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS lifetime_value
  FROM rev_orders GROUP BY customer_id)
SELECT p.customer_id, c.full_name, c.email, p.first_order_date, p.last_order_date, p.total_orders, p.total_quantity,
       p.lifetime_value, {cents_div_sql('p.lifetime_value', 'p.total_orders')} AS average_order_value,
       CAST(p.last_order_date - p.first_order_date AS INTEGER) AS customer_tenure_days,
       CAST(NULL AS TIMESTAMP) AS _updated_at
FROM per_customer p JOIN stg_customers c ON p.customer_id = c.customer_id"""

CUSTOMER_LTV_SQL = STAGED_CTES + "," + _LTV_BODY
BASIC_CUSTOMER_LTV_SQL = BASIC_CTES + "," + _LTV_BODY

# The marts again, as CTEs, for the reports built on them.
MART_CTES = (
    STAGED_CTES
    + f""",
mart_revenue_daily AS (
  SELECT order_date, count(*) AS total_orders, sum(quantity) AS total_quantity,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue,
         {cents_div_sql('CAST(sum(total_amount) AS DECIMAL(28,2))', 'count(*)')} AS average_order_value
  FROM rev_orders GROUP BY order_date),
per_product AS (
  SELECT product_id, sum(quantity) AS total_quantity, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue,
         count(*) AS order_count FROM rev_orders GROUP BY product_id),
product_all AS (
  SELECT p.*, s.product_name, s.category, s.subcategory, s.supplier, s.cost, s.price, s.stock_quantity
  FROM per_product p JOIN stg_products s ON p.product_id = s.product_id),
mart_top_products AS (
  SELECT * FROM (
    SELECT product_id, product_name, category, total_quantity, total_revenue, order_count,
           CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS rank
    FROM product_all) WHERE rank <= 50),
per_customer AS (
  SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         count(*) AS total_orders, sum(quantity) AS total_quantity,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS lifetime_value
  FROM rev_orders GROUP BY customer_id),
mart_customer_ltv AS (
  SELECT p.customer_id, c.full_name, c.email, p.first_order_date, p.last_order_date, p.total_orders,
         p.total_quantity, p.lifetime_value,
         {cents_div_sql('p.lifetime_value', 'p.total_orders')} AS average_order_value,
         CAST(p.last_order_date - p.first_order_date AS INTEGER) AS customer_tenure_days
  FROM per_customer p JOIN stg_customers c ON p.customer_id = c.customer_id)
"""
)

RECENT_REVENUE_SQL = MART_CTES + """
SELECT order_date AS date, total_orders AS orders, total_quantity AS quantity, total_revenue AS revenue,
       average_order_value AS aov
FROM mart_revenue_daily ORDER BY order_date DESC NULLS LAST LIMIT 30"""

PRODUCT_LEADERBOARD_SQL = MART_CTES + """
SELECT rank, product_name AS name, category, total_quantity AS quantity, total_revenue AS revenue,
       order_count AS orders
FROM mart_top_products WHERE rank <= 10"""

CUSTOMER_LEADERBOARD_SQL = MART_CTES + """
SELECT customer_id AS id, full_name AS name, email, total_orders AS orders, lifetime_value AS ltv,
       average_order_value AS aov
FROM mart_customer_ltv ORDER BY lifetime_value DESC NULLS LAST, customer_id ASC NULLS LAST LIMIT 10"""

KPI_SUMMARY_SQL = MART_CTES + f"""
, d AS (SELECT sum(total_revenue) AS rev, sum(total_orders) AS n, avg(average_order_value) AS aov,
               sum(average_order_value) AS aov_sum, count(average_order_value) AS aov_n FROM mart_revenue_daily),
l AS (SELECT count(*) AS customers, sum(lifetime_value) AS ltv_sum, count(lifetime_value) AS ltv_n FROM mart_customer_ltv),
t AS (SELECT count(*) AS products FROM mart_top_products)
SELECT CAST(coalesce(d.rev, 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce(d.n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(CASE WHEN d.aov_n > 0 THEN {cents_div_sql('d.aov_sum', 'd.aov_n', 'DECIMAL(38,2)')} END, 0) AS DECIMAL(38,2)) AS avg_order_value,
       CAST(l.customers AS BIGINT) AS total_customers,
       CAST(coalesce(CASE WHEN l.ltv_n > 0 THEN {cents_div_sql('l.ltv_sum', 'l.ltv_n', 'DECIMAL(38,2)')} END, 0) AS DECIMAL(38,2)) AS avg_ltv,
       CAST(t.products AS BIGINT) AS total_products
FROM d, l, t"""

CONSOLE_REPORT_LINES_SQL = MART_CTES + """
, days AS (
  SELECT *, row_number() OVER (ORDER BY order_date DESC NULLS LAST) AS line_no
  FROM mart_revenue_daily)
SELECT 'revenue' AS section, CAST(line_no AS INTEGER) AS line_no,
       coalesce(CAST(order_date AS VARCHAR), '') || '  ' || CAST(total_orders AS VARCHAR) || '  $' ||
       CAST(CAST(coalesce(total_revenue, 0) AS DECIMAL(38,2)) AS VARCHAR) AS text
FROM days WHERE line_no <= 5
UNION ALL
SELECT 'products', CAST(rank AS INTEGER), CAST(rank AS VARCHAR) || '  ' || coalesce(substr(product_name, 1, 30), '')
       || '  $' || CAST(CAST(coalesce(total_revenue, 0) AS DECIMAL(38,2)) AS VARCHAR)
FROM mart_top_products WHERE rank <= 5"""

DASHBOARD_MONEY_LABELS_SQL = MART_CTES + """
, recent AS (SELECT order_date, total_revenue FROM mart_revenue_daily ORDER BY order_date DESC NULLS LAST LIMIT 30),
board AS (SELECT customer_id, lifetime_value FROM mart_customer_ltv
          ORDER BY lifetime_value DESC NULLS LAST, customer_id ASC NULLS LAST LIMIT 10),
labels AS (
  SELECT 'revenue' AS kind, CAST(order_date AS VARCHAR) AS ref, coalesce(total_revenue, 0) AS v FROM recent
  UNION ALL SELECT 'ltv', CAST(customer_id AS VARCHAR), coalesce(lifetime_value, 0) FROM board)
SELECT kind, ref, CASE WHEN v < 0 THEN '-$' ELSE '$' END || format('{:,.2f}', abs(CAST(v AS DOUBLE))) AS label
FROM labels"""

TABLE_ROW_COUNTS_SQL = MART_CTES + """
SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'raw_payments', count(*) FROM raw_payments
UNION ALL SELECT 'stg_orders', count(*) FROM stg_orders
UNION ALL SELECT 'stg_customers', count(*) FROM stg_customers
UNION ALL SELECT 'stg_products', count(*) FROM stg_products
UNION ALL SELECT 'stg_payments', count(*) FROM stg_payments
UNION ALL SELECT 'mart_revenue_daily', count(*) FROM mart_revenue_daily
UNION ALL SELECT 'mart_top_products', count(*) FROM mart_top_products
UNION ALL SELECT 'mart_customer_ltv', count(*) FROM mart_customer_ltv"""


def _date_problem(c: str) -> str:
    d = parse_date_sql(c)
    return (
        f"CASE WHEN {c} IS NULL THEN 'missing' WHEN {d} IS NULL THEN 'unparseable' "
        f"WHEN {d} < DATE '2000-01-01' OR {d} > DATE '2099-12-31' THEN 'out_of_range' END"
    )


RAW_CHECKS_SQL = f"""
WITH o AS (SELECT count(*) AS n, count(*) FILTER (WHERE order_id IS NULL) AS null_ids,
                  count(*) FILTER (WHERE ({_date_problem('order_date')}) IS NOT NULL) AS bad_dates FROM raw_orders)
SELECT 'raw_orders' AS table_name, 'count_check' AS check_name, n > 0 AS passed, n AS observed FROM o
UNION ALL SELECT 'raw_orders', 'null_pk_check', null_ids = 0, null_ids FROM o
UNION ALL SELECT 'raw_orders', 'date_valid_check', bad_dates = 0, bad_dates FROM o
UNION ALL SELECT 'raw_customers', 'count_check', count(*) > 0, count(*) FROM raw_customers
UNION ALL SELECT 'raw_products', 'count_check', count(*) > 0, count(*) FROM raw_products
UNION ALL SELECT 'raw_payments', 'count_check', count(*) > 0, count(*) FROM raw_payments"""

MART_CHECKS_SQL = MART_CTES + """
, d AS (SELECT count(*) FILTER (WHERE total_revenue < 0) AS negative,
               count(*) - count(DISTINCT order_date) AS dupes,
               CAST(current_date - max(order_date) AS BIGINT) AS lag FROM mart_revenue_daily)
SELECT 'mart_revenue_daily' AS table_name, 'revenue_positive' AS check_name, negative = 0 AS passed,
       CAST(negative AS BIGINT) AS observed FROM d
UNION ALL SELECT 'mart_revenue_daily', 'no_duplicates', dupes = 0, dupes FROM d
UNION ALL SELECT 'mart_revenue_daily', 'freshness', coalesce(lag <= 1, false), lag FROM d
UNION ALL SELECT 'mart_customer_ltv', 'ltv_positive', count(*) FILTER (WHERE lifetime_value < 0) = 0,
                 count(*) FILTER (WHERE lifetime_value < 0) FROM mart_customer_ltv
UNION ALL SELECT 'mart_top_products', 'top_products_exist', count(*) > 0, count(*) FROM mart_top_products"""

ORDER_DATE_RANGE_CHECK_SQL = f"""
SELECT order_date, problem, count(*) AS rows, count(DISTINCT _execution_date) AS executions
FROM (SELECT order_date, _execution_date, {_date_problem('order_date')} AS problem FROM raw_orders)
WHERE problem IS NOT NULL GROUP BY order_date, problem"""

FRESHNESS_CHECK_SQL = """
WITH t AS (
  SELECT 'raw_orders' AS table_name, max(_execution_date) AS latest_execution_date FROM raw_orders
  UNION ALL SELECT 'raw_customers', max(_execution_date) FROM raw_customers
  UNION ALL SELECT 'raw_products', max(_execution_date) FROM raw_products
  UNION ALL SELECT 'raw_payments', max(_execution_date) FROM raw_payments)
SELECT table_name, latest_execution_date, CAST(DATE '2027-01-01' - latest_execution_date AS INTEGER) AS lag_days,
       (DATE '2027-01-01' - latest_execution_date) <= 1 AS fresh
FROM t"""

STREAMING_REVENUE_DAILY_SQL = STAGED_CTES + "," + _DAILY_BODY.replace(",\n       CAST(NULL AS TIMESTAMP) AS _updated_at", "")


def _late_filtered_orders_sql(max_days: int) -> str:
    kept = (
        f"order_id IS NOT NULL AND {parse_date_sql('order_date')} IS NOT NULL "
        f"AND _execution_date - {parse_date_sql('order_date')} <= {max_days}"
    )
    return staged_orders_sql().replace("FROM raw_orders WHERE order_id IS NOT NULL", f"FROM raw_orders WHERE {kept}")


STREAMING_REVENUE_WATERMARKED_SQL = (
    f"WITH stg_orders AS ({_late_filtered_orders_sql(7)}),\n"
    f"rev_orders AS (SELECT * FROM stg_orders WHERE order_status IN {REVENUE_STATUSES}),"
    + _DAILY_BODY.replace(",\n       CAST(NULL AS TIMESTAMP) AS _updated_at", "")
)

_APPLY_ORDER = ", ".join(f"{c} DESC NULLS FIRST" for c in ORDER_RAW)

ORDER_STATE_CHANGES_SQL = f"""
WITH r AS (
  SELECT {parse_id_sql('order_id')} AS order_id, coalesce(upper(trim(order_status, ' ')), 'UNKNOWN') AS status,
         _execution_date,
         row_number() OVER (PARTITION BY {parse_id_sql('order_id')}
                            ORDER BY _execution_date ASC, _loaded_at ASC, {_APPLY_ORDER}) AS step
  FROM raw_orders WHERE order_id IS NOT NULL),
l AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY step) AS prev FROM r)
SELECT order_id, prev AS from_status, status AS to_status, _execution_date AS at
FROM l WHERE prev IS NULL OR prev <> status"""
