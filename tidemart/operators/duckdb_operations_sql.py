"""DuckDB SQL that states what the alert, retention, outage, dashboard cube, file withdrawal and purchase sequence jobs return."""

from __future__ import annotations

from tidemart.operators.duckdb_sql import ORDER_RAW, REVENUE_STATUSES, STAGED_CTES, _latest_rank, cents_div_sql, parse_date_sql, parse_id_sql

OVERDUE_PAYMENT_ALERTS_SQL = f"""
WITH loads AS (
  SELECT *, {parse_id_sql('order_id')} AS id, min(_execution_date) OVER (PARTITION BY {parse_id_sql('order_id')}) AS first_loaded
  FROM raw_orders WHERE order_id IS NOT NULL
), due AS (
  SELECT id, first_loaded, first_loaded + 3 AS due_on, coalesce(upper(trim(order_status, ' ')), 'UNKNOWN') AS status
  FROM loads WHERE _execution_date <= first_loaded + 3
  QUALIFY {_latest_rank('order_id', ORDER_RAW)} = 1
), paid AS (
  SELECT {parse_id_sql('order_id')} AS id, _execution_date AS day
  FROM raw_payments WHERE upper(trim(payment_status, ' ')) = 'COMPLETED'
), clock AS (
  SELECT greatest((SELECT max(_execution_date) FROM raw_orders), (SELECT max(_execution_date) FROM raw_payments)) AS day
)
SELECT due.id AS order_id, first_loaded, due_on, status, min(paid.day) AS paid_on
FROM due LEFT JOIN paid ON paid.id = due.id
WHERE status <> 'CANCELLED' AND due_on <= (SELECT day FROM clock)
GROUP BY ALL
HAVING min(paid.day) IS NULL OR min(paid.day) > due_on
"""

EXPIRE_CUSTOMER_DATA_SQL = f"""
WITH active AS (
  SELECT {parse_id_sql('customer_id')} AS id FROM raw_customers WHERE _execution_date > DATE '2025-12-31'
  UNION
  SELECT {parse_id_sql('customer_id')} FROM raw_orders WHERE _execution_date > DATE '2025-12-31'
), marked AS (
  SELECT *, _execution_date > DATE '2025-12-31'
    OR coalesce({parse_id_sql('customer_id')} IN (SELECT id FROM active WHERE id <> 0), false) AS kept
  FROM raw_customers
)
SELECT customer_id, CASE WHEN kept THEN first_name END AS first_name, CASE WHEN kept THEN last_name END AS last_name,
  CASE WHEN kept THEN email END AS email, CASE WHEN kept THEN phone END AS phone, CASE WHEN kept THEN address END AS address,
  city, country, created_at, _loaded_at, _source_file, _execution_date
FROM marked
"""

PAYMENT_OUTAGES_SQL = """
WITH decided AS (
  SELECT DISTINCT attempt_id, order_id, upper(trim(payment_method, ' ')) AS payment_method, attempted_at, upper(trim(status, ' ')) AS status
  FROM payment_attempts
  WHERE upper(trim(status, ' ')) IN ('COMPLETED', 'FAILED') AND attempted_at IS NOT NULL
), runs AS (
  SELECT *, count(*) FILTER (status = 'COMPLETED') OVER (PARTITION BY payment_method ORDER BY attempted_at, attempt_id) AS run FROM decided
), outages AS (
  SELECT payment_method, run, arg_min(attempt_id, (attempted_at, attempt_id)) AS first_attempt_id, min(attempted_at) AS started_at,
    max(attempted_at) AS ended_at, count(*) AS failed_attempts, count(DISTINCT order_id) AS orders
  FROM runs WHERE status = 'FAILED' GROUP BY payment_method, run HAVING count(DISTINCT order_id) >= 5
), completed AS (
  SELECT order_id, max(attempted_at) AS completed_at FROM decided WHERE status = 'COMPLETED' GROUP BY order_id
)
SELECT o.payment_method, first_attempt_id, started_at, ended_at, failed_attempts, orders,
  count(DISTINCT r.order_id) FILTER (c.completed_at IS NULL OR c.completed_at < started_at) AS lost_orders
FROM outages o
JOIN runs r ON r.payment_method IS NOT DISTINCT FROM o.payment_method AND r.run = o.run AND r.status = 'FAILED'
LEFT JOIN completed c ON c.order_id = r.order_id
GROUP BY ALL
"""

KPI_CUBE_SQL = STAGED_CTES + f""", described AS (
  SELECT coalesce(c.country, 'UNKNOWN') AS country, coalesce(p.category, 'UNKNOWN') AS category,
    CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.customer_id, o.total_amount
  FROM stg_orders o LEFT JOIN stg_customers c USING (customer_id) LEFT JOIN stg_products p USING (product_id)
  WHERE o.order_status IN {REVENUE_STATUSES}
)
SELECT grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category, grouping(month) = 0 AS by_month,
  country, category, month, count(*) AS orders, count(DISTINCT customer_id) AS customers,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, {cents_div_sql('sum(total_amount)', 'count(*)')} AS average_order_value
FROM described GROUP BY CUBE (country, category, month)
"""

# True numbers, which the estimates of the job must approach.
BUYERS_OF_ANY_PERIOD_SQL = STAGED_CTES + f""", bought AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM stg_orders WHERE order_status IN {REVENUE_STATUSES} AND order_date IS NOT NULL AND customer_id IS NOT NULL
), months AS (SELECT DISTINCT month FROM bought), firsts AS (SELECT customer_id, min(month) AS first FROM bought GROUP BY 1)
SELECT a.month AS from_month, b.month AS to_month, count(DISTINCT customer_id) AS buyers,
  count(DISTINCT customer_id) FILTER (first < a.month) AS returning_buyers
FROM months a JOIN months b ON a.month <= b.month JOIN bought ON bought.month BETWEEN a.month AND b.month JOIN firsts USING (customer_id)
GROUP BY ALL
"""

# Computes the daily revenue again for every file, so it suits small tables only.
FILE_WITHDRAWAL_IMPACT_SQL = f"""
WITH files AS (
  SELECT _source_file AS f, count(*) AS row_count FROM raw_orders GROUP BY 1
), versions AS (
  SELECT {parse_id_sql('order_id')} AS id, {parse_date_sql('order_date')} AS order_date, _source_file,
    coalesce(upper(trim(order_status, ' ')), 'UNKNOWN') IN {REVENUE_STATUSES} AS earns,
    coalesce(total_amount, TRY_CAST(quantity * unit_price AS DECIMAL(18,2)), 0) AS amount,
    row_number() OVER (ORDER BY _execution_date DESC, _loaded_at DESC, {', '.join(f'{c} ASC NULLS LAST' for c in ORDER_RAW)}) AS place
  FROM raw_orders WHERE order_id IS NOT NULL
), current AS (
  SELECT min(place) AS place FROM versions GROUP BY id
), without AS (
  SELECT f, id, min(place) AS place FROM files JOIN versions ON _source_file <> f GROUP BY f, id
), days AS (
  SELECT f, order_date, sum(orders) AS orders, sum(revenue) AS revenue FROM (
    SELECT f, v.order_date, 1 AS orders, v.amount AS revenue FROM without JOIN versions v USING (place) WHERE earns
    UNION ALL
    SELECT f, v.order_date, -1, -v.amount FROM files, current JOIN versions v USING (place) WHERE earns
  ) GROUP BY ALL
)
SELECT f AS _source_file, any_value(row_count) AS row_count, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders_change,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue_change, count(*) FILTER (orders <> 0 OR revenue <> 0) AS days_changed
FROM files LEFT JOIN days USING (f) GROUP BY f
"""


def next_purchases_sql(min_share: str = "0.005", min_customers: int = 10) -> str:
    """Frequent sequences of two and three products, from all combinations of each customer's purchases."""
    return STAGED_CTES + f""", bought AS (
  SELECT DISTINCT customer_id AS who, product_id AS p, order_date AS day FROM stg_orders
  WHERE order_status IN {REVENUE_STATUSES} AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
), one AS (SELECT p AS a, count(DISTINCT who) AS n FROM bought GROUP BY ALL
), steps AS (SELECT x.who, x.p AS a, y.p AS b, min(y.day) AS day FROM bought x JOIN bought y ON x.who = y.who AND x.day < y.day GROUP BY ALL
), two AS (SELECT a, b, count(*) AS n FROM steps GROUP BY ALL
), three AS (
  SELECT a, b, z.p AS c, count(DISTINCT s.who) AS n FROM steps s JOIN bought z ON z.who = s.who AND z.day > s.day GROUP BY ALL
), found AS (
  SELECT CAST(NULL AS BIGINT) AS earlier_product, a AS last_product, b AS next_product, two.n AS customers, two.n / one.n AS chance FROM two JOIN one USING (a)
  UNION ALL
  SELECT a, b, c, three.n, three.n / two.n FROM three JOIN two USING (a, b)
)
SELECT * FROM found WHERE customers >= {min_customers} AND customers >= {min_share} * (SELECT count(DISTINCT who) FROM bought)
"""
