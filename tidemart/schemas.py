"""Schemas of the raw, staged and mart tables and the CSV columns per entity."""

from __future__ import annotations

from pyspark.sql import types as T

LINEAGE = [
    T.StructField("_loaded_at", T.TimestampType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("_execution_date", T.DateType()),
]

_S, _L, _M = T.StringType(), T.LongType(), T.DecimalType(18, 2)


def _fields(*pairs):
    return [T.StructField(name, dtype) for name, dtype in pairs]


# Business columns of each entity's landed CSV files, in their canonical order.
ORDER_COLUMNS = _fields(
    ("order_id", _S), ("customer_id", _S), ("product_id", _S), ("quantity", _L),
    ("unit_price", _M), ("total_amount", _M), ("order_date", _S), ("order_status", _S),
    ("shipping_address", _S),
)
CUSTOMER_COLUMNS = _fields(
    ("customer_id", _S), ("first_name", _S), ("last_name", _S), ("email", _S), ("phone", _S),
    ("address", _S), ("city", _S), ("country", _S), ("created_at", _S),
)
PRODUCT_COLUMNS = _fields(
    ("product_id", _S), ("product_name", _S), ("category", _S), ("subcategory", _S),
    ("price", _M), ("cost", _M), ("stock_quantity", _L), ("supplier", _S),
)
PAYMENT_COLUMNS = _fields(
    ("payment_id", _S), ("order_id", _S), ("payment_method", _S), ("payment_amount", _M),
    ("payment_date", _S), ("payment_status", _S),
)

ENTITY_COLUMNS = {
    "orders": ORDER_COLUMNS,
    "customers": CUSTOMER_COLUMNS,
    "products": PRODUCT_COLUMNS,
    "payments": PAYMENT_COLUMNS,
}

# Raw table of each entity and its key column (the first column).
RAW_TABLES = {
    "orders": "raw_orders",
    "customers": "raw_customers",
    "products": "raw_products",
    "payments": "raw_payments",
}
RAW_KEYS = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_payments": "payment_id",
}

RAW_SCHEMAS = {
    RAW_TABLES[entity]: T.StructType(columns + LINEAGE) for entity, columns in ENTITY_COLUMNS.items()
}

# Columns that must parse as integers and as money in a landed file.
INTEGER_COLUMNS = {"orders": ["quantity"], "products": ["stock_quantity"]}
MONEY_COLUMNS = {
    "orders": ["unit_price", "total_amount"],
    "products": ["price", "cost"],
    "payments": ["payment_amount"],
}

# Texts a landed CSV file uses for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "null", "NULL"]

# Declared columns of the staged tables and the marts, in table order.
STAGED_COLUMNS = {
    "stg_orders": "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, unit_price decimal(18,2), "
    "total_amount decimal(18,2), order_date date, order_status string, shipping_address string, _loaded_at timestamp, "
    "_execution_date date",
    "stg_customers": "customer_id bigint, first_name string, last_name string, full_name string, email string, phone string, "
    "address string, city string, country string, created_at date, _loaded_at timestamp, _execution_date date",
    "stg_products": "product_id bigint, product_name string, category string, subcategory string, price decimal(18,2), "
    "cost decimal(18,2), margin decimal(18,2), margin_pct decimal(18,2), stock_quantity bigint, supplier string, "
    "_loaded_at timestamp, _execution_date date",
    "stg_payments": "payment_id bigint, order_id bigint, payment_method string, payment_amount decimal(18,2), "
    "payment_date date, payment_status string, _loaded_at timestamp, _execution_date date",
}
MART_COLUMNS = {
    "mart_revenue_daily": "order_date date, total_orders bigint, total_quantity bigint, total_revenue decimal(28,2), "
    "average_order_value decimal(28,2), _updated_at timestamp",
    "mart_top_products": "product_id bigint, product_name string, category string, total_quantity bigint, "
    "total_revenue decimal(28,2), order_count bigint, rank int, period_start date, period_end date, _updated_at timestamp",
    "mart_customer_ltv": "customer_id bigint, full_name string, email string, first_order_date date, last_order_date date, "
    "total_orders bigint, total_quantity bigint, lifetime_value decimal(28,2), average_order_value decimal(28,2), "
    "customer_tenure_days int, _updated_at timestamp",
}
STAGED_TABLES = list(STAGED_COLUMNS)
MART_TABLES = list(MART_COLUMNS)

# Layer and declared columns of every table that a lake keeps.
LAYER_TABLES = {
    **{name: ("raw", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)) for name, schema in RAW_SCHEMAS.items()},
    **{name: ("staging", columns) for name, columns in STAGED_COLUMNS.items()},
    **{name: ("mart", columns) for name, columns in MART_COLUMNS.items()},
}
# Primary keys. Raw tables keep every load of a record, so they have none.
TABLE_KEYS = {
    "stg_orders": ["order_id"],
    "stg_customers": ["customer_id"],
    "stg_products": ["product_id"],
    "stg_payments": ["payment_id"],
    "mart_revenue_daily": ["order_date"],
    "mart_top_products": ["product_id", "period_start"],
    "mart_customer_ltv": ["customer_id"],
}

# Columns of the tables of sums that a lake keeps by month, needed to read one without rows.
SUM_TABLES = {
    "customer_days": "customer_id bigint, order_date date, orders bigint, quantity bigint, revenue decimal(28,2), amounts bigint",
}
