"""Common table expressions that the ``*_SQL`` statements share."""

from __future__ import annotations

from pyspark.sql.types import StructField

from tillhouse.datasets import (
    DATASETS,
    DOUBLE,
    INT,
    ORDERS,
    PAYMENTS,
    STRING,
    TIMESTAMP,
    Dataset,
)

IS_VALID = "order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered')"

DAYS_LATE = (
    "(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT"
)

DEDUPLICATED_PAYMENTS = """
SELECT * FROM order_payments
QUALIFY row_number() OVER (
    PARTITION BY order_id, payment_sequential
    ORDER BY payment_value DESC NULLS LAST, payment_type NULLS LAST, payment_installments NULLS LAST) = 1
"""

# The typed tables with duplicates and invalid orders removed, and amounts cast to decimals.
CLEAN_TABLES = f"""
valid AS (
    SELECT DISTINCT *, order_purchase_timestamp AS purchased, {DAYS_LATE} AS days_late,
           date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           date_trunc('hour', order_purchase_timestamp) AS window_start
    FROM shop_orders WHERE {IS_VALID}),
dated AS (SELECT * FROM valid WHERE purchased IS NOT NULL),
items AS (
    SELECT DISTINCT * REPLACE (price::DECIMAL(18, 2) AS price, freight_value::DECIMAL(18, 2) AS freight_value)
    FROM order_items),
kept AS (SELECT *, payment_value::DECIMAL(18, 2) AS amount FROM ({DEDUPLICATED_PAYMENTS})),
accounts AS (SELECT DISTINCT * FROM shop_customers),
sellers AS (SELECT DISTINCT * FROM shop_sellers),
products AS (SELECT DISTINCT * FROM shop_products),
categories AS (SELECT product_id, product_category_name FROM products WHERE product_category_name <> 'NULL'),
order_values AS (SELECT order_id, sum(price + freight_value) AS order_value FROM items GROUP BY ALL),
persons_orders AS (
    SELECT order_id, customer_unique_id, purchased, purchase_month, coalesce(order_value, 0) AS order_value
    FROM valid JOIN accounts USING (customer_id) LEFT JOIN order_values USING (order_id)
    WHERE customer_unique_id IS NOT NULL),
purchases AS (SELECT * FROM persons_orders WHERE purchased IS NOT NULL)
"""

# The message log plus a ``doc`` column: the message value if it is a JSON object, otherwise null.
MESSAGES = """
SELECT *, CASE WHEN json_valid(msg_value) THEN CASE json_type(msg_value) WHEN 'OBJECT' THEN msg_value END END AS doc
FROM topic_messages
"""

# The non-blank export lines plus a ``fields`` column: a list of unquoted CSV fields, with empty fields as null.
LINES = """
SELECT *, [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM export_lines WHERE trim(line_text) <> ''
"""

_JSON_CAST_TEMPLATES = {
    STRING: "{text}",
    INT: "CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS INT) END",
    DOUBLE: "CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) END",
    TIMESTAMP: "CASE WHEN {kind} = 'VARCHAR' THEN TRY_CAST({text} AS TIMESTAMPTZ) END",
}

_CSV_CAST_TEMPLATES = {
    STRING: "{text}",
    INT: "CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INT) END",
    DOUBLE: "TRY_CAST({text} AS DOUBLE)",
    TIMESTAMP: "try_strptime({text}, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ",
}


def _json_value(field: StructField) -> str:
    path = f"doc, '$.{field.name}'"
    return _JSON_CAST_TEMPLATES[field.dataType].format(
        text=f"json_extract_string({path})", kind=f"json_type({path})"
    )


def decoded_messages(dataset: Dataset, *keep: str) -> str:
    """Select one typed row per message in a dataset's topic, prefixed by the ``MESSAGES`` columns in ``keep``."""
    column_exprs = [f"{_json_value(field)} AS {field.name}" for field in dataset.schema]
    return f"SELECT {', '.join([*keep, *column_exprs])} FROM ({MESSAGES}) WHERE topic = '{dataset.name}'"


def latest_records(dataset: Dataset, *keep: str) -> str:
    """Select the latest record per key, followed by the expressions in ``keep``. Skip keys that contain a null."""
    return f"""
    SELECT {", ".join([*dataset.columns, *keep])}
    FROM ({decoded_messages(dataset, "msg_timestamp", "partition_no", "msg_offset")})
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in dataset.key)}
    QUALIFY row_number() OVER (
        PARTITION BY {", ".join(dataset.key)} ORDER BY msg_timestamp DESC, partition_no DESC, msg_offset DESC) = 1
    """


def parsed_lines(dataset: Dataset, *keep: str) -> str:
    """Select one typed row per line after line 1 of a dataset's files, prefixed by the ``LINES`` columns in ``keep``."""
    column_exprs = [
        f"{_CSV_CAST_TEMPLATES[field.dataType].format(text=f'fields[{position}]')} AS {field.name}"
        for position, field in enumerate(dataset.schema, start=1)
    ]
    return f"SELECT {', '.join([*keep, *column_exprs])} FROM ({LINES}) WHERE dataset = '{dataset.name}' AND line_no > 1"


def exported_records(dataset: Dataset) -> str:
    """Select the rows of ``parsed_lines``, excluding repeated header rows."""
    return (
        f"{parsed_lines(dataset)} AND fields[1] IS DISTINCT FROM '{dataset.columns[0]}'"
    )


def with_table_overrides(statement: str, overrides: dict[Dataset, str]) -> str:
    """Wrap ``statement`` in CTEs that shadow the typed tables with the given queries."""
    override_ctes = ", ".join(
        f"given_{dataset.table} AS ({query})" for dataset, query in overrides.items()
    )
    alias_ctes = ", ".join(
        f"{dataset.table} AS (SELECT * FROM given_{dataset.table})"
        for dataset in overrides
    )
    return f"WITH {override_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({statement}))"


# One ``topic, field_name`` row for every column in the dataset schemas.
DECLARED_COLUMNS = " UNION ALL ".join(
    f"SELECT '{dataset.name}' AS topic, unnest({dataset.columns}) AS field_name"
    for dataset in DATASETS
)

# Input queries for the rules: one set for a run on cleaned data, and one for the live result tables.
CLEANED_INPUT_QUERIES = {
    **{dataset: f"SELECT DISTINCT * FROM {dataset.table}" for dataset in DATASETS},
    ORDERS: f"SELECT DISTINCT * FROM shop_orders WHERE {IS_VALID}",
    PAYMENTS: DEDUPLICATED_PAYMENTS,
}
LIVE_INPUT_QUERIES = {
    **{dataset: latest_records(dataset) for dataset in DATASETS},
    ORDERS: f"SELECT * FROM ({latest_records(ORDERS)}) WHERE {IS_VALID}",
}
