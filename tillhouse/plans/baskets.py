"""Market basket analysis reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import ITEMS, ORDERS, PRODUCTS
from tillhouse.operators import baskets
from tillhouse.plans.sql import CLEAN_TABLES
from tillhouse.sources.snapshot import read_tables

_LINKS = f"""
{CLEAN_TABLES},
lines AS (SELECT DISTINCT order_id, product_id FROM items JOIN valid USING (order_id) WHERE product_id IS NOT NULL),
links AS (
    SELECT one.product_id, other.product_id AS partner_id, count(*) AS order_count
    FROM lines AS one JOIN lines AS other ON one.order_id = other.order_id AND one.product_id <> other.product_id
    GROUP BY ALL HAVING order_count >= 2)
"""


def co_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their order counts."""
    return baskets.co_purchased_products(*read_tables(spark, data_dir, ORDERS, ITEMS))


CO_PURCHASED_PRODUCTS_SQL = f"""
WITH {_LINKS}
SELECT product_id AS product_a, partner_id AS product_b, order_count FROM links WHERE product_id < partner_id
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often bought with each product, with confidence and lift."""
    return baskets.bought_together(*read_tables(spark, data_dir, ORDERS, ITEMS))


BOUGHT_TOGETHER_SQL = f"""
WITH {_LINKS},
frequency AS (SELECT product_id AS id, count(*) AS baskets FROM lines GROUP BY ALL)
SELECT product_id, partner_id,
       row_number() OVER (PARTITION BY product_id ORDER BY order_count DESC, partner_id)::INT AS rank,
       order_count, order_count / own.baskets AS confidence,
       confidence / (other.baskets / (SELECT count(DISTINCT order_id) FROM lines)) AS lift
FROM links JOIN frequency AS own ON own.id = product_id JOIN frequency AS other ON other.id = partner_id
QUALIFY rank <= 5
"""


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of repeatedly co-purchased products."""
    return baskets.co_purchase_groups(*read_tables(spark, data_dir, ORDERS, ITEMS))


CO_PURCHASE_GROUPS_SQL = f"""
WITH RECURSIVE {_LINKS},
reached AS (
    SELECT product_id, product_id AS origin FROM links GROUP BY ALL HAVING product_id < min(partner_id)
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (product_id) WHERE origin < partner_id),
labels AS (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""


def co_purchase_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each product in the co-purchase graph, accurate to within 0.5%."""
    return baskets.co_purchase_centrality(*read_tables(spark, data_dir, ORDERS, ITEMS))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category itemsets of any size across orders, as candidates for bundles."""
    return baskets.frequent_category_sets(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    )


FREQUENT_CATEGORY_SETS_SQL = f"""
WITH RECURSIVE {CLEAN_TABLES},
lines AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM items JOIN valid USING (order_id) JOIN categories USING (product_id)),
total AS (SELECT count(DISTINCT order_id) AS baskets FROM lines),
holdings AS (
    SELECT order_id, [category] AS members FROM lines
    UNION ALL
    SELECT order_id, list_append(members, category) FROM holdings JOIN lines USING (order_id)
    WHERE category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category) >= (SELECT greatest(3, baskets * 0.002) FROM total))
SELECT array_to_string(members, '|') AS categories, len(members)::INT AS set_size, count(*) AS order_count,
       count(*) / (SELECT baskets FROM total) AS support
FROM holdings WHERE len(members) >= 2 GROUP BY members
"""
