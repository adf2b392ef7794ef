"""Names, schemas and keys of the six source datasets."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns. Unlike parsing a DDL string, this needs no active SparkSession."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable columns appended."""
    return StructType([*schema, *build_schema(**columns)])


@dataclass(frozen=True)
class Dataset:
    """Metadata for a source dataset.

    ``name`` identifies its export files and is its default topic; ``table`` is its table name in a snapshot.
    ``key`` is the logical primary key. No source enforces it: any column can be null and any row can be duplicated.
    """

    name: str
    table: str
    key: tuple[str, ...]
    schema: StructType = field(compare=False, repr=False)
    columns_required: bool = True

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


CUSTOMERS = Dataset(
    name="customers",
    table="shop_customers",
    key=("customer_id",),
    schema=build_schema(
        customer_id=STRING,
        customer_unique_id=STRING,
        customer_zip_code_prefix=INT,
        customer_city=STRING,
        customer_state=STRING,
    ),
)

ITEMS = Dataset(
    name="orderItems",
    table="order_items",
    key=("order_id", "order_item_id"),
    schema=build_schema(
        order_id=STRING,
        order_item_id=INT,
        product_id=STRING,
        seller_id=STRING,
        shipping_limit_date=TIMESTAMP,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
)

PAYMENTS = Dataset(
    name="orderPayments",
    table="order_payments",
    key=("order_id", "payment_sequential"),
    schema=build_schema(
        order_id=STRING,
        payment_sequential=INT,
        payment_type=STRING,
        payment_installments=INT,
        payment_value=DOUBLE,
    ),
)

ORDERS = Dataset(
    name="orders",
    table="shop_orders",
    key=("order_id",),
    schema=build_schema(
        order_id=STRING,
        customer_id=STRING,
        order_status=STRING,
        order_purchase_timestamp=TIMESTAMP,
        order_approved_at=TIMESTAMP,
        order_delivered_carrier_date=TIMESTAMP,
        order_delivered_customer_date=TIMESTAMP,
        order_estimated_delivery_date=TIMESTAMP,
    ),
)

PRODUCTS = Dataset(
    name="products",
    table="shop_products",
    key=("product_id",),
    schema=build_schema(
        product_id=STRING,
        product_category_name=STRING,
        product_name_length=INT,
        product_description_length=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    columns_required=False,
)

SELLERS = Dataset(
    name="sellers",
    table="shop_sellers",
    key=("seller_id",),
    schema=build_schema(
        seller_id=STRING, seller_zip_code=INT, seller_city=STRING, seller_state=STRING
    ),
)

DATASETS = (CUSTOMERS, ITEMS, PAYMENTS, ORDERS, PRODUCTS, SELLERS)

# Foreign keys as (child, column, parent). The column has the same name on both sides.
FOREIGN_KEYS = (
    (ITEMS, "order_id", ORDERS),
    (PAYMENTS, "order_id", ORDERS),
    (ITEMS, "product_id", PRODUCTS),
    (ITEMS, "seller_id", SELLERS),
    (ORDERS, "customer_id", CUSTOMERS),
)

# Column names used by most jobs.
CUSTOMER_UNIQUE_ID = "customer_unique_id"
CATEGORY = "product_category_name"
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
