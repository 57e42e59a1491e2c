"""Declared input schemas, one per source table.

Reading with a declared schema (instead of inferring one) keeps column
types stable across files and formats, and lets the scan prune to the
columns an operator actually uses.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    BooleanType,
)

# The column types used by the declared schemas, by their DDL names.
_TYPES: dict[str, type[DataType]] = {
    "STRING": StringType,
    "BIGINT": LongType,
    "INT": IntegerType,
    "DOUBLE": DoubleType,
    "DATE": DateType,
    "TIMESTAMP_NTZ": TimestampNTZType,
    "BOOLEAN": BooleanType,
}

_DDL = {
    "shop_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
        "order_delivered_carrier_date TIMESTAMP_NTZ, "
        "order_delivered_customer_date TIMESTAMP_NTZ, "
        "order_estimated_delivery_date TIMESTAMP_NTZ"
    ),
    "order_items": (
        "order_id STRING, order_item_id BIGINT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP_NTZ, price DOUBLE, freight_value DOUBLE"
    ),
    "order_reviews": (
        "review_id STRING, order_id STRING, review_score BIGINT, "
        "review_comment_title STRING, review_comment_message STRING, "
        "review_creation_date TIMESTAMP_NTZ, review_answer_timestamp TIMESTAMP_NTZ"
    ),
    "order_payments": (
        "order_id STRING, payment_sequential BIGINT, payment_type STRING, "
        "payment_installments BIGINT, payment_value DOUBLE"
    ),
    "sellers": (
        "seller_id STRING, seller_zip_code_prefix STRING, seller_city STRING, "
        "seller_state STRING"
    ),
    "product_catalog": (
        "product_id STRING, product_category_name STRING, product_weight_g DOUBLE, "
        "product_length_cm DOUBLE, product_height_cm DOUBLE, product_width_cm DOUBLE, "
        "reorder_point BIGINT, safety_stock BIGINT, max_stock BIGINT"
    ),
    "category_translation": (
        "product_category_name STRING, product_category_name_english STRING"
    ),
    "retail_prices": (
        "product_id STRING, product_category_name STRING, month_year STRING, qty BIGINT, "
        "total_price DOUBLE, freight_price DOUBLE, unit_price DOUBLE, "
        "product_weight_g BIGINT, product_score DOUBLE, customers BIGINT, weekday BIGINT, "
        "weekend BIGINT, holiday BIGINT, month BIGINT, year BIGINT, volume BIGINT, "
        "comp_1 DOUBLE, ps1 DOUBLE, fp1 DOUBLE, comp_2 DOUBLE, ps2 DOUBLE, fp2 DOUBLE, "
        "comp_3 DOUBLE, ps3 DOUBLE, fp3 DOUBLE, lag_price DOUBLE"
    ),
    "store_demand_daily": (
        "date DATE, store_id STRING, product_id STRING, category STRING, region STRING, "
        "inventory_level BIGINT, units_sold BIGINT, units_ordered BIGINT, price DOUBLE, "
        "discount BIGINT, weather_condition STRING, promotion BIGINT, "
        "competitor_pricing DOUBLE, seasonality STRING, epidemic BIGINT, demand BIGINT"
    ),
    "warehouse_locations": (
        "location_id STRING, zone STRING, aisle STRING, rack STRING, shelf STRING, "
        "bin STRING, is_active BIGINT"
    ),
    "warehouse_layout": "warehouse STRING, zone STRING, aisle_count BIGINT, rack_count BIGINT",
    "inventory_levels": (
        "inventory_id BIGINT, product_id STRING, location_id STRING, qty_on_hand BIGINT, "
        "qty_allocated BIGINT, last_updated TIMESTAMP_NTZ"
    ),
    "inventory_transactions": (
        "transaction_id BIGINT, product_id STRING, from_location_id STRING, "
        "to_location_id STRING, qty_changed BIGINT, transaction_type STRING, "
        "transaction_timestamp TIMESTAMP_NTZ"
    ),
}

TABLES = tuple(_DDL)


def struct_of(ddl: str) -> StructType:
    """A ``StructType`` from a flat "name TYPE, ..." column list.

    Built without a Spark session, so schemas can be module constants.
    """
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()](), True))
    return StructType(fields)


def schema_of(table: str) -> StructType:
    """The declared ``StructType`` of a source table."""
    try:
        return struct_of(_DDL[table])
    except KeyError:
        raise KeyError(f"unknown source table {table!r}; known: {', '.join(TABLES)}") from None
