"""Declared warehouse schemas and table loading.

The warehouse has twelve tables. Schemas follow the warehouse DDL; money and
rates are decimals of the declared precision, timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_DDL = {
    "customers": (
        "customer_id BIGINT, registration_date DATE, customer_segment STRING, "
        "acquisition_channel STRING, geographic_region STRING, account_status STRING, "
        "preferred_contact_method STRING"),
    "account_status_history": (
        "status_id BIGINT, customer_id BIGINT, status STRING, status_date DATE, "
        "reason STRING, changed_by_user_id BIGINT"),
    "customer_orders": (
        "order_id STRING, customer_id BIGINT, order_date DATE, order_value DECIMAL(10,2), "
        "order_status STRING, payment_method STRING, shipping_method STRING, "
        "discount_applied DECIMAL(8,2), promotion_id BIGINT"),
    "order_items": (
        "order_item_id STRING, order_id STRING, product_id BIGINT, quantity BIGINT, "
        "unit_price DECIMAL(8,2), discount_rate DECIMAL(5,4)"),
    "products": (
        "product_id BIGINT, category STRING, subcategory STRING, brand STRING, "
        "price_tier STRING, seasonality_flag BOOLEAN, base_price DECIMAL(8,2), created_date DATE"),
    "product_pricing": (
        "pricing_id BIGINT, product_id BIGINT, effective_date DATE, price DECIMAL(8,2), "
        "pricing_strategy STRING, end_date DATE"),
    "promotions": (
        "promotion_id BIGINT, promotion_name STRING, discount_percentage DECIMAL(5,4), "
        "start_date DATE, end_date DATE, promotion_type STRING"),
    "order_returns": (
        "return_id STRING, order_id STRING, return_date DATE, return_reason STRING, "
        "refund_amount DECIMAL(8,2)"),
    "website_sessions": (
        "session_id STRING, customer_id BIGINT, session_start TIMESTAMP, "
        "session_duration_minutes BIGINT, pages_viewed BIGINT, device_type STRING, "
        "referrer_source STRING"),
    "product_views": (
        "view_id STRING, customer_id BIGINT, product_id BIGINT, view_timestamp TIMESTAMP, "
        "session_id STRING"),
    "email_campaigns": (
        "campaign_record_id STRING, campaign_id STRING, customer_id BIGINT, sent_date DATE, "
        "opened_date TIMESTAMP, clicked_date TIMESTAMP, unsubscribed_date TIMESTAMP, "
        "campaign_type STRING, promotion_id BIGINT"),
    "purchases": (
        "purchase_id BIGINT, customer_id BIGINT, purchase_date TIMESTAMP, purchase_amount DOUBLE, "
        "is_eco_product INT, sustainability_score DOUBLE, customer_name STRING"),
}

# Each table's date or time column: the column stored tables are partitioned by.
PARTITION_COLUMN = {
    "customers": "registration_date",
    "account_status_history": "status_date",
    "customer_orders": "order_date",
    "order_items": None,
    "products": None,
    "product_pricing": "effective_date",
    "promotions": "start_date",
    "order_returns": "return_date",
    "website_sessions": "session_start",
    "product_views": "view_timestamp",
    "email_campaigns": "sent_date",
    "purchases": "purchase_date",
}

# Column defaults for optional columns absent from an input.
COLUMN_DEFAULTS = {
    ("customer_orders", "discount_applied"): "0.00",
    ("order_items", "discount_rate"): "0.0000",
}

# Older loads used short names for some tables; they resolve to the DDL names.
ALIASES = {
    "orders": "customer_orders",
    "returns": "order_returns",
    "sessions": "website_sessions",
    "views": "product_views",
}

TABLES = tuple(_DDL)


def canonical(name: str) -> str:
    return ALIASES.get(name, name)


def schema(name: str) -> T.StructType:
    """Declared schema of a warehouse table."""
    return T._parse_datatype_string(_DDL[canonical(name)])


def ddl(name: str) -> str:
    return _DDL[canonical(name)]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{canonical(name)}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table stored as Parquet under ``root``.

    Pins the session to UTC first: all date and timestamp arithmetic assumes it.
    """
    from custlytics.session import apply_settings

    apply_settings(spark)
    return spark.read.parquet(table_path(root, name))


class Warehouse:
    """Lazy access to the warehouse tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def get(self, name: str, default=None) -> DataFrame | None:
        """The table, or ``default`` when it cannot be read."""
        from pyspark.errors import AnalysisException

        try:
            return self[name]
        except AnalysisException:
            return default

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
