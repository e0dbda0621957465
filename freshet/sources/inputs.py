"""Raw input tables of the e-commerce project, read as Spark DataFrames.

Each raw table is one Parquet dataset named after the table inside a folder
(``<folder>/<name>.parquet``).  Reads only declare the location; Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns every event-log table carries, in order.
EVENT_COLUMNS = ["event_id", "user_id", "event_name", "event_timestamp", "product_id", "amount", "event_date"]
# Customer dimension columns, in order.
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "phone", "country", "signup_date", "updated_at"]
# Sale-line columns, in order.
SALE_COLUMNS = ["sale_id", "customer_id", "sale_date", "product_id", "quantity", "unit_price",
                "total_amount", "created_at", "updated_at"]
# Product catalog columns, in order.
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price", "stock_quantity", "is_active", "last_updated"]


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The raw table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
