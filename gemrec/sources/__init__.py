"""Input tables (declared schemas, readers) and Parquet sinks."""

from gemrec.sources.sinks import save_customer_recs, save_id_map, save_product_features, save_table
from gemrec.sources.tables import (
    CATALOGUE_SCHEMA,
    INDEX_COLUMN,
    ORDERS_SCHEMA,
    REQUESTS_SCHEMA,
    MissingColumnError,
    conform,
    drop_index_column,
    read_catalogue,
    read_orders,
    read_requests,
    read_table,
    table_path,
)

__all__ = [
    "CATALOGUE_SCHEMA",
    "INDEX_COLUMN",
    "ORDERS_SCHEMA",
    "REQUESTS_SCHEMA",
    "MissingColumnError",
    "conform",
    "drop_index_column",
    "read_catalogue",
    "read_orders",
    "read_requests",
    "read_table",
    "save_customer_recs",
    "save_id_map",
    "save_product_features",
    "save_table",
    "table_path",
]
