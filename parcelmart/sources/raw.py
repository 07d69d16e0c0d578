"""Raw landing layer: the nine all-text source tables and how to read them.

Every raw column is a nullable string, exactly as the extracts deliver it;
typing is the staging jobs' work.  Schemas are declared, never inferred.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .versions import VersionedTable

# Column names of each raw table, in extract file order ("lenght" is the
# source system's own spelling).
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_headers": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
        "freight_value",
    ),
    "customers": (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "products": (
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm",
    ),
    "category_names": ("product_category_name", "product_category_name_english"),
    "order_payments": (
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ),
    "order_reviews": (
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ),
    "geolocation": (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
        "geolocation_state",
    ),
}

# The eight strictly formatted extracts, and the multi-line review extract.
STRICT_TABLES = (
    "order_headers", "order_items", "customers", "sellers", "products", "category_names",
    "order_payments", "geolocation",
)
REVIEW_TABLE = "order_reviews"
RAW_TABLES = tuple(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    """All-string schema of a raw table, in file order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


class RawTables:
    """Named access to raw tables as DataFrames.

    ``frames`` maps a table name to its DataFrame; use :meth:`from_parquet`
    for a folder of ``<table>.parquet`` files, or :meth:`from_layer` for a
    landed raw layer.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 loader=None):
        self.spark = spark
        self._frames = dict(frames or {})
        self._loader = loader

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if self._loader is None:
                raise KeyError(table)
            self._frames[table] = self._loader(table)
        return self._frames[table]

    def names(self) -> Iterable[str]:
        return RAW_COLUMNS.keys()

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "RawTables":
        """Tables stored as ``{folder}/{table}.parquet`` with the raw all-string schema."""
        folder = folder.rstrip("/")

        def load(table: str) -> DataFrame:
            return spark.read.schema(raw_schema(table)).parquet(f"{folder}/{table}.parquet")

        return cls(spark, loader=load)

    @classmethod
    def from_layer(cls, spark: SparkSession, layer_path: str) -> "RawTables":
        """Tables landed by :mod:`parcelmart.sources.landing` under ``layer_path/<table>``."""
        layer_path = layer_path.rstrip("/")

        def load(table: str) -> DataFrame:
            return VersionedTable(spark, f"{layer_path}/{table}").read()

        return cls(spark, loader=load)
