"""Staging models: typed, lightly cleaned copies of the raw tables.

Each model keeps every input row (nothing is deduplicated or dropped),
trims only the columns named, types text loudly, and stamps one build time
``dwh_loaded_at``.  Key, NOT NULL and length rules are declared next to each
model in :data:`CONTRACTS` and enforced before the table is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import long_or_fail, money_or_fail, optional_long, optional_timestamp, timestamp_or_fail
from ..functions.text import blank_to_null, trim_spaces
from ..operators.contracts import TableContract

LOADED_AT = "dwh_loaded_at"
UNCLASSIFIED = "unclassified"

# Declared text limits (characters) of the staged tables.
ID_LENGTH = 32
ZIP_LENGTH = 5
STATE_LENGTH = 2
CITY_LENGTH = 64
STATUS_LENGTH = 16
CATEGORY_LENGTH = 64

CONTRACTS: dict[str, TableContract] = {
    "stg_customers": TableContract(
        "stg_customers", ("customer_id",),
        max_length={"customer_id": ID_LENGTH, "customer_unique_id": ID_LENGTH,
                    "customer_zip_code_prefix": ZIP_LENGTH, "customer_city": CITY_LENGTH,
                    "customer_state": STATE_LENGTH}),
    "stg_sellers": TableContract(
        "stg_sellers", ("seller_id",),
        max_length={"seller_id": ID_LENGTH, "seller_zip_code_prefix": ZIP_LENGTH,
                    "seller_city": CITY_LENGTH, "seller_state": STATE_LENGTH}),
    "stg_orders": TableContract(
        "stg_orders", ("order_id",), not_null=("order_status",),
        max_length={"order_id": ID_LENGTH, "customer_id": ID_LENGTH, "order_status": STATUS_LENGTH}),
    "stg_order_items": TableContract(
        "stg_order_items", ("order_id", "order_item_id"),
        max_length={"order_id": ID_LENGTH, "product_id": ID_LENGTH, "seller_id": ID_LENGTH}),
    "stg_products": TableContract(
        "stg_products", ("product_id",), not_null=("product_category_name",),
        max_length={"product_id": ID_LENGTH, "product_category_name": CATEGORY_LENGTH}),
    "stg_product_category_translation": TableContract(
        "stg_product_category_translation", ("product_category_name",),
        not_null=("product_category_name",), blind_key=True,
        max_length={"product_category_name": CATEGORY_LENGTH,
                    "product_category_name_english": CATEGORY_LENGTH}),
}


def stage_customers(customers: DataFrame, loaded_at: Column) -> DataFrame:
    """Customer instances: city and state trimmed; IDs and zip copied unchanged."""
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        trim_spaces("customer_city").alias("customer_city"),
        trim_spaces("customer_state").alias("customer_state"),
        loaded_at.alias(LOADED_AT),
    )


def stage_sellers(sellers: DataFrame, loaded_at: Column) -> DataFrame:
    """Sellers: city and state trimmed; ID and zip copied unchanged."""
    return sellers.select(
        "seller_id", "seller_zip_code_prefix",
        trim_spaces("seller_city").alias("seller_city"),
        trim_spaces("seller_state").alias("seller_state"),
        loaded_at.alias(LOADED_AT),
    )


def stage_orders(headers: DataFrame, loaded_at: Column) -> DataFrame:
    """Order headers: status trimmed (case kept) and five lifecycle timestamps parsed.

    Approval, carrier and delivery times not reached yet are '' and become
    NULL; purchase and estimate have no guard, so a blank there fails.
    """
    return headers.select(
        "order_id", "customer_id",
        trim_spaces("order_status").alias("order_status"),
        timestamp_or_fail("order_purchase_timestamp", "order_purchase_timestamp").alias("order_purchase_timestamp"),
        optional_timestamp("order_approved_at", "order_approved_at").alias("order_approved_at"),
        optional_timestamp("order_delivered_carrier_date", "order_delivered_carrier_date")
        .alias("order_delivered_carrier_date"),
        optional_timestamp("order_delivered_customer_date", "order_delivered_customer_date")
        .alias("order_delivered_customer_date"),
        timestamp_or_fail("order_estimated_delivery_date", "order_estimated_delivery_date")
        .alias("order_estimated_delivery_date"),
        loaded_at.alias(LOADED_AT),
    )


def stage_order_items(items: DataFrame, loaded_at: Column) -> DataFrame:
    """Order lines: line number, shipping limit, price and freight typed with no blank guard."""
    return items.select(
        "order_id",
        long_or_fail("order_item_id", "order_item_id").alias("order_item_id"),
        "product_id", "seller_id",
        timestamp_or_fail("shipping_limit_date", "shipping_limit_date").alias("shipping_limit_date"),
        money_or_fail("price", "price").alias("price"),
        money_or_fail("freight_value", "freight_value").alias("freight_value"),
        loaded_at.alias(LOADED_AT),
    )


_PRODUCT_MEASURES = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)


def stage_products(products: DataFrame, loaded_at: Column) -> DataFrame:
    """Products: blank or NULL category becomes 'unclassified'; measures typed, blanks NULL."""
    category = F.coalesce(blank_to_null("product_category_name"), F.lit(UNCLASSIFIED))
    return products.select(
        "product_id",
        category.alias("product_category_name"),
        *[optional_long(src, src).alias(dst) for src, dst in _PRODUCT_MEASURES],
        loaded_at.alias(LOADED_AT),
    )


def stage_category_translation(names: DataFrame, loaded_at: Column) -> DataFrame:
    """Category translation with both names trimmed."""
    return names.select(
        trim_spaces("product_category_name").alias("product_category_name"),
        trim_spaces("product_category_name_english").alias("product_category_name_english"),
        loaded_at.alias(LOADED_AT),
    )
