"""Entity definitions of the marketplace landing layer.

Every business column of a landing table is a string exactly as it arrived;
``_loaded_at`` is the timestamp of the load batch that delivered the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LOAD_STAMP = "_loaded_at"


@dataclass(frozen=True)
class Entity:
    """A raw entity: its landing table name, business columns and declared key."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]

    def string_schema(self, with_load_stamp: bool = False) -> T.StructType:
        """All-string schema of the business columns (and optionally the load stamp)."""
        names = self.columns + ((LOAD_STAMP,) if with_load_stamp else ())
        return T.StructType([T.StructField(c, T.StringType(), True) for c in names])


CUSTOMERS = Entity(
    "customers",
    ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    ("customer_id",),
)
ORDERS = Entity(
    "order_headers",
    (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    ("order_id",),
)
ORDER_ITEMS = Entity(
    "order_items",
    ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
    ("order_id", "order_item_id"),
)
ORDER_PAYMENTS = Entity(
    "order_payments",
    ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    ("order_id", "payment_sequential"),
)
ORDER_REVIEWS = Entity(
    "order_reviews",
    (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    ("review_id",),
)
PRODUCTS = Entity(
    "products",
    (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    ("product_id",),
)
SELLERS = Entity(
    "sellers",
    ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    ("seller_id",),
)
GEOLOCATION = Entity(
    "geolocation",
    (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    ("geolocation_zip_code_prefix",),
)
CATEGORY_TRANSLATION = Entity(
    "category_translation",
    ("product_category_name", "product_category_name_english"),
    ("product_category_name",),
)

ENTITIES: tuple[Entity, ...] = (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)
ENTITY_BY_NAME = {e.name: e for e in ENTITIES}

# The eight landing tables that carry a load stamp (the translation lookup does not).
STAMPED_TABLES: tuple[str, ...] = tuple(e.name for e in ENTITIES if e is not CATEGORY_TRANSLATION)

# Parent-child relationships between landing tables: (child, column, parent, column).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
)

# The 27 Brazilian federative unit codes accepted as customer and seller states.
STATE_CODES: tuple[str, ...] = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

# Sentiment labels in report order.
SENTIMENT_LABELS: tuple[str, ...] = ("positive", "neutral", "negative")
