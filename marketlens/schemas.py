"""Fixed schemas of the nine raw marketplace tables.

Each raw table is bound to its schema *by position*: the n-th column of the
stored table takes the n-th field's name and type, whatever the stored header
says.  Money is ``decimal(18,2)`` so sums are exact, times are timestamps
without time zone, and the review score is a number parsed from text.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Logical table name -> fixed schema.  The third element marks fields declared
# non-nullable; the typed readers keep them nullable and report violations.
CUSTOMERS = _schema(
    ("customer_id", S, False),
    ("customer_unique_id", S, True),
    ("customer_zip_code_prefix", S, True),
    ("customer_city", S, True),
    ("customer_state", S, True),
)
GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S, True),
    ("geolocation_lat", D, True),
    ("geolocation_lng", D, True),
    ("geolocation_city", S, True),
    ("geolocation_state", S, True),
)
ITEMS = _schema(
    ("order_id", S, False),
    ("order_item_id", S, True),
    ("product_id", S, True),
    ("seller_id", S, True),
    ("shipping_limit_date", TS, True),
    ("price", MONEY, True),
    ("freight_value", MONEY, True),
)
PAYMENTS = _schema(
    ("order_id", S, False),
    ("payment_sequential", I, True),
    ("payment_type", S, True),
    ("payment_installments", I, True),
    ("payment_value", MONEY, True),
)
REVIEWS = _schema(
    ("review_id", S, True),
    ("order_id", S, True),
    ("review_score", D, True),
    ("review_comment_title", S, True),
    ("review_comment_message", S, True),
    ("review_creation_date", TS, True),
    ("review_answer_timestamp", TS, True),
)
ORDERS = _schema(
    ("order_id", S, False),
    ("customer_id", S, True),
    ("order_status", S, True),
    ("order_purchase_timestamp", TS, True),
    ("order_approved_at", TS, True),
    ("order_delivered_carrier_date", TS, True),
    ("order_delivered_customer_date", TS, True),
    ("order_estimated_delivery_date", TS, True),
)
PRODUCTS = _schema(
    ("product_id", S, True),
    ("product_category_name", S, True),
    ("product_name_lenght", I, True),
    ("product_description_lenght", I, True),
    ("product_photos_qty", I, True),
    ("product_weight_g", I, True),
    ("product_length_cm", I, True),
    ("product_height_cm", I, True),
    ("product_width_cm", I, True),
)
SELLERS = _schema(
    ("seller_id", S, True),
    ("seller_zip_code_prefix", S, True),
    ("seller_city", S, True),
    ("seller_state", S, True),
)
TRANSLATIONS = _schema(
    ("product_category_name", S, True),
    ("product_category_name_english", S, True),
)

# The review score arrives as text; everything else arrives with its fixed type.
STORED_REVIEWS = T.StructType([T.StructField(f.name, S if f.name == "review_score" else f.dataType, f.nullable)
                               for f in REVIEWS.fields])

SCHEMAS: dict[str, T.StructType] = {
    "orders": ORDERS,
    "customers": CUSTOMERS,
    "items": ITEMS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "geolocation": GEOLOCATION,
    "reviews": REVIEWS,
    "payments": PAYMENTS,
    "translations": TRANSLATIONS,
}

# Logical table name -> schema of the table as the export stores it.
STORED_SCHEMAS: dict[str, T.StructType] = {**SCHEMAS, "reviews": STORED_REVIEWS}

# Logical table name -> name of the table in the shop platform's nightly export.
EXPORT_NAMES: dict[str, str] = {
    "orders": "shop_orders",
    "customers": "shop_customers",
    "items": "order_items",
    "sellers": "shop_sellers",
    "products": "shop_products",
    "geolocation": "geo_points",
    "reviews": "order_reviews",
    "payments": "order_payments",
    "translations": "category_names",
}

# Product measures that the imputers fill.
PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def required_fields(table: str) -> list[str]:
    """Fields the fixed schema of ``table`` declares non-nullable."""
    return [f.name for f in SCHEMAS[table].fields if not f.nullable]
