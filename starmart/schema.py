"""Schemas of the staging table, the star tables and the marts."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "money": T.DecimalType(10, 2),
    "rating": T.DecimalType(3, 2),
    "double": T.DoubleType(),
}

# The 50 staging columns in source (CSV) order with their types.
STAGING_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("customer_first_name", "string"),
    ("customer_last_name", "string"),
    ("customer_age", "int"),
    ("customer_email", "string"),
    ("customer_country", "string"),
    ("customer_postal_code", "string"),
    ("customer_pet_type", "string"),
    ("customer_pet_name", "string"),
    ("customer_pet_breed", "string"),
    ("seller_first_name", "string"),
    ("seller_last_name", "string"),
    ("seller_email", "string"),
    ("seller_country", "string"),
    ("seller_postal_code", "string"),
    ("product_name", "string"),
    ("product_category", "string"),
    ("product_price", "money"),
    ("product_quantity", "int"),
    ("sale_date", "date"),
    ("sale_customer_id", "bigint"),
    ("sale_seller_id", "bigint"),
    ("sale_product_id", "bigint"),
    ("sale_quantity", "int"),
    ("sale_total_price", "money"),
    ("store_name", "string"),
    ("store_location", "string"),
    ("store_city", "string"),
    ("store_state", "string"),
    ("store_country", "string"),
    ("store_phone", "string"),
    ("store_email", "string"),
    ("pet_category", "string"),
    ("product_weight", "money"),
    ("product_color", "string"),
    ("product_size", "string"),
    ("product_brand", "string"),
    ("product_material", "string"),
    ("product_description", "string"),
    ("product_rating", "rating"),
    ("product_reviews", "int"),
    ("product_release_date", "date"),
    ("product_expiry_date", "date"),
    ("supplier_name", "string"),
    ("supplier_contact", "string"),
    ("supplier_email", "string"),
    ("supplier_phone", "string"),
    ("supplier_address", "string"),
    ("supplier_city", "string"),
    ("supplier_country", "string"),
]

STAGING_NAMES = [name for name, _ in STAGING_COLUMNS]
STAGING_KINDS = dict(STAGING_COLUMNS)


def spark_type(kind: str) -> T.DataType:
    return _TYPES[kind]


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(k), True) for n, k in columns])


STAGING_SCHEMA = struct(STAGING_COLUMNS)

# Store and supplier have no source id: the seven attributes together identify one.
STORE_ATTRS = [
    "store_name", "store_location", "store_city", "store_state",
    "store_country", "store_phone", "store_email",
]
SUPPLIER_ATTRS = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

# Dimensions keyed by a source id: (staging id column, output key, attributes kept).
CUSTOMER_ATTRS = [
    "customer_first_name", "customer_last_name", "customer_age",
    "customer_email", "customer_country", "customer_postal_code",
]
PET_ATTRS = ["customer_pet_type", "customer_pet_name", "customer_pet_breed", "pet_category"]
SELLER_ATTRS = [
    "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code",
]
PRODUCT_ATTRS = [
    "product_name", "product_category", "product_price",
    "product_brand", "product_rating", "product_reviews",
]

FACT_COLUMNS = [
    ("sale_id", "bigint"), ("date_id", "bigint"), ("customer_id", "bigint"),
    ("seller_id", "bigint"), ("product_id", "bigint"), ("store_id", "bigint"),
    ("supplier_id", "bigint"), ("sale_quantity", "int"), ("sale_total_price", "money"),
]

# Star tables and their primary keys.
STAR_KEYS = {
    "fact_sales": "sale_id",
    "dim_date": "date_id",
    "dim_customers": "customer_id",
    "dim_pets": "customer_id",
    "dim_sellers": "seller_id",
    "dim_stores": "store_id",
    "dim_products": "product_id",
    "dim_suppliers": "supplier_id",
}

# Marts and the key each one is stored sorted by.
MART_SORT_KEYS = {
    "sales_products": ["product_id"],
    "sales_customers": ["customer_id"],
    "sales_time": ["year_num", "month_num"],
    "sales_stores": ["store_id"],
    "sales_suppliers": ["supplier_id"],
    "product_quality": ["product_id"],
}

MART_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "sales_products": [
        ("product_id", "bigint"), ("product_name", "string"), ("product_category", "string"),
        ("total_revenue", "double"), ("total_quantity", "bigint"),
        ("avg_rating", "double"), ("total_reviews", "double"),
    ],
    "sales_customers": [
        ("customer_id", "bigint"), ("customer_first_name", "string"),
        ("customer_last_name", "string"), ("customer_country", "string"),
        ("total_spent", "double"), ("avg_check", "double"),
    ],
    "sales_time": [
        ("year_num", "int"), ("month_num", "int"), ("total_revenue", "double"),
        ("total_orders", "bigint"), ("avg_order_value", "double"),
    ],
    "sales_stores": [
        ("store_id", "bigint"), ("store_name", "string"), ("store_city", "string"),
        ("store_country", "string"), ("total_revenue", "double"), ("avg_check", "double"),
    ],
    "sales_suppliers": [
        ("supplier_id", "bigint"), ("supplier_name", "string"), ("supplier_country", "string"),
        ("total_revenue", "double"), ("total_quantity_sold", "bigint"),
    ],
    "product_quality": [
        ("product_id", "bigint"), ("product_name", "string"), ("avg_rating", "double"),
        ("total_reviews", "double"), ("total_quantity_sold", "bigint"), ("total_revenue", "double"),
    ],
}
