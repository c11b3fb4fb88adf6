"""Declared schemas of the shop's raw feeds.

Every reader passes one of these to Spark instead of inferring a schema, so a
feed that drifts fails loudly or yields nulls rather than silently changing
column types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(12, 2)
TOTAL = DecimalType(14, 2)
RATE = DecimalType(4, 2)

WEB_EVENTS = _schema(
    ("event_id", LongType()),
    ("visitor_id", StringType()),
    ("shopper_id", LongType()),
    ("event_ts", TimestampType()),
    ("received_ts", TimestampType()),
    ("event_type", StringType()),
    ("page_url", StringType()),
    ("referrer", StringType()),
    ("utm_source", StringType()),
    ("utm_medium", StringType()),
    ("utm_campaign", StringType()),
    ("product_id", LongType()),
    ("order_id", LongType()),
    ("search_query", StringType()),
    ("device", StringType()),
    ("props", StringType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("order_code", StringType()),
    ("shopper_id", LongType()),
    ("order_ts", TimestampType()),
    ("status", StringType()),
    ("channel", StringType()),
    ("payment_method", StringType()),
    ("currency", StringType()),
    ("ship_province_code", StringType()),
    ("voucher_code", StringType()),
    ("ship_fee", MONEY),
    ("order_total", TOTAL),
    ("updated_at", TimestampType()),
    ("source_lsn", LongType()),
)

ORDER_LINES = _schema(
    ("order_id", LongType()),
    ("line_no", IntegerType()),
    ("product_id", LongType()),
    ("qty", IntegerType()),
    ("unit_price", MONEY),
    ("discount_amount", MONEY),
    ("tax_rate", RATE),
    ("line_status", StringType()),
    ("updated_at", TimestampType()),
    ("source_lsn", LongType()),
)

SHOPPERS = _schema(
    ("shopper_id", LongType()),
    ("email", StringType()),
    ("full_name", StringType()),
    ("phone", StringType()),
    ("birth_date", DateType()),
    ("gender", StringType()),
    ("province_code", StringType()),
    ("signup_ts", TimestampType()),
    ("signup_channel", StringType()),
    ("tier", StringType()),
    ("marketing_opt_in", BooleanType()),
)

PROFILE_UPDATES = _schema(
    ("update_id", LongType()),
    ("shopper_id", LongType()),
    ("op", StringType()),
    ("changed_at", TimestampType()),
    ("ingested_at", TimestampType()),
    ("email", StringType()),
    ("province_code", StringType()),
    ("tier", StringType()),
    ("marketing_opt_in", BooleanType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("sku", StringType()),
    ("product_name", StringType()),
    ("brand", StringType()),
    ("category_path", StringType()),
    ("list_price", MONEY),
    ("unit_cost", MONEY),
    ("launched_on", DateType()),
    ("is_active", BooleanType()),
    ("attributes", StringType()),
)

PRICE_CHANGES = _schema(
    ("change_id", LongType()),
    ("product_id", LongType()),
    ("effective_ts", TimestampType()),
    ("list_price", MONEY),
    ("sale_price", MONEY),
    ("reason", StringType()),
)

PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("order_id", LongType()),
    ("attempt_ts", TimestampType()),
    ("method", StringType()),
    ("amount", TOTAL),
    ("currency", StringType()),
    ("outcome", StringType()),
    ("card_country", StringType()),
    ("ip_country", StringType()),
    ("device_fp", StringType()),
    ("chargeback", BooleanType()),
)

INSTALLMENT_PAYMENTS = _schema(
    ("charge_id", LongType()),
    ("order_id", LongType()),
    ("installment_no", IntegerType()),
    ("attempt_ts", TimestampType()),
    ("method", StringType()),
    ("amount", TOTAL),
    ("currency", StringType()),
    ("outcome", StringType()),
    ("card_country", StringType()),
    ("ip_country", StringType()),
    ("device_fp", StringType()),
    ("chargeback", BooleanType()),
)

SHIPMENTS = _schema(
    ("shipment_id", LongType()),
    ("order_id", LongType()),
    ("carrier", StringType()),
    ("warehouse_code", StringType()),
    ("shipped_ts", TimestampType()),
    ("delivered_ts", TimestampType()),
    ("status", StringType()),
    ("ship_province_code", StringType()),
    ("weight_grams", IntegerType()),
)

PROVINCES = _schema(
    ("province_code", StringType()),
    ("province_name", StringType()),
    ("area", StringType()),
    ("is_city", BooleanType()),
    ("population_k", IntegerType()),
)

FX_RATES = _schema(
    ("rate_date", DateType()),
    ("currency", StringType()),
    ("vnd_per_unit", TOTAL),
    ("source", StringType()),
    ("published_at", TimestampType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "web_events": WEB_EVENTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "shoppers": SHOPPERS,
    "profile_updates": PROFILE_UPDATES,
    "products": PRODUCTS,
    "price_changes": PRICE_CHANGES,
    "payments": PAYMENTS,
    "installment_payments": INSTALLMENT_PAYMENTS,
    "shipments": SHIPMENTS,
    "provinces": PROVINCES,
    "fx_rates": FX_RATES,
}
