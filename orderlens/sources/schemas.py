"""Declared schemas of the nine raw order tables.

Each table is read against these columns and types; extra columns pass through,
but a missing or retyped declared column is schema drift and is rejected.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _L),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "sellers": _schema(
        ("seller_id", _L),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "products": _schema(
        ("product_id", _L),
        ("product_category_name", _S),
        ("product_name_length", _I),
        ("product_description_length", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "category_names": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
    "order_headers": _schema(
        ("order_id", _L),
        ("customer_id", _L),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _schema(
        ("order_id", _L),
        ("order_item_id", _I),
        ("product_id", _L),
        ("seller_id", _L),
        ("shipping_limit_date", _TS),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "payments": _schema(
        ("order_id", _L),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _L),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    "order_status_log": _schema(
        ("order_id", _L),
        ("order_status", _S),
        ("status_time", _TS),
        ("source_system", _S),
        ("received_at", _TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


class SchemaDriftError(ValueError):
    """A table lacks a declared column or stores it with another type."""


def schema_drift(table: str, actual: T.StructType) -> list[str]:
    """Describe every declared column of ``table`` that ``actual`` lacks or retypes."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in TABLE_SCHEMAS[table].fields:
        if field.name not in have:
            problems.append(f"{table}.{field.name} is missing")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{table}.{field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems
