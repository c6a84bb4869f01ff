"""Declared column types of the marketplace tables.

Every table is read with its declared schema, never with inference, so that a
file with a drifted type fails loudly instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# balances add up payments, so they outgrow the range of a price
BALANCE = T.DecimalType(18, 2)

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


ACCOUNTS = _struct(
    ("user_id", _L), ("username", _S), ("name", _S), ("surname", _S), ("email", _S),
    ("is_blocked", _B), ("balance", BALANCE), ("contact_info_address", _S),
    ("contact_info_phone_no", _S),
)
SHOPS = _struct(
    ("user_id", _L), ("tax_number", _S), ("business_address", _S), ("business_name", _S),
    ("is_verified", _B), ("bio", _S),
)
SHOPPERS = _struct(("user_id", _L))
LISTINGS = _struct(
    ("product_id", _L), ("product_price", MONEY), ("product_name", _S), ("product_stock", _I),
    ("product_type", _S), ("product_description", _S), ("product_gender", _S),
    ("product_brand", _S), ("product_size", _S), ("creation_date", _TS),
    ("last_update_date", _TS), ("fav_count", _I), ("seller_id", _L), ("is_deleted", _B),
)
PHOTOS = _struct(("image_id", _L), ("product_id", _L), ("image_data", T.BinaryType()))
ORDER_LINES = _struct(
    ("order_id", _L), ("order_status", _S), ("order_amount", _I), ("order_date", _D),
    ("order_address", _S), ("payment_method", _S), ("card_number", _S), ("arrival_date", _D),
    ("shipping_date", _D), ("finalized_date", _D), ("return_date", _D),
    ("return_finalized_date", _D), ("buyer_id", _L), ("product_id", _L),
)
REVIEWS = _struct(
    ("review_id", _L), ("user_id", _L), ("product_id", _L), ("review_content", _S),
    ("star_count", _I), ("post_date", _TS),
)
FAVORITES = _struct(("user_id", _L), ("product_id", _L), ("favorite_date", _TS))
COMPLAINTS = _struct(
    ("report_id", _L), ("reporting_user_id", _L), ("report_date", _TS), ("description", _S),
    ("reported_user_id", _L), ("reported_product_id", _L), ("report_reason", _S),
)
SAVED_REPORTS = _struct(
    ("system_report_id", _L), ("admin_id", _L), ("report_name", _S), ("report_date", _TS),
    ("report_details", _S), ("report_file", _S),
)
ORDER_ACTIONS = _struct(
    ("event_id", _L), ("ts", _TS), ("order_id", _L), ("actor_id", _L), ("action", _S),
)
WALLET_EVENTS = _struct(
    ("event_id", _L), ("ts", _TS), ("user_id", _L), ("kind", _S), ("amount", MONEY),
)

TABLES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "shops": SHOPS,
    "shoppers": SHOPPERS,
    "listings": LISTINGS,
    "photos": PHOTOS,
    "order_lines": ORDER_LINES,
    "reviews": REVIEWS,
    "favorites": FAVORITES,
    "complaints": COMPLAINTS,
    "saved_reports": SAVED_REPORTS,
    "order_actions": ORDER_ACTIONS,
    "wallet_events": WALLET_EVENTS,
}

# Change feeds.  Two kinds of request share each of the first three, told apart by ``feed``.
FEEDS: dict[str, T.StructType] = {
    "account_changes": _struct(
        ("event_id", _L), ("ts", _TS), ("feed", _S), ("role", _S), ("user_id", _L), ("username", _S), ("name", _S), ("surname", _S),
        ("email", _S), ("business_name", _S), ("tax_number", _S), ("contact_info_address", _S), ("contact_info_phone_no", _S),
        ("business_address", _S), ("bio", _S)),
    "listing_changes": _struct(
        ("event_id", _L), ("ts", _TS), ("feed", _S), ("actor_id", _L), ("product_id", _L), ("product_name", _S), ("product_price", MONEY),
        ("product_stock", _I), ("product_description", _S), ("product_type", _S), ("product_gender", _S), ("product_brand", _S),
        ("product_size", _S), ("files", T.ArrayType(_struct(("file_name", _S), ("image_data", T.BinaryType()))))),
    "feedback_changes": _struct(
        ("event_id", _L), ("ts", _TS), ("feed", _S), ("user_id", _L), ("product_id", _L), ("kind", _S), ("review_id", _L),
        ("review_content", _S), ("star_count", _I)),
    "cart_changes": _struct(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("kind", _S), ("order_id", _L), ("product_id", _L), ("order_amount", _I)),
}

# Declared column defaults, used when rows are appended without them.
DEFAULTS: dict[str, dict[str, object]] = {
    "accounts": {"is_blocked": False, "balance": 0},
    "shops": {"is_verified": False},
    "listings": {"fav_count": 0, "is_deleted": False, "product_gender": "unisex adult"},
}

# The first column of each table is its key; favorites is keyed by the pair.
KEYS: dict[str, tuple[str, ...]] = {
    "accounts": ("user_id",),
    "shops": ("user_id",),
    "shoppers": ("user_id",),
    "listings": ("product_id",),
    "photos": ("image_id",),
    "order_lines": ("order_id",),
    "reviews": ("review_id",),
    "favorites": ("user_id", "product_id"),
    "complaints": ("report_id",),
    "saved_reports": ("system_report_id",),
    "order_actions": ("event_id",),
    "wallet_events": ("event_id",),
}
