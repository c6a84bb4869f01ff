"""Data-quality audits: the marketplace's declared constraints, checked over whole tables.

The operational store that exports these tables declares the rules but never
enforced them, so the raw tables break them.  Each audit returns one row per violation; the ingest job uses the
same per-row rule arrays to quarantine rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import group_positions
from marketlens.functions.text import fold
from marketlens.sources.tables import Marketplace

# Columns declared NOT NULL.
REQUIRED = {
    "accounts": ("user_id", "username", "name", "surname", "email", "balance"),
    "shops": ("user_id", "tax_number", "business_name"),
    "listings": ("product_id", "product_price", "product_name", "product_stock", "creation_date",
                 "last_update_date", "seller_id"),
    "order_lines": ("order_id", "order_status", "order_amount", "order_address", "buyer_id", "product_id"),
    "reviews": ("review_id", "user_id", "product_id", "post_date"),
    "complaints": ("report_id", "reporting_user_id", "report_date"),
}
# Longest allowed text, in characters.
LENGTHS = {
    "accounts": {"username": 255, "name": 255, "surname": 255, "email": 255,
                 "contact_info_address": 255, "contact_info_phone_no": 20},
    "shops": {"tax_number": 255, "business_address": 255, "business_name": 255},
    "listings": {"product_name": 255, "product_type": 100, "product_brand": 100, "product_size": 50},
    "order_lines": {"order_address": 255, "card_number": 255},
}
# Enumerated domains, exact spelling.
GENDERS = ("male", "female", "unisex adult", "unisex kid", "boy", "girl", "unisex")
ORDER_STATUSES = ("SELECTED", "PAYMENT", "ORDERED", "SHIPPED", "FINALIZED", "RETURNED",
                  "RETURN_FINALIZED", "RETURN_REJECTED", "REJECTED")
PAYMENT_METHODS = ("BALANCE", "CARD")
REPORT_REASONS = ("inappropriate", "false_information", "spam", "other")
ENUMS = {
    "listings": {"product_gender": GENDERS},
    "order_lines": {"order_status": ORDER_STATUSES, "payment_method": PAYMENT_METHODS},
    "complaints": {"report_reason": REPORT_REASONS},
}
# Inclusive numeric ranges; None is unbounded.
RANGES = {
    "accounts": {"balance": (0, None)},
    "listings": {"product_stock": (0, None)},
    "reviews": {"star_count": (1, 5)},
}
VALUE_TABLES = ("accounts", "shops", "listings", "order_lines", "reviews", "complaints")

# (child table, foreign key column, parent table); the parent key is PARENT_KEYS[parent].
REFERENCES = (
    ("shops", "user_id", "accounts"),
    ("shoppers", "user_id", "accounts"),
    ("order_lines", "buyer_id", "accounts"),
    ("reviews", "user_id", "accounts"),
    ("favorites", "user_id", "accounts"),
    ("complaints", "reporting_user_id", "accounts"),
    ("complaints", "reported_user_id", "accounts"),
    ("listings", "seller_id", "shops"),
    ("photos", "product_id", "listings"),
    ("order_lines", "product_id", "listings"),
    ("reviews", "product_id", "listings"),
    ("favorites", "product_id", "listings"),
    ("complaints", "reported_product_id", "listings"),
)
PARENT_KEYS = {"accounts": "user_id", "shops": "user_id", "listings": "product_id"}

# (table, column label, value expression builder) of each uniqueness rule.
UNIQUE_KEYS = (
    ("accounts", "user_id"), ("accounts", "username"), ("accounts", "email"),
    ("shops", "user_id"), ("shops", "tax_number"), ("shoppers", "user_id"),
    ("listings", "product_id"), ("photos", "image_id"), ("order_lines", "order_id"),
    ("reviews", "review_id"), ("favorites", "user_id,product_id"), ("complaints", "report_id"),
    ("saved_reports", "system_report_id"),
)
_TEXT_KEYS = {("accounts", "username"), ("accounts", "email"), ("shops", "tax_number")}


def row_key(table: str, df: DataFrame) -> Column:
    """The row's key as text: its first column, or 'user_id,product_id' for favorites."""
    if table == "favorites":
        return F.concat_ws(",", F.col("user_id").cast("string"), F.col("product_id").cast("string"))
    return F.col(df.columns[0]).cast("string")


def value_rules(table: str) -> Column:
    """Array of the value rules the row breaks, as 'column:rule'; a null passes all but required."""
    checks: list[Column] = []
    for c in REQUIRED.get(table, ()):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"{c}:required")))
    for c, limit in LENGTHS.get(table, {}).items():
        checks.append(F.when(F.length(c) > limit, F.lit(f"{c}:length")))
    for c, domain in ENUMS.get(table, {}).items():
        checks.append(F.when(~F.col(c).isin(*domain), F.lit(f"{c}:enum")))
    for c, (lo, hi) in RANGES.get(table, {}).items():
        broken = F.lit(False)
        if lo is not None:
            broken = broken | (F.col(c) < lo)
        if hi is not None:
            broken = broken | (F.col(c) > hi)
        checks.append(F.when(broken, F.lit(f"{c}:range")))
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*checks))


def references_of(table: str) -> list[tuple[str, str]]:
    """The foreign keys of a table, each with the table it refers to."""
    return [(fk, parent) for child, fk, parent in REFERENCES if child == table]


def _held_keys(table: str, named: bool = False) -> Column:
    """All foreign keys of a row as an array of (parent table, id), if ``named`` also with the column."""
    return F.array(*[
        F.struct(F.lit(parent).alias("parent"), F.col(fk).alias("missing_id"), *([F.lit(fk).alias("column_name")] if named else []))
        for fk, parent in references_of(table)])


def missing_keys(m: Marketplace, tables: Sequence[str]) -> DataFrame:
    """Distinct ``(parent, missing_id)`` that rows of ``tables`` refer to and no parent row has.

    Each table is read once for all its references, and one join checks them
    all.  Keys are made distinct before, so a value that very many rows hold is
    one row by then.
    """
    held = _union([m.table(t).select(F.explode(_held_keys(t)).alias("_k")).select("_k.*") for t in tables])
    parents = sorted({parent for t in tables for _, parent in references_of(t)})
    known = _union([m.table(p).select(F.lit(p).alias("parent"), F.col(PARENT_KEYS[p]).alias("missing_id")) for p in parents])
    return held.where(F.col("missing_id").isNotNull()).distinct().join(known, ["parent", "missing_id"], "left_anti")


def with_reference_flags(m: Marketplace, table: str, df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Flag the rows of ``df`` whose foreign keys name no parent; one rule Column per reference."""
    rules = []
    references = references_of(table)
    missing = missing_keys(m, [table]).checkpoint() if references else None
    for i, (fk, parent) in enumerate(references):
        flag, key = f"_missing_{i}", f"_missing_key_{i}"
        own = missing.where(F.col("parent") == parent).select(F.col("missing_id").alias(key), F.lit(True).alias(flag))
        df = df.join(own, df[fk] == own[key], "left").drop(key)
        rules.append(F.when(F.col(flag).isNotNull(), F.lit(f"{fk}:reference")))
    return df, rules


def annotate(m: Marketplace, table: str) -> DataFrame:
    """The table's rows with ``_rules``: every value and reference rule each row breaks."""
    df = m.table(table)
    flagged, ref_rules = with_reference_flags(m, table, df)
    rules = value_rules(table)
    if ref_rules:
        rules = F.concat(rules, F.array_compact(F.array(*ref_rules)))
    return flagged.withColumn("_rules", rules).select(*df.columns, "_rules")


def check_values(m: Marketplace, tables=VALUE_TABLES) -> DataFrame:
    """One row per row and broken value rule: table_name, rule, row_key."""
    parts = []
    for t in tables:
        df = m.table(t)
        parts.append(df.select(
            F.lit(t).alias("table_name"), F.explode(value_rules(t)).alias("rule"),
            row_key(t, df).alias("row_key"),
        ))
    return _union(parts)


def check_references(m: Marketplace) -> DataFrame:
    """One row per row and dangling foreign key: table_name, column_name, row_key, missing_id.

    The missing keys of all tables are found first; then one pass over each
    table picks out the rows that hold one.
    """
    tables = list(dict.fromkeys(child for child, _, _ in REFERENCES))
    missing = missing_keys(m, tables).checkpoint()
    rows = _union([m.table(t).select(F.lit(t).alias("table_name"), row_key(t, m.table(t)).alias("row_key"),
                                     F.explode(_held_keys(t, named=True)).alias("_k")) for t in tables])
    rows = rows.select("table_name", "_k.column_name", "row_key", "_k.parent", "_k.missing_id").where(F.col("missing_id").isNotNull())
    return rows.join(missing, ["parent", "missing_id"], "left_semi").select("table_name", "column_name", "row_key", "missing_id")


def check_unique(m: Marketplace) -> DataFrame:
    """Key values held by two or more rows, text compared without case or trailing spaces."""
    parts = []
    for table, column in UNIQUE_KEYS:
        df = m.table(table)
        if column == "user_id,product_id":
            value = F.when(F.col("user_id").isNotNull() & F.col("product_id").isNotNull(),
                           row_key("favorites", df))
        elif (table, column) in _TEXT_KEYS:
            value = fold(column)
        else:
            value = F.col(column).cast("string")
        parts.append(df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                               value.alias("value")))
    stacked = _union(parts).where(F.col("value").isNotNull())
    return stacked.groupBy("table_name", "column_name", "value").agg(
        F.count("*").alias("rows")
    ).where(F.col("rows") > 1)


def check_role_overlap(m: Marketplace) -> DataFrame:
    """Users who are both buyer and seller."""
    return m.shoppers.select("user_id").intersect(m.shops.select("user_id"))


def check_photo_cap(m: Marketplace, cap: int = 5) -> DataFrame:
    """Pictures beyond a product's ``cap``-th, numbered in image id order.

    Only products over the cap are numbered; counting first keeps the
    numbering off the bulk of the table.
    """
    ids = m.photos.select("product_id", "image_id")
    over = ids.groupBy("product_id").count().where(F.col("count") > cap).select("product_id")
    numbered = group_positions(ids.join(over, "product_id", "left_semi"), ["product_id"], ["image_id"])
    return numbered.where(F.col("position") > cap).select("product_id", "image_id", F.col("position").cast("int").alias("position"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
