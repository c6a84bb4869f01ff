"""Every shop at once: its own saved reports, and a scorecard for verification decisions.

Facts are summed per product before they meet the listings, so a hot product
is a few rows by then.  The best rows of each shop are picked with a row number
that a filter bounds: Spark then keeps no more than that many per shop in each
task before it shuffles, however many listings a shop has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.measures import rating
from marketlens.functions.status import COMPLETED
from marketlens.functions.text import fold
from marketlens.operators.catalog import review_stats
from marketlens.operators.reports import warning_counts
from marketlens.operators.sales import REVENUE, completed_lines
from marketlens.operators.tables import append_rows
from marketlens.sources.tables import Marketplace

# report -> names and types of key, label and value in the saved JSON
SELLER_REPORTS = {
    "popular_categories": (("product_type", "string"), None, ("total_revenue", "string")),
    "most_popular_products": (("product_id", "bigint"), ("product_name", "string"), ("sales_count", "bigint")),
    "popular_products_by_review": (("product_id", "bigint"), ("product_name", "string"), ("reviews_count", "bigint")),
    "popular_products_by_favorited": (("product_id", "bigint"), ("product_name", "string"), ("favorites_count", "bigint")),
    "sales_over_time_by_revenue": (("order_date", "string"), None, ("total_revenue", "string")),
    "sales_over_time_by_amount": (("order_date", "string"), None, ("total_sales", "bigint")),
    "products_with_highest_lowest_orders": (("product_id", "bigint"), ("product_name", "string"), ("total_sales", "bigint")),
}


def _rows(df: DataFrame, report: str, key: str | Column, label: str | Column, value: str | Column, *order: Column) -> DataFrame:
    """Candidate rows of one report; ``order`` is up to two ascending sort keys, a number and then an id or a text."""
    number, *rest = order
    key, label, value = (F.col(c) if isinstance(c, str) else c for c in (key, label, value))
    return df.select(
        "user_id", F.lit(report).alias("report_name"), key.cast("string").alias("key"), label.cast("string").alias("label"),
        value.cast(REVENUE).alias("value"), number.cast(REVENUE).alias("_first"),
        (rest[0] if rest else F.lit(None)).alias("_then"))


def seller_report_rows(m: Marketplace, limit: int = 10, min_price=0, max_price=999_999) -> DataFrame:
    """The rows of seven report types for every shop, each ranked within its shop.

    Returns ``user_id`` (the shop's), ``report_name``, ``position``, ``key``
    (a product id, category or date), ``label`` and ``value``.  Sales over time
    keep the earliest days.  The price band holds for categories, reviews and
    favourites.  Of the most and the least sold product the most sold comes first.
    """
    shops = m.shops.select("user_id")
    owned = m.listings.withColumnRenamed("seller_id", "user_id").join(shops, "user_id", "left_semi").select(
        "user_id", "product_id", "product_name", "product_type", "product_price",
        F.col("product_price").between(min_price, max_price).alias("_in_band"))

    # one pass over the sales gives products, categories and days
    sold = completed_lines(m).groupBy("product_id", "order_date").agg(F.sum("order_amount").alias("units")).join(owned, "product_id")
    sold = sold.withColumn("revenue", F.col("units").cast("decimal(20,0)") * F.col("product_price")).withColumn("_type", fold("product_type"))
    sums = sold.groupingSets(
        [[F.col("user_id"), F.col("product_id")], [F.col("user_id"), F.col("_type")], [F.col("user_id"), F.col("order_date")]],
        "user_id", "product_id", "_type", "order_date",
    ).agg(F.grouping("product_id").alias("_no_product"), F.grouping("_type").alias("_no_type"), F.grouping("order_date").alias("_no_date"),
          F.min("product_name").alias("product_name"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
          F.min(F.when(F.col("_in_band"), F.col("product_type"))).alias("label"),
          F.sum(F.when(F.col("_in_band"), F.col("revenue"))).alias("_band_revenue"))
    products = sums.where("_no_product = 0")
    categories = sums.where("_no_type = 0 and _band_revenue is not null")
    days = sums.where("_no_date = 0").withColumn("_day", F.coalesce(F.unix_date("order_date"), F.lit(-(2**31))))  # no date comes first

    none, by_id, sizes = F.lit(None), F.lpad(F.col("product_id").cast("string"), 20, "0"), F.col("units")
    listed = owned.where("_in_band")
    reviewed = m.reviews.groupBy("product_id").agg(F.count("*").alias("n")).join(listed, "product_id")
    liked = m.favorites.groupBy("product_id").agg(F.count("*").alias("n")).join(listed, "product_id")
    candidates = [
        _rows(categories, "popular_categories", "label", "label", "_band_revenue", -F.col("_band_revenue"), F.col("label")),
        _rows(products, "most_popular_products", "product_id", "product_name", "units", -sizes, by_id),
        _rows(reviewed, "popular_products_by_review", "product_id", "product_name", "n", -F.col("n"), by_id),
        _rows(liked, "popular_products_by_favorited", "product_id", "product_name", "n", -F.col("n"), by_id),
        _rows(days, "sales_over_time_by_revenue", "order_date", none, "revenue", F.col("_day")),
        _rows(days, "sales_over_time_by_amount", "order_date", none, "units", F.col("_day")),
    ]
    ranked = candidates[0]
    for rows in candidates[1:]:
        ranked = ranked.unionByName(rows)
    place = F.row_number().over(Window.partitionBy("user_id", "report_name").orderBy("_first", F.col("_then").asc_nulls_first()))
    ranked = ranked.withColumn("position", place).where(F.col("position") <= limit).drop("_first", "_then")

    def extreme(sign: int) -> Column:
        return F.min(F.struct((sign * sizes).alias("k"), "product_id", "product_name", "units"))

    both = products.groupBy("user_id").agg(F.array(extreme(-1), extreme(1)).alias("_both")).select(
        "user_id", F.posexplode("_both").alias("_at", "p"))
    both = both.select("user_id", F.lit("products_with_highest_lowest_orders").alias("report_name"), F.col("p.product_id").cast("string").alias("key"),
                       F.col("p.product_name").alias("label"), F.col("p.units").cast(REVENUE).alias("value"), (F.col("_at") + 1).alias("position"))
    return ranked.unionByName(both).select("user_id", "report_name", "position", "key", "label", "value")


def _json_row() -> Column:
    """A report row as a JSON object with the field names of its report and the shop's ``user_id``."""
    out = None
    for report, (key, label, value) in SELLER_REPORTS.items():
        named = {"key": key, "label": label, "value": value}
        fields = [F.col(column).cast(kind[1]).alias(kind[0]) for column, kind in named.items() if kind]
        row = F.to_json(F.struct(*fields, "user_id"), {"ignoreNullFields": "false"})
        out = F.when(F.col("report_name") == report, row) if out is None else out.when(F.col("report_name") == report, row)
    return out


def save_seller_reports(m: Marketplace, rows: DataFrame, admin_id: int, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Save each shop's reports, one JSON value per shop and type.

    Returns the whole new ``saved_reports`` and the rows added to it.  A shop
    without a result for a type gets no report of that type.
    """
    placed = F.sort_array(F.collect_list(F.struct("position", _json_row().alias("row"))))  # at most the limit of a report
    listed = rows.groupBy("user_id", "report_name").agg(F.transform(placed, lambda r: r["row"]).alias("_rows"))
    extremes = F.col("report_name") == "products_with_highest_lowest_orders"
    saved = listed.select(
        "user_id", F.lit(admin_id).alias("admin_id"), "report_name", F.lit(as_of).cast("timestamp_ntz").alias("report_date"),
        F.format_string("Report Type: %s\nseller: %s\n", "report_name", "user_id").alias("report_details"),
        F.when(extremes, F.format_string('{"highest": %s, "lowest": %s}', F.col("_rows")[0], F.get("_rows", F.lit(1)))).otherwise(
            F.concat(F.lit("["), F.array_join("_rows", ", "), F.lit("]"))).alias("report_file"))
    return append_rows(m.saved_reports, saved, "system_report_id", ["user_id", "report_name"], "saved_reports")


_COUNTS = ("live_listings", "units", "revenue", "returned_lines", "rejected_lines", "_star_sum", "_star_n", "_reviews", "complaints", "warnings")


def _facts(df: DataFrame, key: str, **values: Column | str) -> DataFrame:
    """``df`` in the common shape of all facts: a key, and a zero for whatever it does not count."""
    zero = {name: F.lit(0) for name in _COUNTS}
    given = {name: F.col(v) if isinstance(v, str) else v for name, v in values.items()}
    return df.select(key, *[F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(name) for name, c in (zero | given).items()])


def seller_scorecards(m: Marketplace) -> DataFrame:
    """Listings, sales, returns, rejections, rating, complaints and warnings of every shop.

    A complaint that names both a shop and one of its listings counts once.
    Sales are at current prices.  What a shop has none of is 0.
    """
    def when(*statuses: str) -> Column:
        return F.col("order_status").isin(*statuses)

    lines = m.order_lines.groupBy("product_id").agg(
        F.sum(F.when(when(*COMPLETED), F.col("order_amount"))).alias("units"),
        F.count_if(when("RETURNED", "RETURN_FINALIZED", "RETURN_REJECTED")).alias("returned"), F.count_if(when("REJECTED")).alias("rejected"))
    per_product = _facts(lines, "product_id", units="units", returned_lines="returned", rejected_lines="rejected").unionByName(
        _facts(review_stats(m.reviews), "product_id", _star_sum="_star_sum", _star_n="_star_n", _reviews="_reviews"))
    owners = m.listings.select("product_id", F.col("seller_id"), "product_price")
    per_product = per_product.join(owners, "product_id").withColumn("revenue", (F.col("units") * F.col("product_price")).cast("decimal(38,2)"))

    # complaints about the same pair are one row before they meet the listings
    about = m.complaints.groupBy("reported_user_id", F.col("reported_product_id").alias("product_id")).agg(F.count("*").alias("n"))
    named = about.join(owners, "product_id", "left").select(
        "n", F.explode(F.array_distinct(F.array("reported_user_id", "seller_id"))).alias("_named"))
    stacked = per_product.select("seller_id", *_COUNTS).unionByName(
        _facts(m.listings, "seller_id", live_listings=F.when(~F.col("is_deleted"), 1))).unionByName(
        _facts(named.withColumnRenamed("_named", "seller_id"), "seller_id", complaints="n")).unionByName(
        _facts(warning_counts(m).withColumnRenamed("user_id", "seller_id"), "seller_id", warnings="warnings"))
    totals = stacked.groupBy("seller_id").agg(*[F.sum(name).alias(name) for name in _COUNTS])
    card = m.shops.select(F.col("user_id").alias("seller_id")).join(totals, "seller_id", "left").fillna(0)
    return card.select(
        "seller_id", *[F.col(c).cast("bigint") for c in ("live_listings", "units")], F.col("revenue").cast(REVENUE),
        *[F.col(c).cast("bigint") for c in ("returned_lines", "rejected_lines")],
        rating(F.col("_star_sum").cast("bigint"), F.col("_star_n").cast("bigint")).alias("average_rating"),
        F.col("_reviews").cast("bigint").alias("total_reviews"), *[F.col(c).cast("bigint") for c in ("complaints", "warnings")])
