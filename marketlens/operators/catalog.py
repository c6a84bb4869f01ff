"""Catalog views: thumbnails, ratings, product cards, facets, search and paging.

Review statistics and thumbnails are aggregated per product before they are
joined to listings, so each join sees at most one row per product.  Image
bytes are never carried through a join; only ``image_id`` and sizes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import rating, whole_stars
from marketlens.functions.ranking import group_positions
from marketlens.functions.text import fold, like_contains
from marketlens.sources.tables import Marketplace

SORT_KEYS = {
    "name": lambda: fold("product_name"),
    "price": lambda: F.col("product_price"),
    "stock": lambda: F.col("product_stock"),
    "date": lambda: F.col("creation_date"),
}


def live(listings: DataFrame) -> DataFrame:
    """Listings not soft-deleted; a null flag is not live."""
    return listings.where(F.col("is_deleted") == F.lit(False))


def first_photos(m: Marketplace) -> DataFrame:
    """Each product's picture with the lowest image id, and its byte size."""
    first = m.photos.groupBy("product_id").agg(
        F.min(F.struct("image_id", F.length("image_data").alias("image_size"))).alias("f")
    )
    return first.select("product_id", F.col("f.image_id").alias("image_id"),
                        F.col("f.image_size").alias("image_size"))


def _first_image_ids(m: Marketplace) -> DataFrame:
    return m.photos.groupBy("product_id").agg(F.min("image_id").alias("first_image_id"))


def review_stats(reviews: DataFrame, key: str = "product_id") -> DataFrame:
    """Per key: the star sum and count of non-null stars, and all reviews."""
    return reviews.groupBy(key).agg(
        F.sum("star_count").alias("_star_sum"),
        F.count("star_count").alias("_star_n"),
        F.count("*").alias("_reviews"),
    )


def _with_rating(df: DataFrame) -> DataFrame:
    return df.withColumn("average_rating", rating("_star_sum", "_star_n")).withColumn(
        "total_reviews", F.coalesce(F.col("_reviews"), F.lit(0)).cast("bigint")
    ).drop("_star_sum", "_star_n", "_reviews")


def product_ratings(m: Marketplace) -> DataFrame:
    """Average stars to one decimal, review count and whole stars per listing."""
    rated = _with_rating(m.listings.select("product_id").join(review_stats(m.reviews), "product_id", "left"))
    return rated.withColumn("stars", whole_stars("average_rating"))


def shop_ratings(m: Marketplace, seller_id: int | None = None) -> DataFrame:
    """Per shop, the mean over all reviews of all its listings, and their count."""
    per_product = review_stats(m.reviews).join(
        m.listings.select("product_id", "seller_id"), "product_id"
    )
    per_shop = per_product.groupBy("seller_id").agg(
        F.sum("_star_sum").alias("_star_sum"), F.sum("_star_n").alias("_star_n"),
        F.sum("_reviews").alias("_reviews"),
    )
    shops = m.shops if seller_id is None else m.shops.where(F.col("user_id") == seller_id)
    out = shops.select(F.col("user_id").alias("seller_id"), "business_name", "is_verified").join(
        per_shop, "seller_id", "left"
    )
    return _with_rating(out.withColumn("_star_n", F.coalesce("_star_n", F.lit(0))))


def _cards(m: Marketplace, listings: DataFrame, only_these: bool = False) -> DataFrame:
    """Listings with thumbnail id, shop name and rating.

    With ``only_these`` the photos and reviews are first narrowed to the given
    listings (a semi join against a small set, such as one page), so nothing is
    aggregated for products that are not shown.
    """
    shops = m.shops.select(F.col("user_id").alias("seller_id"), "business_name")
    photos, reviews = m.photos, m.reviews
    if only_these:
        ids = listings.select("product_id")
        photos = photos.join(ids, "product_id", "left_semi")
        reviews = reviews.join(ids, "product_id", "left_semi")
    thumbs = photos.groupBy("product_id").agg(F.min("image_id").alias("first_image_id"))
    return _with_rating(
        listings.join(thumbs, "product_id", "left")
        .join(shops, "seller_id", "left")
        .join(review_stats(reviews), "product_id", "left")
    )


def product_cards(m: Marketplace) -> DataFrame:
    """One card per live listing: fields, thumbnail id, shop name and rating."""
    return _cards(m, live(m.listings)).select(
        "product_id", "product_name", "product_price", "product_stock", "product_type",
        "first_image_id", "business_name", "average_rating", "total_reviews",
    )


def product_overview(m: Marketplace) -> DataFrame:
    """One row per listing, deleted or not, with thumbnail, rating and shop."""
    return _cards(m, m.listings).select(
        "product_id", "product_name", "product_price", "is_deleted", "seller_id",
        "business_name", "first_image_id", "average_rating", "total_reviews",
    )


def product_details(m: Marketplace) -> DataFrame:
    """Each listing that has a shop, with the shop's name and verified flag."""
    shops = m.shops.select(F.col("user_id").alias("seller_id"), "business_name", "is_verified")
    return m.listings.join(shops, "seller_id").select(
        "product_id", "product_name", "is_deleted", "product_price", "product_description",
        "product_stock", "business_name", "is_verified", "seller_id",
    )


def seller_inventory(m: Marketplace) -> DataFrame:
    """Product details plus the thumbnail id, deleted listings included."""
    return product_details(m).join(_first_image_ids(m), "product_id", "left")


def seller_storefront(m: Marketplace, seller_id: int | None = None, include_deleted: bool = True) -> DataFrame:
    """Each shop's listings with thumbnail and rating."""
    listings = m.listings if include_deleted else live(m.listings)
    if seller_id is not None:
        listings = listings.where(F.col("seller_id") == seller_id)
    listings = listings.join(m.shops.select(F.col("user_id").alias("seller_id")), "seller_id", "left_semi")
    rated = _with_rating(
        listings.join(_first_image_ids(m), "product_id", "left")
        .join(review_stats(m.reviews), "product_id", "left")
    )
    return rated.select(
        "seller_id", "product_id", "product_name", "product_price", "is_deleted",
        "first_image_id", "average_rating", "total_reviews",
    )


def review_details(m: Marketplace) -> DataFrame:
    """Each review with its author's username and first name."""
    return m.reviews.join(m.accounts.select("user_id", "username", "name"), "user_id").select(
        "review_id", "star_count", "review_content", "post_date", "username", "name"
    )


def review_feed(m: Marketplace, product_id: int | None = None) -> DataFrame:
    """Each product's reviews, newest first, numbered from 1."""
    reviews = m.reviews if product_id is None else m.reviews.where(F.col("product_id") == product_id)
    authored = reviews.join(m.accounts.select("user_id", "username"), "user_id")
    numbered = group_positions(
        authored, ["product_id"], [F.col("post_date").desc(), F.col("review_id").asc()]
    )
    return numbered.select(
        "product_id", F.col("position").cast("int").alias("position"), "review_id", "username", "star_count", "review_content",
        "post_date",
    )


def catalog_facets(m: Marketplace, include_deleted: bool = False) -> DataFrame:
    """Distinct type, gender, brand and size values, folded, as (facet, value) in one scan."""
    listings = m.listings if include_deleted else live(m.listings)
    pairs = listings.select(F.explode(F.array(
        F.struct(F.lit("type").alias("facet"), F.col("product_type").alias("value")),
        F.struct(F.lit("gender").alias("facet"), F.col("product_gender").alias("value")),
        F.struct(F.lit("brand").alias("facet"), F.col("product_brand").alias("value")),
        F.struct(F.lit("size").alias("facet"), F.col("product_size").alias("value")),
    )).alias("p")).select("p.facet", "p.value")
    return pairs.groupBy("facet", fold("value").alias("_v")).agg(
        F.min("value").alias("value")
    ).select("facet", "value")


def filter_catalog(
    m: Marketplace, product_type: str | None = None, gender: str | None = None,
    brand: str | None = None, size: str | None = None, shop: str | None = None,
    min_price=None, max_price=None, listings: DataFrame | None = None,
) -> DataFrame:
    """Live listings matching every given equality (without case) and the price band."""
    df = live(m.listings) if listings is None else listings
    for column, value in (("product_type", product_type), ("product_gender", gender),
                          ("product_brand", brand), ("product_size", size)):
        if value not in (None, "", "all"):
            df = df.where(fold(column) == fold(F.lit(value)))
    if min_price is not None:
        df = df.where(F.col("product_price") >= F.lit(min_price))
    if max_price is not None:
        df = df.where(F.col("product_price") <= F.lit(max_price))
    if shop not in (None, "", "all"):
        shops = m.shops.where(fold("business_name") == fold(F.lit(shop))).select(
            F.col("user_id").alias("seller_id")
        )
        df = df.join(shops, "seller_id", "left_semi")
    return df


def search_catalog(m: Marketplace, text: str | None, listings: DataFrame | None = None) -> DataFrame:
    """Live listings whose name contains ``text`` ignoring case; % and _ are wildcards."""
    df = live(m.listings) if listings is None else listings
    if text:
        df = df.where(like_contains("product_name", text))
    return df


def catalog_gallery(m: Marketplace, sort: str | None = None, descending: bool = False, **filters) -> DataFrame:
    """Live listings with shop name, one row per picture (one row if none).

    With ``sort`` the rows come ordered by that key, then product and image id.
    """
    listings = filter_catalog(m, **filters)
    shops = m.shops.select(F.col("user_id").alias("seller_id"), "business_name")
    rows = listings.join(m.photos.select("product_id", "image_id"), "product_id", "left").join(
        shops, "seller_id", "left"
    )
    if sort is not None:
        key = SORT_KEYS[sort]()
        rows = rows.orderBy(key.desc() if descending else key.asc(), "product_id", "image_id")
    return rows.select(
        "product_id", "image_id", "product_name", "product_price", "business_name"
    )


def catalog_page(
    m: Marketplace, text: str | None = None, sort: str = "name", descending: bool = False,
    page: int = 1, per_page: int = 9, **filters,
) -> DataFrame:
    """One page of product cards with the match count and the page count.

    Only the page's rows are enriched with shop, thumbnail and rating: the
    sort is a top-k over the matches, and the count is one aggregate.
    """
    if sort not in SORT_KEYS:
        raise ValueError(f"unknown sort key {sort!r}; expected one of {sorted(SORT_KEYS)}")
    matches = search_catalog(m, text, filter_catalog(m, **filters))
    key = SORT_KEYS[sort]()
    ordered = matches.orderBy(key.desc() if descending else key.asc(), F.col("product_id").asc())
    picked = ordered.offset((page - 1) * per_page).limit(per_page) if page > 1 else ordered.limit(per_page)
    total = matches.select(F.count("*")).scalar()
    page_ids = picked.select("product_id", "product_name", "product_price", "seller_id")
    cards = _cards(m, page_ids, only_these=True).select(
        "product_id", "product_name", "product_price", "business_name", "first_image_id",
        "average_rating", "total_reviews",
    )
    return cards.withColumn("total_products", total).withColumn(
        "total_pages",
        ((F.col("total_products") + F.lit(per_page - 1)) / F.lit(per_page)).cast("bigint"),
    )


def entity_directory(m: Marketplace, kind: str | None = None) -> DataFrame:
    """Id and name of every user, shop and product (deleted products included)."""
    parts = {
        "user": m.accounts.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                                  F.col("username").alias("name")),
        "seller": m.shops.select(F.lit("seller").alias("kind"), F.col("user_id").alias("id"),
                                 F.col("business_name").alias("name")),
        "product": m.listings.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"),
                                     F.col("product_name").alias("name")),
    }
    chosen = [parts[kind]] if kind else list(parts.values())
    out = chosen[0]
    for df in chosen[1:]:
        out = out.unionByName(df)
    return out


def favorite_products(m: Marketplace, user_id: int | None = None) -> DataFrame:
    """Each user's favourites with shop name, one row per picture, deleted listings included."""
    favs = m.favorites if user_id is None else m.favorites.where(F.col("user_id") == user_id)
    shops = m.shops.select(F.col("user_id").alias("seller_id"), "business_name")
    listed = favs.join(
        m.listings.select("product_id", "product_name", "product_price", "seller_id"), "product_id"
    ).join(shops, "seller_id")
    return listed.join(m.photos.select("product_id", "image_id"), "product_id", "left").select(
        "user_id", "product_id", "image_id", "product_name", "product_price", "business_name",
        "favorite_date",
    )


def flag_favorites(m: Marketplace, pairs: DataFrame) -> DataFrame:
    """Add ``is_favorite`` to (user_id, product_id) pairs."""
    marked = m.favorites.select("user_id", "product_id").distinct().withColumn("_fav", F.lit(True))
    return pairs.join(marked, ["user_id", "product_id"], "left").select(
        "user_id", "product_id", F.coalesce("_fav", F.lit(False)).alias("is_favorite")
    )


def active_shops(m: Marketplace) -> DataFrame:
    """Distinct business names (folded) of shops with a live listing."""
    sellers = live(m.listings).select(F.col("seller_id").alias("user_id"))
    shops = m.shops.join(sellers, "user_id", "left_semi")
    return shops.groupBy(fold("business_name").alias("_k")).agg(
        F.min("business_name").alias("business_name")
    ).select("business_name")


def export_photos_frame(m: Marketplace) -> DataFrame:
    """Per product with photos, its pictures as lower-case hex strings in image id order."""
    grouped = m.photos.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("image_id", F.lower(F.hex("image_data")).alias("hex")))).alias("p")
    )
    return grouped.select("product_id", F.transform("p", lambda x: x["hex"]).alias("images"))
