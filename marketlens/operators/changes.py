"""Bulk upserts: sign-ups, profile edits, listings with pictures, reviews and favourites.

Each job takes a DataFrame of changes with ``event_id`` and ``ts`` and returns
one outcome row per change (``accepted`` and a ``reason`` when refused) plus
the new tables.  Inputs are never modified, and an event that arrives twice
counts once.  "Earliest claim wins" and "last
edit wins" are aggregates (``min``/``max_by`` over (ts, event_id)) joined back,
so a key claimed by very many rows is still decided by partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import group_positions
from marketlens.functions.text import fold
from marketlens.operators.tables import append_rows, new_ids, once, with_defaults
from marketlens.sources.photos import PICTURE_EXTENSIONS, UPLOAD_CAP
from marketlens.sources.tables import Marketplace

MAX_PICTURES = 5
ORDER = ["ts", "event_id"]


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def _first_reason(*rules: tuple[Column, str]) -> Column:
    out = None
    for cond, reason in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _earliest_claims(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Per folded key value, the (ts, event_id) of the earliest row claiming it."""
    claims = df.where(key.isNotNull()).select(key.alias("_k"), F.struct(*ORDER).alias("_at"))
    return claims.groupBy("_k").agg(F.min("_at").alias(name))


def _settle_claims(contenders: DataFrame) -> DataFrame:
    """``(ts, event_id, _claim)``: null for changes that get all they claim, else what an earlier one took.

    ``contenders`` has ``_u``, ``_e`` and ``_t``, null where a change claims nothing.  In each round those that come first for all their values are accepted, and
    those that want one of these values are refused.  The rest go on.
    """
    claims = {"_u": "username", "_e": "email", "_t": "tax number"}
    left = contenders.select(*ORDER, *claims).distinct().checkpoint()
    settled = []
    while settled == [] or not left.isEmpty():
        ranked = left
        for key in claims:
            first = _earliest_claims(left, F.col(key), f"_f{key}").withColumnRenamed("_k", key)
            ranked = ranked.join(first, key, "left")
        is_first = [F.col(key).isNull() | (F.col(f"_f{key}") == F.struct(*ORDER)) for key in claims]
        won = ranked.where(is_first[0] & is_first[1] & is_first[2]).select(*ORDER, *claims).checkpoint()
        rest = left.join(won, list(ORDER), "left_anti")
        for key in claims:
            rest = rest.join(won.select(key, F.lit(True).alias(f"_w{key}")).where(F.col(key).isNotNull()).distinct(), key, "left")
        rest = rest.withColumn("_claim", _first_reason(
            *[(F.col(f"_w{key}").isNotNull(), f"{name} claimed earlier in batch") for key, name in claims.items()]
        )).checkpoint()
        settled += [won.select(*ORDER, F.lit(None).cast("string").alias("_claim")),
                    rest.where(F.col("_claim").isNotNull()).select(*ORDER, "_claim")]
        left = rest.where(F.col("_claim").isNull()).select(*ORDER, *claims)
    return reduce(DataFrame.unionByName, settled)


def register_accounts(m: Marketplace, signups: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Register buyers and sellers in bulk.

    ``signups``: event_id, ts, role ('buyer' or 'seller'), username, name,
    surname, email, and for sellers business_name and tax_number.  A sign-up
    needs every field; its username and email (and a seller's tax number) must
    be free, compared without case or trailing spaces, both among existing
    accounts and within the batch, where the earliest claim wins.  Only an
    accepted sign-up holds what it claims.  Accepted
    sign-ups get user ids after the current largest, a zero balance and a
    buyer or seller row.
    """
    s = once(signups).withColumn("_u", fold("username")).withColumn("_e", fold("email")).withColumn(
        "_t", F.when(F.col("role") == "seller", fold("tax_number"))
    )
    taken_u = m.accounts.select(fold("username").alias("_u")).distinct().withColumn("_tu", F.lit(True))
    taken_e = m.accounts.select(fold("email").alias("_e")).distinct().withColumn("_te", F.lit(True))
    taken_t = m.shops.select(fold("tax_number").alias("_t")).distinct().withColumn("_tt", F.lit(True))
    s = s.join(taken_u, "_u", "left").join(taken_e, "_e", "left").join(taken_t, "_t", "left")
    missing = _blank("username") | _blank("name") | _blank("surname") | _blank("email")
    seller_missing = (F.col("role") == "seller") & (_blank("business_name") | _blank("tax_number"))
    s = s.withColumn("_pre", _first_reason(
        ((~F.col("role").isin("buyer", "seller")) | F.col("role").isNull(), "role"),
        (missing | seller_missing, "missing field"),
        (F.col("_tu").isNotNull(), "username taken"),
        (F.col("_te").isNotNull(), "email taken"),
        (F.col("_tt").isNotNull(), "tax number taken"),
    ))
    judged = s.join(_settle_claims(s.where(F.col("_pre").isNull())), ["ts", "event_id"], "left").withColumn(
        "reason", F.coalesce("_pre", "_claim")
    )
    accepted = judged.where(F.col("reason").isNull())
    accounts, assigned = append_rows(
        m.accounts, accepted.select("event_id", "ts", "role", "username", "name", "surname", "email",
                                    "business_name", "tax_number", F.lit(0).alias("balance"),
                                    F.lit(False).alias("is_blocked")),
        "user_id", ORDER, "accounts",
    )
    shoppers = m.shoppers.unionByName(assigned.where(F.col("role") == "buyer").select("user_id"))
    shops = m.shops.unionByName(with_defaults(assigned.where(F.col("role") == "seller"), "shops"))
    outcome = judged.select("event_id", "role", "reason").join(
        assigned.select("event_id", "user_id"), "event_id", "left"
    ).select("event_id", "role", F.col("reason").isNull().alias("accepted"), "reason", "user_id")
    return outcome, {"accounts": accounts, "shoppers": shoppers, "shops": shops}


CONTACT = ("username", "name", "surname", "email", "contact_info_address", "contact_info_phone_no")
BUSINESS = ("tax_number", "business_address", "business_name", "bio")


def update_profiles(m: Marketplace, edits: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply profile edits: the last edit per user wins, and unique keys must still hold.

    ``edits``: event_id, ts, user_id and any of the contact and business
    columns (a null leaves the stored value).  A user's earlier edits are
    refused as overtaken.  The last one is refused if it changes the username,
    email or tax number to one that another user has stored, compared without
    case or trailing spaces.  Between two edits that claim the same value the
    earlier wins, unless it is refused for another one.
    """
    given = [c for c in CONTACT + BUSINESS if c in edits.columns]
    edits = once(edits)
    last = edits.groupBy("user_id").agg(
        F.max_by(F.struct("event_id", "ts", *given), F.struct(*ORDER)).alias("_e")
    ).select("user_id", "_e.*")
    stored = m.accounts.select("user_id", fold("username").alias("_bu"), fold("email").alias("_be")).join(
        m.shops.select("user_id", fold("tax_number").alias("_bt")), "user_id", "left")
    known = last.join(stored, "user_id").checkpoint()
    judged, taken = known, []
    for key, column, table in (("u", "username", m.accounts), ("e", "email", m.accounts), ("t", "tax_number", m.shops)):
        # an edit claims what it changes; only a shop has a tax number to change
        new = fold(column) if column in given else F.lit(None).cast("string")
        changes_it = ~new.eqNullSafe(F.col(f"_b{key}")) & (F.col("_bt").isNotNull() if key == "t" else F.lit(True))
        holders = table.select(fold(column).alias(f"_{key}"), F.lit(True).alias(f"_held_{key}")).distinct()
        judged = judged.withColumn(f"_{key}", F.when(changes_it, new)).join(holders, f"_{key}", "left")
        taken.append((F.col(f"_held_{key}").isNotNull(), f"{column} taken"))
    judged = judged.withColumn("_pre", _first_reason(*taken)).checkpoint()
    judged = judged.join(_settle_claims(judged.where(F.col("_pre").isNull())), list(ORDER), "left").select(
        "user_id", "event_id", F.coalesce("_pre", "_claim").alias("_why")).checkpoint()
    outcome = edits.select("event_id", "user_id").join(last.select("event_id", F.lit(True).alias("_last")), "event_id", "left").join(
        judged.select("event_id", "_why", F.lit(True).alias("_known")), "event_id", "left").withColumn("reason", _first_reason(
            (F.col("_last").isNull(), "overtaken by a later edit"), (F.col("_known").isNull(), "unknown user"),
        )).select("event_id", "user_id", F.coalesce("reason", "_why").alias("reason")).select(
            "event_id", "user_id", F.col("reason").isNull().alias("accepted"), "reason")
    applied = known.join(judged.where(F.col("_why").isNull()).select("user_id"), "user_id", "left_semi")

    def overlay(table: DataFrame, columns) -> DataFrame:
        cols = [c for c in columns if c in given]
        if not cols:
            return table
        patch = applied.select("user_id", *[F.col(c).alias(f"_p_{c}") for c in cols])
        out = table.join(patch, "user_id", "left")
        for c in cols:
            out = out.withColumn(c, F.coalesce(f"_p_{c}", c))
        return out.select(*table.columns)

    return outcome, {"accounts": overlay(m.accounts, CONTACT), "shops": overlay(m.shops, BUSINESS)}


# ---------------------------------------------------------------- listings and pictures

LISTING_FIELDS = ("product_name", "product_price", "product_stock", "product_description", "product_type",
                  "product_gender", "product_brand", "product_size")


def picture_files(files: DataFrame) -> DataFrame:
    """Files with their extension, size and whether they are an accepted picture.

    A ``length`` column, as ``binaryFile`` gives, spares reading ``content``.
    """
    name = F.element_at(F.split("path", "/"), -1)
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))
    size = F.col("length") if "length" in files.columns else F.length("content")
    return files.withColumn("_ext", ext).withColumn("_size", size).withColumn(
        "_ok", F.coalesce(ext.isin(*PICTURE_EXTENSIONS) & (F.col("_size") <= UPLOAD_CAP), F.lit(False))
    )


def _add_pictures(photos: DataFrame, wanted: DataFrame, files: DataFrame, keys: list[str],
                  order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Give the ``wanted`` files ids after the largest, and only then fetch their bytes from ``files``.

    ``wanted`` has the ``keys`` of a file and ``product_id``.  Returns the new
    ``photos`` and the wanted files with their ``image_id``.
    """
    top = photos.select(F.coalesce(F.max("image_id"), F.lit(0)).cast("long")).scalar()
    numbered = group_positions(wanted, [], order, "_pos").withColumn("image_id", top + F.col("_pos")).drop("_pos")
    added = numbered.select("image_id", "product_id", *keys).join(files.select(*keys, F.col("content").alias("image_data")), keys)
    return photos.unionByName(added.select(*photos.columns)), numbered


def _file_counts(files: DataFrame) -> DataFrame:
    return files.groupBy("event_id").agg(F.count("*").alias("_files"))


def add_listings(m: Marketplace, listings: DataFrame, files: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add listings with 1 to 5 picture files each (counted before the extension filter).

    ``listings``: event_id, ts, seller_id and the listing columns; ``files``:
    event_id, path, content.  Name, price, stock and description are required
    and the seller must have a shop.  Both dates are set to ``ts``; new product
    and image ids follow the current largest.  Files that share an event and a
    path are copies.
    """
    listings, files = once(listings), files.dropDuplicates(["event_id", "path"])
    counted = listings.join(_file_counts(files), "event_id", "left").join(
        m.shops.select(F.col("user_id").alias("seller_id"), F.lit(True).alias("_shop")), "seller_id", "left"
    )
    reason = _first_reason(
        (F.col("_shop").isNull(), "not a shop"),
        (_blank("product_name") | F.col("product_price").isNull() | F.col("product_stock").isNull()
         | _blank("product_description"), "missing field"),
        (F.coalesce("_files", F.lit(0)) < 1, "no picture"),
        (F.col("_files") > MAX_PICTURES, "too many pictures"),
    )
    judged = counted.withColumn("reason", reason)
    ok = judged.where(F.col("reason").isNull()).withColumn("creation_date", F.col("ts")).withColumn(
        "last_update_date", F.col("ts")
    )
    new_listings, assigned = append_rows(m.listings, ok, "product_id", ORDER, "listings")
    pics = picture_files(files).where("_ok").join(
        assigned.select("event_id", "product_id", "ts"), "event_id"
    ).select("event_id", "ts", "path", "product_id")
    new_photos, added = _add_pictures(m.photos, pics, files, ["event_id", "path"], ["ts", "event_id", "path"])
    per_event = added.groupBy("event_id").agg(F.count("*").alias("images_added"))
    outcome = judged.select("event_id", "reason").join(assigned.select("event_id", "product_id"), "event_id", "left").join(
        per_event, "event_id", "left"
    ).select("event_id", F.col("reason").isNull().alias("accepted"), "reason", "product_id",
             F.coalesce("images_added", F.lit(0)).cast("bigint").alias("images_added"))
    return outcome, {"listings": new_listings, "photos": new_photos}


def edit_listings(m: Marketplace, edits: DataFrame, files: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Owners overwrite listings; 1 to 5 new files replace all pictures, more leave them.

    ``edits``: event_id, ts, seller_id, product_id and the listing columns
    (name, price, stock and description required).  The last valid edit per
    listing wins and sets ``last_update_date``.  An edit with no file keeps the
    pictures; one with more than five keeps them too.
    """
    edits, files = once(edits), files.dropDuplicates(["event_id", "path"])
    owned = edits.join(m.listings.select("product_id", F.col("seller_id").alias("_owner")), "product_id", "left")
    counted = owned.join(_file_counts(files), "event_id", "left")
    reason = _first_reason(
        (F.col("_owner").isNull(), "unknown product"),
        (F.col("_owner") != F.col("seller_id"), "not the owner"),
        (_blank("product_name") | F.col("product_price").isNull() | F.col("product_stock").isNull()
         | _blank("product_description"), "missing field"),
    )
    judged = counted.withColumn("reason", reason)
    given = [c for c in LISTING_FIELDS if c in edits.columns]
    valid = judged.where(F.col("reason").isNull())
    last = valid.groupBy("product_id").agg(
        F.max_by(F.struct("event_id", "ts", F.coalesce("_files", F.lit(0)).alias("_files"), *given),
                 F.struct(*ORDER)).alias("_e")
    ).select("product_id", "_e.*")
    patch = last.select("product_id", "ts", *[F.col(c).alias(f"_p_{c}") for c in given])
    listings = m.listings.join(patch, "product_id", "left")
    for c in given:
        listings = listings.withColumn(c, F.when(F.col("ts").isNotNull(), F.col(f"_p_{c}")).otherwise(F.col(c)))
    listings = listings.withColumn("last_update_date", F.coalesce("ts", "last_update_date")).select(*m.listings.columns)
    replacing = last.where((F.col("_files") >= 1) & (F.col("_files") <= MAX_PICTURES)).select("product_id", "event_id", "ts")
    kept_photos = m.photos.join(replacing.select("product_id"), "product_id", "left_anti")
    pics = picture_files(files).where("_ok").join(replacing, "event_id").select("event_id", "ts", "path", "product_id")
    photos, _ = _add_pictures(kept_photos, pics, files, ["event_id", "path"], ["ts", "event_id", "path"])
    winners = last.select("event_id", F.lit(True).alias("_won"))
    replaced = replacing.select("event_id", F.lit(True).alias("_replaced"))
    outcome = judged.select("event_id", "product_id", "reason").join(winners, "event_id", "left").join(
        replaced, "event_id", "left"
    ).select(
        "event_id", "product_id", F.col("reason").isNull().alias("accepted"),
        F.coalesce("reason", F.when(F.col("_won").isNull(), F.lit("superseded"))).alias("reason"),
        F.coalesce("_replaced", F.lit(False)).alias("images_replaced"),
    )
    return outcome, {"listings": listings, "photos": photos}


def ingest_photos(m: Marketplace, files: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add picture files to existing listings, under the size cap and five per product.

    ``files``: path, product_id, content (as read by ``binaryFile``).  A file
    is kept if its last extension is a picture type in any case and it is at
    most 16 MiB; a product's pictures beyond its fifth (existing ones first,
    new ones in path order) are refused.
    """
    typed = picture_files(files).drop("content").join(
        m.listings.select("product_id", F.lit(True).alias("_listed")), "product_id", "left"
    )
    have = m.photos.groupBy("product_id").agg(F.count("*").alias("_have"))
    candidates = typed.where(F.col("_ok") & F.col("_listed").isNotNull()).join(have, "product_id", "left")
    ranked = group_positions(candidates, ["product_id"], ["path"], "_rank")
    capped = ranked.withColumn("_over", (F.coalesce("_have", F.lit(0)) + F.col("_rank")) > MAX_PICTURES)
    fits = capped.where(~F.col("_over")).select("path", "product_id")
    # Spark cannot tell how large the bytes are before they are read, so they must not be taken for a small table
    photos, added = _add_pictures(m.photos, fits, files.hint("merge"), ["path"], ["product_id", "path"])
    outcome = typed.select("path", "product_id", "_ext", "_ok", "_listed", "_size").join(
        capped.select("path", "_over"), "path", "left"
    ).join(added.select("path", "image_id"), "path", "left").select(
        "path", "product_id", F.col("image_id").isNotNull().alias("accepted"),
        _first_reason(
            (F.col("_listed").isNull(), "unknown product"),
            (~F.coalesce(F.col("_ext").isin(*PICTURE_EXTENSIONS), F.lit(False)), "not a picture"),
            (F.col("_size") > UPLOAD_CAP, "too large"),
            (F.col("_over"), "over the picture cap"),
        ).alias("reason"),
        "image_id",
    )
    return outcome, {"photos": photos}


# ---------------------------------------------------------------- reviews and favourites

def apply_review_changes(m: Marketplace, changes: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add, edit or delete reviews; only the author may edit or delete.

    ``changes``: event_id, ts, op, review_id, user_id, product_id (add),
    review_content, star_count.  An add needs a listed product; no purchase is
    needed and repeat reviews are allowed.  It may bring the new review's id,
    which must be free, and later changes may name it; without one it gets the
    next id.  An edit resets ``post_date`` to its ts; the last edit wins; a
    delete is final, so later changes of the review are refused.
    """
    changes, at = once(changes), F.struct(*ORDER)
    adds = new_ids(changes.where(F.col("op") == "add"), m.reviews, "review_id").join(
        m.listings.select("product_id"), "product_id", "left_semi")
    reviews, assigned = append_rows(
        m.reviews, adds.select("event_id", "ts", "review_id", "user_id", "product_id", "review_content", "star_count",
                               F.col("ts").alias("post_date")),
        "review_id", ORDER, "reviews",
    )
    assigned = assigned.checkpoint()
    authors = m.reviews.select("review_id", F.col("user_id").alias("_author"), F.lit(None).cast("struct<ts:timestamp_ntz,event_id:bigint>").alias("_added")).unionByName(
        assigned.select("review_id", F.col("user_id").alias("_author"), at.alias("_added")))
    by_author = changes.where(F.col("op").isin("edit", "delete")).join(authors, "review_id").where(
        (F.col("_author") == F.col("user_id")) & (F.col("_added").isNull() | (F.col("_added") < at)))
    deleted_at = by_author.where(F.col("op") == "delete").groupBy("review_id").agg(F.min(at).alias("_del"))
    # what comes up to the first delete counts
    valid = by_author.join(deleted_at, "review_id", "left").where(F.col("_del").isNull() | (at <= F.col("_del"))).checkpoint()
    last = valid.where(F.col("op") == "edit").groupBy("review_id").agg(
        F.max_by(F.struct("ts", "review_content", "star_count"), at).alias("_e")
    ).select("review_id", F.col("_e.ts").alias("_ts"), F.col("_e.review_content").alias("_c"),
             F.col("_e.star_count").alias("_s"))
    updated = reviews.join(last, "review_id", "left").select(
        "review_id", "user_id", "product_id",
        F.when(F.col("_ts").isNotNull(), F.col("_c")).otherwise(F.col("review_content")).alias("review_content"),
        F.when(F.col("_ts").isNotNull(), F.col("_s")).otherwise(F.col("star_count")).alias("star_count"),
        F.coalesce("_ts", "post_date").alias("post_date"),
    ).join(deleted_at, "review_id", "left_anti")
    good = valid.select("event_id", "review_id").unionByName(assigned.select("event_id", "review_id"))
    outcome = changes.select("event_id", "op", F.col("review_id").alias("_asked")).join(good, "event_id", "left").select(
        "event_id", "op", F.coalesce("review_id", "_asked").alias("review_id"), F.col("review_id").isNotNull().alias("accepted"))
    return outcome, {"reviews": updated}


def apply_favorite_changes(m: Marketplace, changes: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Upsert or remove favourites on (user, product); the last change per pair wins.

    ``changes``: event_id, ts, op ('add' or 'remove'), user_id, product_id.
    An add needs a listed product and sets the date to its ts; a later add
    restores a removed pair.  A favourite whose product is gone can be removed.
    """
    changes = once(changes)
    valid = changes.where(F.col("op") == "add").join(m.listings.select("product_id"), "product_id", "left_semi").unionByName(
        changes.where(F.col("op") == "remove")
    )
    last = valid.groupBy("user_id", "product_id").agg(
        F.max_by(F.struct("op", "ts", "event_id"), F.struct(*ORDER)).alias("_l")
    )
    touched = last.select("user_id", "product_id")
    added = last.where(F.col("_l.op") == "add").select("user_id", "product_id", F.col("_l.ts").alias("favorite_date"))
    favorites = m.favorites.join(touched, ["user_id", "product_id"], "left_anti").unionByName(added)
    outcome = changes.select("event_id", "op", "user_id", "product_id").join(
        valid.select("event_id", F.lit(True).alias("_ok")), "event_id", "left"
    ).select("event_id", "op", "user_id", "product_id", F.coalesce("_ok", F.lit(False)).alias("accepted"))
    return outcome, {"favorites": favorites}
