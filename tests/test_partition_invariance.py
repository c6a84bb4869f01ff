"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from marketlens import jobs

JOBS = ["top_sellers_by_revenue", "top_categories", "category_best_sellers", "review_feed", "check_photo_cap",
        "catalog_page", "ship_orders", "apply_order_actions", "apply_wallet_events", "checkout_carts",
        "check_references", "strikes"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_for_any_partition_count(spark, sf0001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("2", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(_rows(getattr(jobs, name)(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
    assert results[0]
