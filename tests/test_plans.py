"""Plan shape: filters and columns reach the scan, and facts are aggregated before joins."""

from __future__ import annotations

import re

from marketlens import jobs


def _plan(df) -> str:
    """The formatted physical plan, with every scan's pushed filters in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _scans(plan: str, table: str) -> list[str]:
    """The detail blocks of the plan's scans of ``table``."""
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b]


def test_flagship_pushes_status_and_dates_and_prunes_columns(spark, sf001):
    plan = _plan(jobs.top_sellers_by_revenue(spark, sf001))
    scan = _scans(plan, "order_lines")
    assert len(scan) == 1
    assert "In(order_status, [FINALIZED,RETURN_REJECTED])" in scan[0]
    assert "GreaterThanOrEqual(order_date,2024-01-02)" in scan[0]
    assert "LessThanOrEqual(order_date,2025-01-01)" in scan[0]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan[0]).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "order_amount", "order_date", "order_status", "product_id"]
    # order lines are summed per product (partial then final) before they meet listings
    assert "Functions [1]: [partial_sum(order_amount" in plan


def test_catalog_page_is_a_top_k_not_a_full_sort(spark, sf001):
    plan = _plan(jobs.catalog_page(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert not re.search(r"\bSort \[", plan)


def test_cards_never_read_image_bytes(spark, sf001):
    for job in (jobs.product_cards, jobs.catalog_gallery, jobs.seller_inventory):
        for scan in _scans(_plan(job(spark, sf001)), "photos"):
            assert "image_data" not in scan


def test_month_series_filters_at_the_scan(spark, sf001):
    scan = _scans(_plan(jobs.sales_by_day(spark, sf001)), "order_lines")[0]
    assert "GreaterThanOrEqual(order_date,2024-11-01)" in scan
    assert "LessThanOrEqual(order_date,2024-11-30)" in scan


def test_references_are_found_in_two_passes(spark, sf001):
    """One pass over each table finds missing keys, and the plan below is the other one, whatever the number of references."""
    plan = _plan(jobs.check_references(spark, sf001))
    for table in ("order_lines", "reviews", "favorites", "complaints"):
        assert len(_scans(plan, table)) == 1
