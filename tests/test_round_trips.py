"""Round trips: exported pictures decode to the stored bytes; a saved report reads back as its rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from marketlens import jobs, load_tables
from marketlens.operators import reports, sales


def test_exported_hex_decodes_to_the_photos(spark, sf0001):
    exported = jobs.export_photos(spark, sf0001)
    decoded = {r["product_id"]: [bytes.fromhex(h) for h in r["images"]] for r in exported.collect()}
    m = load_tables(spark, sf0001)
    stored: dict[int, list] = {}
    for r in m.photos.orderBy("image_id").collect():
        stored.setdefault(r["product_id"], []).append(bytes(r["image_data"]))
    assert decoded == stored


def test_saved_ranking_reads_back_as_its_rows(spark, sf0001):
    m = load_tables(spark, sf0001)
    result = sales.top_categories(m, 10, min_price=0, max_price=999999)
    row = reports.save_report(m, result, [-F.col("total_revenue"), F.col("product_type")], "popular_categories",
                              None, 1, jobs.RANKING_AS_OF)
    saved = m.with_tables(saved_reports=m.saved_reports.unionByName(row))
    new_id = row.first()["system_report_id"]
    back = reports.read_saved_reports(saved).where(F.col("system_report_id") == new_id).orderBy("position")
    elements = [json.loads(r["element"]) for r in back.collect()]
    expected = [{"product_type": r["product_type"], "total_revenue": str(r["total_revenue"])} for r in result.collect()]
    assert elements == expected
    assert {r["shape"] for r in back.collect()} == {"array"}
