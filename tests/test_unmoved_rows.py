"""Order lines that a change job cannot concern are copied where they are, without a shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators import carts, fulfilment
from tests.builders import T0, account, line, listing, market

STATUSES = ("SELECTED", "ORDERED", "SHIPPED", "FINALIZED", "REJECTED", "RETURN_FINALIZED")


def _cart_changes(m):
    changes = m.order_actions.sparkSession.createDataFrame(
        [(1, T0, "delete", 7, 1, 0, None), (2, T0, "add", 7, 1, None, 2)],
        "event_id long, ts timestamp_ntz, op string, buyer_id long, product_id long, order_id long, quantity int")
    return carts.apply_cart_changes(m, changes)


def _places(lines, statuses):
    """The ids that lie together in a partition."""
    found: dict[int, set[int]] = {}
    for r in lines.where(F.col("order_status").isin(*statuses)).select("order_id", F.spark_partition_id().alias("at")).collect():
        found.setdefault(r["at"], set()).add(r["order_id"])
    return sorted(map(sorted, found.values()))


@pytest.mark.parametrize(("job", "changed"), [
    (_cart_changes, {0: None, 360: "SELECTED"}),
    (carts.checkout_carts, {i: "ORDERED" for i in range(0, 360, 6)}),
    (fulfilment.ship_orders, {i: "SHIPPED" for i in range(1, 360, 6)}),
    (fulfilment.apply_order_actions, {2: "FINALIZED"}),
])
def test_closed_lines_are_not_shuffled(spark, job, changed):
    m = market(spark, accounts=[account(7, "9999.00")], listings=[listing(1, 100, "1.00", 1000)],
               order_lines=[line(i, 7, 1, 1, STATUSES[i % 6]) for i in range(360)],
               order_actions=[{"event_id": 5, "ts": T0, "order_id": 2, "action": "finalize", "actor_id": 7}])
    m = m.with_tables(order_lines=m.order_lines.repartition(5).localCheckpoint())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        lines = job(m)[1]["order_lines"]
        closed = STATUSES[4:]
        assert _places(lines, closed) == _places(m.order_lines, closed)
        expected = {i: STATUSES[i % 6] for i in range(360)} | changed
        assert {r["order_id"]: r["order_status"] for r in lines.collect()} == {i: s for i, s in expected.items() if s}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
