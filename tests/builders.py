"""Small hand-made marketplaces for edge-case tests.

Every name, address and text in these tables is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens import schema
from marketlens.sources.tables import Marketplace

T0 = dt.datetime(2024, 4, 1, 9, 0, 0)


def frame(spark, table: str, rows: list[dict]):
    st = schema.TABLES[table]
    data = [tuple(r.get(f.name) for f in st.fields) for r in rows]
    return spark.createDataFrame(data, st)


def market(spark, **tables: list[dict]) -> Marketplace:
    return Marketplace(**{name: frame(spark, name, tables.get(name, [])) for name in schema.TABLES})


def account(uid, balance="0.00", username=None, blocked=False):
    return {"user_id": uid, "username": username or f"user{uid}", "name": "Ann", "surname": "Example",
            "email": f"user{uid}@example.test", "is_blocked": blocked, "balance": Decimal(balance)}


def shop(uid, name=None):
    return {"user_id": uid, "tax_number": f"TX{uid}", "business_name": name or f"Shop {uid}", "is_verified": True}


def listing(pid, seller, price="10.00", stock=10, ptype="Ceramics", name=None, deleted=False):
    return {"product_id": pid, "product_price": Decimal(price), "product_name": name or f"Item {pid}",
            "product_stock": stock, "product_type": ptype, "creation_date": T0, "last_update_date": T0,
            "seller_id": seller, "is_deleted": deleted}


def line(oid, buyer, pid, amount, status, method="BALANCE", day=dt.date(2024, 4, 1)):
    return {"order_id": oid, "order_status": status, "order_amount": amount, "order_date": day,
            "order_address": "1 Test Road", "payment_method": method, "buyer_id": buyer, "product_id": pid}
