"""Small hand-built shop tables for rule tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vitrina import schemas

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``name``'s declared schema; missing columns are null."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def products(spark):
    rows = [
        (1, "Acme", "Nova X", "Phones", "Black", "128GB", "100.10", 5, None),
        (2, "Nova", "Slate", "Tablets", "White", "1TB", "200.20", 2, None),
        (3, "Acme", "Pad", "Tablets", "", "64GB", "50.00", 9, "Fits the Nova dock"),
        (4, "Acme", "Nova Mini", "Phones", "Red", "64GB", "80.00", 0, None),
        (5, "Зенит", "Луч", "Phones", None, None, "10.00", 1, None),
    ]
    keys = ("id", "brand", "model", "category", "color", "memory", "price", "stock_quantity", "description")
    return table(spark, "products", [dict(zip(keys, r)) | {"price": Decimal(r[6])} for r in rows])


def cart_event(seq, op, user=1, product=None, quantity=None, items=None, minutes=0):
    return {"seq": seq, "ts": T0 + dt.timedelta(minutes=minutes or seq), "user_id": user, "op": op,
            "product_id": product, "quantity": quantity, "items": items}


def request(seq, route, user=None, issued=None, admin_only=False, **params):
    return {"seq": seq, "ts": T0 + dt.timedelta(seconds=seq), "route": route, "user_id": user, "issued_at": issued,
            "admin_only": admin_only, **params}
