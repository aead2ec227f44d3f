"""A one-command-at-a-time model of the cart rules, used as the oracle for the Spark cart engine."""

from __future__ import annotations

import re

_BLANKS = "\t\n\x0b\f\r                  　﻿"
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def form_number(text):
    if text is None:
        return None
    t = text.strip(_BLANKS)
    if t == "":
        return 0.0
    return float(t) if _NUMBER.fullmatch(t) else None


def whole(v, lo, hi):
    return v is not None and v == int(v) and lo <= v <= hi


def replay(events, carts, products, ops, ordered=None):
    """events: dicts with seq, user_id, op, product_id, quantity, items; carts: {(u, p): qty}; products: {id: stock}.

    Returns (final carts, {seq: (user_id, product_id, reason)}).  With ``ordered``, a dict, it also
    collects what each accepted checkout takes: {seq: (user_id, {product_id: quantity})}.
    """
    ordered = {} if ordered is None else ordered
    by_user: dict[int, dict[int, int]] = {}
    for (u, p), q in carts.items():
        by_user.setdefault(u, {})[p] = q
    verdicts = {}
    seen = set()
    for e in sorted(events, key=lambda r: r["seq"]):
        if e["seq"] in seen or e["op"] not in ops:
            continue
        seen.add(e["seq"])
        u, op, pid = e["user_id"], e["op"], e["product_id"]
        cart = by_user.setdefault(u, {})
        reason = None
        if op in ("add", "set", "remove") and (pid is None or pid < 1):
            reason = "invalid_product_id"
        elif op == "add":
            v = form_number(e["quantity"])
            v = 1.0 if v is None or v == 0 else v
            if not whole(v, 1, 99):
                reason = "invalid_quantity"
            elif pid not in products:
                reason = "product_not_found"
            elif v > products[pid]:
                reason = "insufficient_stock"
            else:
                cart[pid] = cart.get(pid, 0) + int(v)
        elif op == "set":
            v = form_number(e["quantity"])
            if not whole(v, 0, 99):
                reason = "invalid_quantity"
            elif v == 0:
                if pid in cart:
                    del cart[pid]
                else:
                    reason = "not_in_cart"
            elif pid not in products:
                reason = "product_not_found"
            elif v > products[pid]:
                reason = "insufficient_stock"
            elif pid not in cart:
                reason = "not_in_cart"
            else:
                cart[pid] = int(v)
        elif op == "remove":
            if pid in cart:
                del cart[pid]
            else:
                reason = "not_in_cart"
        elif op == "clear":
            cart.clear()
        elif op == "checkout":
            taken = {p: q for p, q in cart.items() if q > 0 and p in products}
            if taken:
                ordered[e["seq"]] = (u, taken)
                cart.clear()
            else:
                reason = "empty_cart"
        elif op == "sync":
            items = e["items"] or []
            if len(items) > 50:
                reason = "too_many_items"
            else:
                stored = dict(cart)
                for it in items:
                    ip, iq = it["product_id"], form_number(it["quantity"])
                    if ip is None or ip < 1 or not whole(iq, 1, 99) or ip not in products:
                        continue
                    new = min(stored.get(ip, 0) + int(iq), products[ip])
                    if new > 0:
                        cart[ip] = new
        verdicts[e["seq"]] = (u, pid if op in ("add", "set", "remove") else pid, reason)
    final = {(u, p): q for u, c in by_user.items() for p, q in c.items() if q > 0}
    return final, verdicts
