"""A plain-Python statement of the request binding rules, row by row.

Used only as a brute-force check of the Spark implementation on small
tables; it shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

GUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
NUMBER = re.compile(r"^\s*-?\d+(\.\d+)?([eE][+-]?\d+)?\s*$")
INTEGER = re.compile(r"^\s*-?\d+\s*$")
DATE = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(Z|z|[+-]\d{2}:?\d{2})?$"
)
ZERO = "00000000-0000-0000-0000-000000000000"
ABSENT = object()


class Bad(Exception):
    pass


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k.lower() for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise _Dup()
    return {k.lower(): v for k, v in pairs}


def load(body):
    """('ok', obj) | ('malformed', None) | ('bad', None)"""
    if body is None:
        return "malformed", None
    try:
        obj = json.loads(body, object_pairs_hook=_pairs, parse_float=Decimal)
    except _Dup:
        return "bad", None
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    return "ok", obj


def guid(v, default):
    if v is ABSENT:
        return default
    if isinstance(v, str) and GUID.match(v):
        return v.lower()
    raise Bad()


def text(v):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, str):
        return v
    raise Bad()


def money(v, default, digits):
    if v is ABSENT:
        return default
    if isinstance(v, bool) or v is None:
        raise Bad()
    if isinstance(v, str):
        if not NUMBER.match(v):
            raise Bad()
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            raise Bad()
    elif isinstance(v, (int, Decimal)):
        d = Decimal(v)
    else:
        raise Bad()
    if d != d.quantize(Decimal("0.01")):
        raise Bad()
    if abs(d) >= Decimal(10) ** (digits - 2):
        raise Bad()
    return d.quantize(Decimal("0.01"))


def integer(v, default):
    if v is ABSENT:
        return default
    if isinstance(v, bool) or v is None:
        raise Bad()
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and INTEGER.match(v):
        n = int(v.strip())
    else:
        raise Bad()
    if not -(2**31) <= n < 2**31:
        raise Bad()
    return n


def when(v):
    if v is ABSENT:
        return None
    if not isinstance(v, str):
        raise Bad()
    m = DATE.match(v.strip())
    if not m:
        raise Bad()
    y, mo, d, h, mi, s, frac, off = m.groups()
    micro = int((frac or "0")[:6].ljust(6, "0"))
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
    except ValueError:
        raise Bad()
    if off and off not in ("Z", "z"):
        digits = off.replace(":", "")
        minutes = int(digits[1:3]) * 60 + int(digits[3:5])
        t -= dt.timedelta(minutes=minutes if digits[0] == "+" else -minutes)
    return t


def line(v):
    if not isinstance(v, dict):
        raise Bad()
    g = v.get
    prod = g("product", ABSENT)
    if prod is ABSENT or prod is None:
        product = None
    elif isinstance(prod, dict):
        product = {
            "id": guid(prod.get("id", ABSENT), ZERO),
            "name": text(prod.get("name", ABSENT)),
            "price": money(prod.get("price", ABSENT), Decimal("0.00"), 18),
        }
    else:
        raise Bad()
    return {
        "id": guid(g("id", ABSENT), ZERO),
        "price": money(g("price", ABSENT), Decimal("0.00"), 18),
        "quantity": integer(g("quantity", ABSENT), 0),
        "product": product,
    }


def classify(body):
    """(reason or None, parsed dict or None) for one request body."""
    state, obj = load(body)
    if state == "malformed":
        return "malformed_json", None
    if state == "bad":
        return "bad_value", None
    g = obj.get
    try:
        parsed = {
            "id": guid(g("id", ABSENT), None),
            "customer_name": text(g("customername", ABSENT)),
            "customer_address": text(g("customeraddress", ABSENT)),
            "customer_phone_number": text(g("customerphonenumber", ABSENT)),
            "total_price": money(g("totalprice", ABSENT), None, 28),
            "order_date": when(g("orderdate", ABSENT)),
            "status": text(g("status", ABSENT)),
            "has_id": "id" in obj,
            "has_total": "totalprice" in obj,
            "has_date": "orderdate" in obj,
            "has_status": "status" in obj,
        }
        lines = g("orderproducts", ABSENT)
        if lines is ABSENT or lines is None:
            parsed["order_products"] = None
        elif isinstance(lines, list):
            parsed["order_products"] = [None if x is None else line(x) for x in lines]
        else:
            raise Bad()
    except Bad:
        return "bad_value", None
    if parsed["order_products"] is None:
        return "missing_lines", parsed
    if any(x is None for x in parsed["order_products"]):
        return "null_line", parsed
    return None, parsed
