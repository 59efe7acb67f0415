"""Property tests: generated orders survive JSON in any key case."""

import json
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.operators import documents, ingest
from orderlake.schema import LINE

GUID = st.uuids().map(str)
MONEY = st.decimals(min_value=Decimal("-9999.99"), max_value=Decimal("9999.99"), places=2)
TEXT = st.one_of(st.none(), st.text(min_size=0, max_size=12))
PRODUCT = st.one_of(st.none(), st.fixed_dictionaries({"id": GUID, "name": TEXT, "price": MONEY}))
LINE_ST = st.fixed_dictionaries(
    {"id": GUID, "price": MONEY, "quantity": st.integers(-5, 1000), "product": PRODUCT}
)
ORDER_ST = st.fixed_dictionaries(
    {
        "customerName": TEXT,
        "customerAddress": TEXT,
        "customerPhoneNumber": TEXT,
        "orderProducts": st.lists(LINE_ST, max_size=4),
        "totalPrice": MONEY,
        "status": TEXT,
    }
)


def _recase(key: str, rnd: random.Random) -> str:
    return "".join(c.upper() if rnd.random() < 0.5 else c.lower() for c in key)


def _dump(obj, rnd):
    """JSON text of ``obj`` with every key in a random case."""
    if isinstance(obj, dict):
        return "{" + ",".join(json.dumps(_recase(k, rnd)) + ":" + _dump(v, rnd) for k, v in obj.items()) + "}"
    if isinstance(obj, list):
        return "[" + ",".join(_dump(v, rnd) for v in obj) + "]"
    if isinstance(obj, Decimal):
        return str(obj) if rnd.random() < 0.8 else json.dumps(str(obj))
    return json.dumps(obj)


@settings(max_examples=5, deadline=None)
@given(st.lists(ORDER_ST, min_size=1, max_size=25), st.integers(0, 2**32))
def test_parse_recovers_generated_orders(spark, orders, seed):
    rnd = random.Random(seed)
    bodies = [(i, _dump(o, rnd)) for i, o in enumerate(orders)]
    df = spark.createDataFrame(bodies, "request_id bigint, body string")
    got = {r["request_id"]: r for r in ingest.classify_requests(df).collect()}
    for i, o in enumerate(orders):
        r = got[i]
        assert r["reject_reason"] is None, (r["reject_reason"], bodies[i][1])
        assert r["customer_name"] == o["customerName"]
        assert r["status"] == o["status"] and r["has_status"]
        assert r["total_price"] == o["totalPrice"]
        lines = [l.asDict(recursive=True) for l in r["order_products"]]
        assert lines == [
            {"id": l["id"], "price": l["price"], "quantity": l["quantity"], "product": l["product"]} for l in o["orderProducts"]
        ]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(LINE_ST, max_size=5), min_size=1, max_size=10))
def test_line_lists_decode_with_the_generic_reader(spark, line_lists):
    schema = LINE
    docs = [(i, json.dumps(_plain(ls))) for i, ls in enumerate(line_lists)]
    df = spark.createDataFrame(docs, "result_id bigint, document string")
    rows = documents.decode_json_lists(df, schema).collect()
    got = {}
    for r in rows:
        got.setdefault(r["result_id"], []).append((r["array_index"], r["element"].asDict(recursive=True)))
    for i, ls in enumerate(line_lists):
        decoded = [e for _, e in sorted(got.get(i, []), key=lambda x: x[0])]
        assert decoded == ls


def _plain(lines):
    """Lines as JSON-ready values (decimals as numbers)."""
    out = []
    for l in lines:
        p = l["product"]
        out.append(
            {
                "id": l["id"],
                "price": float(l["price"]),
                "quantity": l["quantity"],
                "product": None if p is None else {"id": p["id"], "name": p["name"], "price": float(p["price"])},
            }
        )
    return out
