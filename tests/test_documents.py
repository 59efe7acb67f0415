"""Stored-query results and JSON export, against plain-Python decoding."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from orderlake.operators import documents
from orderlake.plans import catalog
from orderlake.schema import ORDER, STORED_ORDER
from orderlake.sources import read_table

PASCAL = ["Id", "CustomerName", "CustomerAddress", "CustomerPhoneNumber", "OrderProducts", "TotalPrice", "OrderDate", "Status"]
CAMEL = ["id", "customerName", "customerAddress", "customerPhoneNumber", "orderProducts", "totalPrice", "orderDate", "status"]


def _documents(spark, base):
    """result_id -> (procedure, document) for complete results, in Python."""
    rows = read_table(spark, base, "result_fragments").collect()
    pieces = {}
    for r in rows:
        pieces.setdefault(r["result_id"], {})[r["seq"]] = (r["fragment"], r["procedure_name"])
    out = {}
    for rid, by_seq in pieces.items():
        seqs = sorted(by_seq)
        frags = [by_seq[s][0] for s in seqs]
        if seqs != list(range(len(seqs))) or any(f is None for f in frags):
            continue
        out[rid] = (by_seq[seqs[0]][1], "".join(frags))
    return out


def _strict_order(o):
    """Decode one PascalCase order object the strict way."""
    def g(d, k):
        return d.get(k) if isinstance(d, dict) else None

    def money(v):
        return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))

    date = g(o, "OrderDate")
    if date is not None:
        head, _, frac = date.partition(".")
        date = dt.datetime.fromisoformat(head + ("." + frac[:6].ljust(6, "0") if frac else ""))
    lines = g(o, "OrderProducts")
    return {
        "id": None if g(o, "Id") is None else g(o, "Id").lower(),
        "customer_name": g(o, "CustomerName"),
        "customer_address": g(o, "CustomerAddress"),
        "customer_phone_number": g(o, "CustomerPhoneNumber"),
        "order_products": None if lines is None else [
            {
                "id": None if g(l, "Id") is None else g(l, "Id").lower(),
                "price": money(g(l, "Price")),
                "quantity": g(l, "Quantity"),
                "product": None if g(l, "Product") is None else {
                    "id": None if g(g(l, "Product"), "Id") is None else g(g(l, "Product"), "Id").lower(),
                    "name": g(g(l, "Product"), "Name"),
                    "price": money(g(g(l, "Product"), "Price")),
                },
            }
            for l in lines
        ],
        "total_price": money(g(o, "TotalPrice")),
        "order_date": date,
        "status": g(o, "Status"),
    }


def _row(r):
    d = r.asDict(recursive=True)
    return {k: d[k] for k in [f.name for f in ORDER.fields]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_order_lists(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    want = {}
    for rid, (proc, doc) in _documents(spark, base).items():
        if proc == "dbo.get_orders" and doc != "":
            for i, o in enumerate(json.loads(doc, parse_float=Decimal)):
                want[(rid, i)] = _strict_order(o)
    got = {(r["result_id"], r["array_index"]): _row(r) for r in catalog.decode_order_lists(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_order_objects(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    want = {}
    for rid, (proc, doc) in _documents(spark, base).items():
        if proc in ("dbo.get_order_by_id", "dbo.insert_order"):
            want[rid] = (doc != "", _strict_order(json.loads(doc, parse_float=Decimal)) if doc else None)
    got = {}
    for r in catalog.decode_order_objects(spark, base).collect():
        got[r["result_id"]] = (r["found"], _row(r) if r["found"] else None)
        if not r["found"]:
            assert all(r[c] is None for c in [f.name for f in ORDER.fields])
    assert got == want


def test_results_to_flat_lines(spark, data_dir):
    base = f"{data_dir}/odd"
    lists = catalog.decode_order_lists(spark, base).collect()
    objects = [r for r in catalog.decode_order_objects(spark, base).collect() if r["found"]]
    want = set()
    for r, idx in [(r, r["array_index"]) for r in lists] + [(r, 0) for r in objects]:
        for i, l in enumerate(r["order_products"] or []):
            pid = None if l["product"] is None else l["product"]["id"]
            want.add((r["result_id"], idx, r["id"], i, l["id"], l["price"], l["quantity"], pid))
    got = [tuple(r) for r in catalog.results_to_flat_lines(spark, base).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_reassemble_cut_inside_tokens(spark):
    # Made-up fragments of one JSON text, cut mid-token and shuffled.
    text = '[{"Id":"A1","CustomerName":"Zoë \\"Z\\"","TotalPrice":12.50}]'
    cuts = [text[0:5], text[5:17], text[17:40], text[40:]]
    rows = [(7, i, c, "dbo.get_orders") for i, c in enumerate(cuts)][::-1] + [(7, 1, cuts[1], "dbo.get_orders")]
    rows += [(8, 0, "", "dbo.get_order_by_id"), (9, 0, '{"Id":', "dbo.insert_order"), (9, 1, None, "dbo.insert_order")]
    df = spark.createDataFrame(rows, "result_id bigint, seq int, fragment string, procedure_name string")
    got = {r["result_id"]: r for r in documents.reassemble(df).collect()}
    assert got[7]["document"] == text and got[7]["complete"] and got[7]["fragment_count"] == 4
    assert got[8]["document"] == "" and got[8]["complete"]
    assert not got[9]["complete"]


def _stored_rows(spark, base):
    return {r["id"]: r for r in read_table(spark, base, "stored_orders").collect()}


def _json_of_row(r, keys, line_keys, product_keys):
    def m(v):
        return None if v is None else Decimal(v)

    lines = None if r["order_products"] is None else [
        {
            line_keys[0]: l["id"],
            line_keys[1]: m(l["price"]),
            line_keys[2]: l["quantity"],
            line_keys[3]: None if l["product"] is None else {
                product_keys[0]: l["product"]["id"],
                product_keys[1]: l["product"]["name"],
                product_keys[2]: m(l["product"]["price"]),
            },
        }
        for l in r["order_products"]
    ]
    values = [
        r["id"], r["customer_name"], r["customer_address"], r["customer_phone_number"], lines,
        m(r["total_price"]), r["order_date"].strftime("%Y-%m-%dT%H:%M:%S.%f"), r["status"],
    ]
    return list(zip(keys, values))


@pytest.mark.parametrize("pascal", [False, True])
def test_export_orders_json(spark, data_dir, pascal):
    base = f"{data_dir}/odd"
    stored = _stored_rows(spark, base)
    fn = catalog.export_orders_json_pascal if pascal else catalog.export_orders_json
    keys = PASCAL if pascal else CAMEL
    line_keys = ["Id", "Price", "Quantity", "Product"] if pascal else ["id", "price", "quantity", "product"]
    product_keys = ["Id", "Name", "Price"] if pascal else ["id", "name", "price"]
    out = fn(spark, base).collect()
    assert len(out) == len(stored)
    for r in out:
        parsed = json.loads(r["json_text"], object_pairs_hook=list, parse_float=Decimal)
        want = _json_of_row(stored[r["id"]], keys, line_keys, product_keys)
        normal = json.loads(json.dumps(want, default=str), object_pairs_hook=list, parse_float=Decimal)
        assert json.loads(json.dumps(parsed, default=str)) == json.loads(json.dumps(normal, default=str))


def test_export_parse_roundtrip_is_empty(spark, data_dir):
    assert catalog.export_parse_roundtrip(spark, f"{data_dir}/odd").count() == 0


def test_roundtrip_survives_odd_values(spark):
    # Made-up orders with the values most likely to break a round trip.
    rows = [
        ("ABCDEF00-0000-4000-8000-000000000001", "Zoë \"Q\" Ñandú", "", None,
         [("00000000-0000-0000-0000-000000000000", Decimal("-3.50"), 0, None),
          ("47c8d5e3-0b9a-4f62-b713-95ea2c60d81f", Decimal("12.50"), 2,
           ("c05e2b9f-71d4-4a38-86fc-1be94d7a3052", "  crème brûlée ", Decimal("0.00")))],
         Decimal("9.00"), dt.datetime(2026, 2, 3, 4, 5, 6, 789012), None, "batch-2026-02-03"),
        ("abcdef00-0000-4000-8000-000000000002", None, None, "555", [], Decimal("0.00"),
         dt.datetime(2026, 12, 31, 23, 59, 59), "Pending", "batch-2026-12-31"),
    ]
    df = spark.createDataFrame(rows, STORED_ORDER)
    assert documents.export_parse_roundtrip(df).count() == 0
