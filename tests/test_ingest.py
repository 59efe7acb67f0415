"""Request parsing, rejects, defaults and duplicates against brute force."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions.ids import GUID_PATTERN
from orderlake.operators import ingest
from orderlake.plans import catalog
from orderlake.sources import read_table
from tests import request_rules as rules


def _requests(spark, base):
    return ingest.dedupe_requests(read_table(spark, base, "order_requests"))


def _py_line(l):
    if l is None:
        return None
    p = l["product"]
    return {
        "id": l["id"],
        "price": l["price"],
        "quantity": l["quantity"],
        "product": None if p is None else {"id": p["id"], "name": p["name"], "price": p["price"]},
    }


def _spark_order(r):
    lines = r["order_products"]
    return {
        "id": r["id"],
        "customer_name": r["customer_name"],
        "customer_address": r["customer_address"],
        "customer_phone_number": r["customer_phone_number"],
        "order_products": None if lines is None else [None if l is None else _py_line(l.asDict(recursive=True)) for l in lines],
        "total_price": r["total_price"],
        "order_date": r["order_date"],
        "status": r["status"],
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_classification_matches_rules(spark, data_dir, scale):
    reqs = _requests(spark, f"{data_dir}/{scale}")
    got = {r["request_id"]: r for r in ingest.classify_requests(reqs).collect()}
    bodies = {r["request_id"]: r["body"] for r in reqs.select("request_id", "body").collect()}
    assert set(got) == set(bodies)
    mismatches = []
    for rid, body in bodies.items():
        reason, parsed = rules.classify(body)
        row = got[rid]
        if row["reject_reason"] != reason:
            mismatches.append((rid, row["reject_reason"], reason, body[:200]))
            continue
        if parsed is not None and reason in (None, "missing_lines", "null_line"):
            want = {k: parsed[k] for k in _spark_order(row)}
            want["order_products"] = None if parsed["order_products"] is None else [
                _py_line(l) for l in parsed["order_products"]
            ]
            if _spark_order(row) != want:
                mismatches.append((rid, "values", _spark_order(row), want))
            for flag in ("has_id", "has_total", "has_date", "has_status"):
                if row[flag] != parsed[flag]:
                    mismatches.append((rid, flag, row[flag], parsed[flag]))
    assert not mismatches, mismatches[:5]


def test_edge_bodies(spark):
    # Made-up request bodies, one per rule, for this test only.
    line = '{"id":"47C8D5E3-0B9A-4F62-B713-95EA2C60D81F","price":12.50,"quantity":3}'
    cases = {
        1: ('{"customerName":"Ines Halvorsen","orderProducts":[' + line + ',{"id":"c05e2b9f-71d4-4a38-86fc-1be94d7a3052","price":0.10,"quantity":2}]}', None),
        2: ('{"customerName":"A","orderProducts":[]}', None),
        3: ('{"customerName":"A"}', "missing_lines"),
        4: ('{"customerName":"A","orderProducts":null}', "missing_lines"),
        5: ('{"customerName":"A","orderProducts":[null]}', "null_line"),
        6: ('{"customerName":"A","orderProducts":[{}]}', None),
        7: ('{"customerName":"A","orderProducts":[]', "malformed_json"),
        8: ('[{"customerName":"A","orderProducts":[]}]', "malformed_json"),
        9: ("null", "malformed_json"),
        10: ("", "malformed_json"),
        11: ('{"id":"x","orderProducts":[]}', "bad_value"),
        12: ('{"totalPrice":null,"orderProducts":[]}', "bad_value"),
        13: ('{"orderProducts":[{"quantity":1.5}]}', "bad_value"),
        14: ('{"orderProducts":[{"price":1.005}]}', "bad_value"),
        15: ('{"status":"a","Status":"b","orderProducts":[]}', "bad_value"),
        16: ('{"status":"a","status":"a","orderProducts":[]}', "bad_value"),
        17: ('{"CUSTOMERNAME":"B","orderProducts":[{"price":"12.5","quantity":"2"}],"tableNumber":4}', None),
        18: ('{"orderProducts":[]} trailing', "malformed_json"),
        19: ('{"orderProducts":[]}{"a":1}', "malformed_json"),
        20: ('{"status":null,"orderProducts":[]}', None),
        21: ('{"orderDate":"2026-03-14T18:19:14+02:00","orderProducts":[]}', None),
        22: ('{"orderProducts":[{"price":-3.00,"product":{"id":"47c8d5e3-0b9a-4f62-b713-95ea2c60d81f","name":"Crème","price":9.99}}]}', None),
        23: ('{"orderProducts":[{"quantity":true}]}', "bad_value"),
        24: ('{"orderProducts":[5]}', "bad_value"),
        25: ('{"totalPrice":1,"orderProducts":[' + line + ']}', None),
    }
    df = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "request_id bigint, body string")
    got = {r["request_id"]: r for r in ingest.classify_requests(df).collect()}
    for k, (_, reason) in cases.items():
        assert got[k]["reject_reason"] == reason, (k, got[k]["reject_reason"], reason)
        assert rules.classify(cases[k][0])[0] == reason, k
    assert got[6]["order_products"][0].asDict(recursive=True) == {
        "id": "00000000-0000-0000-0000-000000000000", "price": Decimal("0.00"), "quantity": 0, "product": None
    }
    assert got[17]["customer_name"] == "B" and got[17]["order_products"][0]["quantity"] == 2
    assert got[20]["status"] is None and got[20]["has_status"]
    assert got[21]["order_date"] == dt.datetime(2026, 3, 14, 16, 19, 14)
    assert got[22]["order_products"][0]["price"] == Decimal("-3.00")
    assert got[1]["order_products"][0]["id"] == "47c8d5e3-0b9a-4f62-b713-95ea2c60d81f"

    defaulted = {r["request_id"]: r for r in ingest.apply_defaults(
        ingest.classify_requests(df).where("reject_reason is null")
    ).collect()}
    # Total ignores quantity: 12.50 x 3 and 0.10 x 2 give 12.60.
    assert defaulted[1]["total_price"] == Decimal("12.60")
    assert defaulted[2]["total_price"] == Decimal("0.00")
    assert defaulted[25]["total_price"] == Decimal("1.00")
    assert defaulted[1]["status"] == "Pending" and defaulted[20]["status"] is None
    assert re.match(GUID_PATTERN, defaulted[1]["id"])
    dates = {r["order_date"] for k, r in defaulted.items() if k != 21}
    assert len(dates) == 1


def test_apply_order_defaults_query(spark, data_dir):
    base = f"{data_dir}/odd"
    out = catalog.apply_order_defaults(spark, base).collect()
    parsed = {r["request_id"]: r for r in catalog.parse_order_requests(spark, base).collect()}
    new_ids = [r["id"] for r in out if not parsed[r["request_id"]]["has_id"]]
    assert len(new_ids) == len(set(new_ids))
    defaulted_dates = {r["order_date"] for r in out if not parsed[r["request_id"]]["has_date"]}
    assert len(defaulted_dates) <= 1
    for r in out:
        p = parsed[r["request_id"]]
        assert p["order_products"] is not None and None not in p["order_products"]
        if p["has_id"]:
            assert r["id"] == p["id"]
        else:
            assert re.match(GUID_PATTERN, r["id"])
        if p["has_total"]:
            assert r["total_price"] == p["total_price"]
        else:
            assert r["total_price"] == sum((l["price"] for l in p["order_products"]), Decimal("0.00"))
        assert r["status"] == (p["status"] if p["has_status"] else "Pending")


def _expected_ingest(spark, base):
    """Brute-force ingest: reasons and the accepted request ids."""
    reqs = _requests(spark, base).collect()
    stored = {r["id"].lower() for r in read_table(spark, base, "stored_orders").select("id").collect()}
    outcome = {}
    usable = []
    for r in reqs:
        reason, parsed = rules.classify(r["body"])
        outcome[r["request_id"]] = reason
        if reason is None and parsed["id"] is not None:
            usable.append((parsed["id"], r["received_at"], r["request_id"]))
    first = {}
    for oid, t, rid in sorted(usable, key=lambda x: (x[1], x[2])):
        first.setdefault(oid, rid)
    for oid, t, rid in usable:
        if oid in stored or first[oid] != rid:
            outcome[rid] = "duplicate_id"
    return outcome


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ingest_partitions_requests(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    expected = _expected_ingest(spark, base)
    accepted = {r["request_id"] for r in catalog.ingest_order_requests(spark, base).select("request_id").collect()}
    rejects = {r["request_id"]: r["reject_reason"] for r in catalog.quarantine_rejects(spark, base).collect()}
    assert not accepted & set(rejects)
    assert accepted | set(rejects) == set(expected)
    assert accepted == {k for k, v in expected.items() if v is None}
    assert rejects == {k: v for k, v in expected.items() if v is not None}


def test_quarantine_keeps_bodies(spark, data_dir):
    base = f"{data_dir}/odd"
    raw = {r["request_id"]: r["body"] for r in read_table(spark, base, "order_requests").collect()}
    for r in catalog.quarantine_rejects(spark, base).collect():
        assert r["body"] == raw[r["request_id"]]


def test_duplicate_order_ids(spark, data_dir):
    base = f"{data_dir}/odd"
    reqs = _requests(spark, base).collect()
    stored = {r["id"].lower() for r in read_table(spark, base, "stored_orders").select("id").collect()}
    by_id = {}
    for r in reqs:
        reason, parsed = rules.classify(r["body"])
        if reason in (None, "missing_lines", "null_line") and parsed["id"] is not None:
            by_id.setdefault(parsed["id"], []).append((r["received_at"], r["request_id"]))
    want = {
        k: (len(v), min(v)[1], k in stored) for k, v in by_id.items() if len(v) >= 2 or k in stored
    }
    got = {r["id"]: (r["request_count"], r["first_request_id"], r["in_store"]) for r in catalog.duplicate_order_ids(spark, base).collect()}
    assert got == want


def test_split_rejects_partitions_rows(spark, data_dir):
    classified = ingest.classify_requests(_requests(spark, f"{data_dir}/odd"))
    usable, rejected = ingest.split_rejects(classified)
    total = classified.count()
    assert usable.count() + rejected.count() == total
    assert usable.where("reject_reason is not null").count() == 0
    assert rejected.where("reject_reason is null").count() == 0
