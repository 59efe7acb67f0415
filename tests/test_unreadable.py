"""Results that the strict reader fails on, and orders sent twice. All documents and ids are made up."""

import datetime as dt
import json

import pytest

from orderlake.operators.reports import resubmitted_orders
from orderlake.operators.unreadable import quarantine_results, undecodable_results

ID = "0a0a0a0a-1111-4222-8333-0b0b0b0b0b0b"


def order(**changes):
    line = {"Id": ID, "Price": 4.5, "Quantity": 2, "Product": None}
    whole = {"Id": ID, "CustomerName": None, "OrderProducts": [line], "TotalPrice": 4.50, "OrderDate": "2026-03-01T10:00:00.1234567"}
    return whole | changes


def line(**changes):
    return order(OrderProducts=[order()["OrderProducts"][0] | changes])


OBJECTS = [
    (json.dumps(order()), None),
    ("", None),
    ("null", None),
    ("{}", "missing_lines"),
    (" ", "malformed_json"),
    (json.dumps(order())[:-9], "malformed_json"),
    (json.dumps(order()) + "{}", "malformed_json"),
    (json.dumps(order()) + ",1", "malformed_json"),
    (json.dumps([order()]), "bad_value"),
    ("7", "bad_value"),
    (json.dumps(order(Id="x")), "bad_value"),
    (json.dumps(order(Id=None)), "bad_value"),
    (json.dumps(order(TotalPrice="4.50")), "bad_value"),
    (json.dumps(order(TotalPrice=1.005)), "bad_value"),
    (json.dumps(order(TotalPrice=None)), "bad_value"),
    (json.dumps(order(OrderDate="yesterday")), "bad_value"),
    (json.dumps(order(OrderDate="2026-03-01")), None),
    (json.dumps(order(CustomerName=5)), "bad_value"),
    (json.dumps(order(OrderProducts={})), "bad_value"),
    (json.dumps(order(OrderProducts=None)), "missing_lines"),
    (json.dumps(order(OrderProducts=[])), None),
    (json.dumps(order(OrderProducts=[None])), "null_line"),
    (json.dumps(order(OrderProducts=[None], Id="x")), "bad_value"),
    (json.dumps(order(totalPrice="ignored")), None),
    (json.dumps(line(Quantity=1.5)), "bad_value"),
    (json.dumps(line(Quantity="2")), "bad_value"),
    (json.dumps(line(Quantity=2**31)), "bad_value"),
    (json.dumps(line(Product={"Id": ID, "Name": "x", "Price": 1})), None),
    (json.dumps(line(Product={"Id": ID, "Name": "x", "Price": None})), "bad_value"),
    (json.dumps(line(Product=[])), "bad_value"),
]
LISTS = [
    ("[]", None),
    ("null", None),
    (json.dumps([order(), None]), None),
    (json.dumps([order(), order(OrderProducts=None)]), "missing_lines"),
    (json.dumps([order(OrderProducts=[None]), order(Id=1)]), "bad_value"),
    (json.dumps(order()), "bad_value"),
    ("[" + json.dumps(order()), "malformed_json"),
]
OTHERS = [("7", None), ("{", "malformed_json")]


def test_first_reason_of_unreadable_results(spark):
    cases = [("one", *c) for c in OBJECTS] + [("many", *c) for c in LISTS] + [("other", *c) for c in OTHERS]
    rows = [(i, name, text, True) for i, (name, text, _) in enumerate(cases)] + [(-1, "one", "", False)]
    results = spark.createDataFrame(rows, "result_id long, procedure_name string, document string, complete boolean")
    found = {r["result_id"]: r["reason"] for r in undecodable_results(results, ("many",), ("one",)).collect()}
    assert found.pop(-1) == "incomplete"
    assert [(text, found.get(i)) for i, (_, text, _) in enumerate(cases)] == [(text, reason) for _, text, reason in cases]


def test_the_last_of_repeated_keys_counts(spark, tmp_dir):
    whole = json.dumps(order())
    cases = [('{"Id":1,' + whole[1:], None), (whole[:-1] + ',"Id":1}', "bad_value"), (whole + whole, "malformed_json"), ('{"a":1,"a"}', "malformed_json")]
    rows = [(i, "one", text, True) for i, (text, _) in enumerate(cases)]
    results = spark.createDataFrame(rows, "result_id long, procedure_name string, document string, complete boolean")
    found = {r["result_id"]: r["reason"] for r in quarantine_results(results, (), ("one",), f"{tmp_dir}/out").collect()}
    assert [found.get(i) for i in range(len(cases))] == [reason for _, reason in cases]


@pytest.mark.parametrize("minutes", [1, 10])
def test_resubmitted_orders_match_all_pairs(spark, minutes):
    start = dt.datetime(2026, 5, 1)
    sent = [(i, start + dt.timedelta(seconds=i * i * 7 % 5000, microseconds=i % 2), "ab"[i % 3 == 0]) for i in range(80)]
    sent += [(100, start, "a"), (101, start + dt.timedelta(minutes=minutes), "c"), (102, start, "c")]
    rows = spark.createDataFrame([(*s, 1) for s in sent], "request_id long, received_at timestamp, content string, total_price int")
    expected = set()
    for i, at, content in sent:
        earlier = [(t, j) for j, t, c in sent if c == content and (t, j) < (at, i) and at - t <= dt.timedelta(minutes=minutes)]
        if earlier:
            expected.add((i, max(earlier)[1], (at - max(earlier)[0]) // dt.timedelta(seconds=1)))
    found = resubmitted_orders(rows, minutes).collect()
    assert len(found) == len(expected)
    assert {(r["request_id"], r["previous_request_id"], r["seconds_after"]) for r in found} == expected
