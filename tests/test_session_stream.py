"""Ordering sessions from a stream with late requests and restarts."""

import datetime as dt
import json
import random

from orderlake.operators.ingest import classify_requests, dedupe_requests
from orderlake.operators.reports import phone_key
from orderlake.plans import catalog
from orderlake.sources import read_table
from orderlake.streaming.session_stream import order_sessions, start_request_times, start_session_stream
from tests.compare import spark_rows

START = dt.datetime(2026, 3, 1, 22)
REQUEST = "request_id long, received_at timestamp, channel string, source_file string, body string"


def _expected(sent, gap):
    """Sessions by walking through every customer's requests: phone, first, last, ids."""
    found = []
    for request, at, phone in sorted(sent, key=lambda s: (s[2], s[1], s[0])):
        if found and found[-1][0] == phone and at - found[-1][2] <= dt.timedelta(minutes=gap):
            found[-1][2] = at
            found[-1][3].append(request)
        else:
            found.append([phone, at, at, [request]])
    return sorted((p, a, b, len(ids), sorted(ids)) for p, a, b, ids in found)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sessions_run_over_days(spark):
    pick = random.Random(1)
    sent = [(i, START + dt.timedelta(minutes=pick.randint(0, 9000)), pick.choice("aaab")) for i in range(900)]
    sent += [(1000 + i, START + dt.timedelta(minutes=15 * i), "c") for i in range(400)]  # one session of four days
    sent += [(2000, START, "d"), (2001, START + dt.timedelta(minutes=15, microseconds=1), "d"), (2002, START, "d")]
    found = order_sessions(spark.createDataFrame(sent, "request_id long, received_at timestamp, phone string"), 15)
    assert _rows(found) == _expected(sent, 15)


def test_late_requests_are_merged_in_after_a_restart(spark, tmp_dir):
    # minutes of arrival by landing; orders made up for the test
    landings = [[("1", 0), ("1", 10), ("2", 5)], [("3", 60), ("1", 40)], [("1", 25), ("3", 75)], [("2", 300)], [("2", 4), ("3", 91)]]
    # the last request of 4 comes when its session is over, yet early enough to open one of its own
    landings += [[("4", 310)], [("2", 326)], [("4", 320)], [("2", 500)]]
    sent, request = [], 0
    for landing in landings:
        rows = []
        for phone, minute in landing:
            request += 1
            at = START + dt.timedelta(minutes=minute)
            sent.append((request, at, phone))
            rows.append((request, at, "web", "f", json.dumps({"customerPhoneNumber": phone, "orderProducts": []})))
        rows += [rows[0], (-request, at, "web", "f", "{"), (-request - 100, at, "web", "f", '{"orderProducts": []}')]
        spark.createDataFrame(rows, REQUEST).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/landing")
        start_request_times(spark, f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/state", partitions=2).awaitTermination()
        query, outputs = start_session_stream(spark, f"{tmp_dir}/out", f"{tmp_dir}/state", partitions=2)
        query.awaitTermination()
        assert _rows(outputs.sessions()) == _expected(sent, 15)
    assert outputs.passed_on().where("phone = '4'").count() == 2
    passed = [i for r in outputs.passed_on().collect() for i in r["request_ids"]]
    assert len(passed) == len(set(passed)) > 0
    assert {r["request_id"] for r in outputs.set_aside().collect()} == {s[0] for s in sent} - set(passed)


def test_stream_equals_the_batch(spark, data_dir):
    base = f"{data_dir}/odd"
    usable = classify_requests(dedupe_requests(read_table(spark, base, "order_requests"))).where("reject_reason is null")
    sent = usable.select("request_id", "received_at", phone_key(usable.customer_phone_number).alias("phone")).where("phone is not null")
    assert spark_rows(catalog.stream_order_sessions(spark, base)) == spark_rows(order_sessions(sent, 15))
