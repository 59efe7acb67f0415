"""Trailing customer reach from stored summaries, compared with exact counts."""

import datetime as dt
import random
from decimal import Decimal

from orderlake.operators.reach import add_batch, read_summaries, trailing_reach

COLUMNS = "customer_phone_number string, total_price decimal(28,2), order_date timestamp_ntz"


def test_summaries_of_any_batches_answer_every_period(spark, tmp_dir):
    pick = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    orders = []
    for _ in range(6000):
        day = pick.choice([d for d in range(130) if d not in range(40, 60)])
        phone = pick.choice([None, "", "(555) 0000", str(pick.randint(10**6, 10**6 + 3000))])
        orders.append((phone, Decimal(pick.randint(-500, 9000)) / 100, start + dt.timedelta(days=day, minutes=pick.randint(0, 1439))))
    orders.append((None, Decimal(10) ** 25, start + dt.timedelta(days=400)))
    late = [o for o in orders if pick.random() < 0.2]
    rest = [o for o in orders if o not in late]
    for label, batch in (("b", rest[::2]), ("a", rest[1::2]), ("late", late), ("b", rest[::2])):
        add_batch(spark.createDataFrame(batch, COLUMNS), tmp_dir, label)

    rows = {r["day"]: r for r in trailing_reach(read_summaries(spark, tmp_dir)).collect()}
    assert set(rows) == {o[2].date() for o in orders}
    off = 0
    for day, row in rows.items():
        within = lambda n: [o for o in orders if dt.timedelta(0) <= day - o[2].date() < dt.timedelta(days=n)]
        for n in (7, 28, 91):
            exact = len({"".join(c for c in o[0] if c.isdigit()) for o in within(n) if o[0]})
            off += abs(row[f"customers_{n}d"] - exact) > max(1, 0.05 * exact)
        totals = [o[1] for o in within(28)]
        assert row["orders_28d"] == len(totals)
        if day.year == 2026:
            assert row["median_28d"] in totals
            least = 0.48 * len(totals) - 1
            assert sum(t <= row["median_28d"] for t in totals) >= least <= sum(t >= row["median_28d"] for t in totals)
    assert off <= 0.01 * 3 * len(rows)


def test_no_orders_have_no_reach(spark, tmp_dir):
    add_batch(spark.createDataFrame([], COLUMNS), tmp_dir, "none")
    assert trailing_reach(read_summaries(spark, tmp_dir)).count() == 0
