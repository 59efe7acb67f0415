"""Customers recognised under several spellings, compared with all pairs."""

import random

from orderlake.operators.customers import match_customers, similar_names

COLUMNS = "found_in string, id string, customer_name string, customer_address string, customer_phone_number string"


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_at_one_address_match_all_pairs(spark):
    pick = random.Random(5)
    names = {"".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(250)}
    people = [(f"{place}{name}", place, name) for place in ("x", "y") for name in sorted(names)[:: 1 if place == "x" else 3]]
    found = similar_names(spark.createDataFrame(people, "person string, address string, name string")).collect()
    expected = {(p, q) for p, at, a in people for q, to, b in people if p < q and at == to and _edits(a, b) <= 2}
    assert len(found) == len(expected)
    assert {(r["a"], r["b"]) for r in found} == expected


def _plain(text):
    return " ".join((text or "").lower().split())


def _digits(text):
    digits = "".join(c for c in text or "" if c in "0123456789")
    return digits[1:] if len(digits) == 11 and digits[0] == "1" else digits


def _same(a, b):
    if _digits(a[4]) and _digits(a[4]) == _digits(b[4]):
        return True
    names, places = (_plain(a[2]), _plain(b[2])), (_plain(a[3]), _plain(b[3]))
    return all(names) and all(places) and places[0] == places[1] and _edits(*names) <= 2


def test_linked_orders_are_one_customer(spark):
    pick = random.Random(7)
    # customers made up for the test
    names = ["Ada Lind", "ada  lind ", "Ada Lnd", "Ad Lnd", "Bo", "B", None, " ", "Émile Roux", "Emile Roux"]
    places = ["1 Elm St", " 1  ELM st", "2 Oak Rd", None, ""]
    phones = [None, "", "555 0100", "+1 (212) 555-0100", "2125550100", "none"]
    orders = [("ab"[i % 2], f"{i % 55:02d}", pick.choice(names), pick.choice(places), pick.choice(phones + [None] * 9 + [str(i)])) for i in range(60)]
    group = list(range(len(orders)))
    for i, a in enumerate(orders):
        for j, b in enumerate(orders[:i]):
            if _same(a, b):
                group = [group[j] if g == group[i] else g for g in group]
    members = [[orders[j][1] for j, g in enumerate(group) if g == mine] for mine in group]
    expected = sorted((o[0], o[1], min(ids), len(ids)) for o, ids in zip(orders, members))
    assert sorted(map(tuple, match_customers(spark.createDataFrame(orders, COLUMNS)).collect())) == expected
    assert match_customers(spark.createDataFrame([], COLUMNS)).count() == 0
