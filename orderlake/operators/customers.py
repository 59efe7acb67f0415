"""Recognising one customer behind orders with misspelt names or missing phone numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.operators.reports import phone_key
from orderlake.sources.staging import stage

_PARTS = 3  # two edits leave one of three parts of a name as it is


def plain_text(text: Column) -> Column:
    """Lower case, trimmed, one blank for each run of white space; null if nothing is left."""
    words = F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
    return F.when(words != "", words)


def _part(name: Column, length: Column, part: Column, shift: Column) -> Column:
    """The characters of ``name`` where a name of ``length`` has its given part, moved by ``shift``; null beyond its ends."""
    start = F.floor(length * part / _PARTS)
    size = F.floor(length * (part + 1) / _PARTS) - start
    begin = start + shift
    inside = (begin >= 0) & (begin + size <= F.length(name))
    return F.when(inside, F.substring(name, (begin + 1).cast("int"), size.cast("int")))


def similar_names(people: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of people at one address whose names are one or two edits apart.

    ``people`` has ``person``, ``address`` and ``name``, no name twice at an
    address. Names are compared only if they share a third of the shorter one at
    about the same place, which names so close always do. An address with very
    many names is thereby spread over many small groups.
    """
    crowded = people.groupBy("address").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("address")
    people = people.join(crowded, "address", "left_semi")
    length = F.length("name")
    parts = people.select("address", F.col("person").alias("a"), F.col("name").alias("name_a"), length.alias("length"), F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"))
    parts = parts.withColumn("text", _part(F.col("name_a"), F.col("length"), F.col("part"), F.lit(0)))
    # the edits before an unchanged part move it; those behind it make up the rest of the difference in length
    moves = [(longer, shift) for longer in range(3) for shift in range(-2, 3) if abs(shift) + abs(longer - shift) <= 2]
    looks = F.array(*(F.struct(F.lit(longer).alias("longer"), F.lit(shift).alias("shift"), F.lit(part).alias("part")) for longer, shift in moves for part in range(_PARTS)))
    sought = (
        people.select("address", F.col("person").alias("b"), F.col("name").alias("name_b"), F.explode(looks).alias("look"))
        .select("address", "b", "name_b", "look.*", (F.length("name_b") - F.col("look.longer")).alias("length"))
        .where("length > 0")
        .withColumn("text", _part(F.col("name_b"), F.col("length"), F.col("part"), F.col("shift")))
    )
    return (
        parts.join(sought, ["address", "length", "part", "text"])
        .where((F.col("a") != F.col("b")) & (F.levenshtein("name_a", "name_b", 2) >= 0))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def match_customers(orders: DataFrame) -> DataFrame:
    """The customer of every order: ``found_in``, ``id``, ``customer_id`` and the customer's ``orders``.

    ``orders`` has ``found_in``, ``id`` and the customer's name, address and phone
    number. Orders belong together if they share a phone number, or an address and
    a name but for two edits; so do orders that are linked through others. An order
    without a phone number that lacks a name or an address stands alone. A
    customer's id is the smallest of its orders'. Orders that say the same of
    their customer are taken as one from the start, so the walk-in customer's
    many orders are no burden.
    """
    name, address = plain_text(F.col("customer_name")), plain_text(F.col("customer_address"))
    placed = name.isNotNull() & address.isNotNull()
    said = orders.select(
        "found_in",
        "id",
        phone_key(F.col("customer_phone_number")).alias("phone"),
        F.when(placed, name).alias("name"),
        F.when(placed, address).alias("address"),
    )
    person = F.when(F.coalesce("phone", "name").isNotNull(), F.md5(F.to_json(F.struct("phone", "name", "address"))))
    said = stage(said.withColumn("person", person), "customers")
    people = stage(
        said.where("person is not null")
        .groupBy("person", "phone", "name", "address")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")),
        "people",
    )
    callers, residents = people.where("phone is not null"), people.where("name is not null")
    by_phone = callers.groupBy("phone").agg(F.min("person").alias("b"))
    by_name = residents.groupBy("address", "name").agg(F.min("person").alias("person"))
    links = (
        callers.join(by_phone, "phone")
        .select(F.col("person").alias("a"), "b")
        .unionByName(residents.join(by_name.withColumnRenamed("person", "b"), ["address", "name"]).select(F.col("person").alias("a"), "b"))
        .unionByName(similar_names(by_name))
    )
    linked = connected_components(links, "a", "b")
    of_customer = people.join(linked, F.col("person") == F.col("node"), "left").select(
        "person", "first_id", "n", F.coalesce("component", "person").alias("customer")
    )
    totals = of_customer.groupBy("customer").agg(F.min("first_id").alias("customer_id"), F.sum("n").alias("orders"))
    known = said.join(of_customer.join(totals, "customer").select("person", "customer_id", "orders"), "person")
    alone = said.where("person is null").withColumns({"customer_id": F.col("id"), "orders": F.lit(1).cast("long")})
    columns = ["found_in", "id", "customer_id", "orders"]
    return known.select(columns).unionByName(alone.select(columns))
