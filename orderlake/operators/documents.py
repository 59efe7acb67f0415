"""JSON documents: stored-query results in, order documents out.

A stored query returns one JSON text split over rows (``result_id, seq,
fragment``), cut at arbitrary points. :func:`reassemble` rebuilds each text;
:func:`decode_lists` and :func:`decode_objects` read it strictly --
PascalCase keys only, as the database's readers expect -- and
:func:`export_json` writes orders out as camelCase or PascalCase documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from orderlake.schema import LINES, ORDER, ORDER_COLUMNS, camel_case, pascal_case, renamed


def _wall_time_text(time: Column) -> Column:
    """ISO-8601 to microseconds, without an offset and without a detour by the session's zone."""
    text = time.cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


# Stored documents: PascalCase keys; the date read as text (it may carry
# seven fractional digits, which a timestamp reader would reject).
_STORED_DOC = StructType(
    [
        StructField(f.name, StringType()) if f.name == "OrderDate" else f
        for f in renamed(ORDER, pascal_case).fields
    ]
)


def reassemble(fragments: DataFrame) -> DataFrame:
    """One row per result: procedure_name, fragment_count, document, complete.

    Fragments are concatenated as text in ascending ``seq`` with nothing
    added or removed. Exact repeated rows count once (``collect_set`` drops
    them before the shuffle). ``complete`` requires no null fragment and the
    pieces to be exactly ``0 .. fragment_count-1``.
    """
    grouped = fragments.groupBy("result_id").agg(
        F.min("procedure_name").alias("procedure_name"),
        F.collect_set(F.struct("seq", "fragment")).alias("_pieces"),
    )
    return join_pieces(grouped)


def join_pieces(grouped: DataFrame, *keep: str) -> DataFrame:
    """As :func:`reassemble`, for results whose distinct ``_pieces`` are together already."""
    grouped = grouped.withColumn("_pieces", F.array_sort("_pieces"))
    seqs = F.col("_pieces.seq")
    n = F.size("_pieces")
    complete = (
        ~F.exists("_pieces", lambda p: p.getField("fragment").isNull())
        & (F.size(F.array_distinct(seqs)) == n)
        & (F.array_min(seqs) == 0)
        & (F.array_max(seqs) == n - 1)
    )
    return grouped.select(
        "result_id",
        "procedure_name",
        F.size(F.array_distinct(seqs)).alias("fragment_count"),
        F.array_join(F.col("_pieces.fragment"), "").alias("document"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        *keep,
    )


def _lower_ids(order: Column) -> Column:
    """Lower-case the order, line and product ids of a decoded order."""
    lines = F.transform(
        order.getField("order_products"),
        lambda l: l.withField("id", F.lower(l.getField("id"))).withField(
            "product",
            F.when(
                l.getField("product").isNotNull(),
                l.getField("product").withField("id", F.lower(l.getField("product").getField("id"))),
            ),
        ),
    )
    return order.withField("id", F.lower(order.getField("id"))).withField("order_products", lines)


def _from_stored(doc: Column) -> Column:
    """A decoded PascalCase order struct to the snake_case order struct."""
    date = F.regexp_replace(doc.getField("OrderDate"), r"(\.\d{6})\d+", "$1").try_cast("timestamp_ntz")
    typed = F.struct(
        *[
            (date if f.name == "order_date" else doc.getField(pascal_case(f.name))).alias(f.name)
            for f in ORDER.fields
        ]
    )
    typed = typed.withField("order_products", doc.getField("OrderProducts").cast(LINES))
    return F.when(doc.isNotNull(), _lower_ids(typed))


def decode_json_lists(docs: DataFrame, element_schema: StructType, json_col: str = "document") -> DataFrame:
    """Each JSON array document to one row per element, in array order.

    Generic form: keys match ``element_schema`` exactly (case-sensitive);
    adds ``array_index`` and a struct column ``element``. An empty document
    gives no rows.
    """
    others = [c for c in docs.columns if c != json_col]
    exploded = docs.select(
        *others, F.posexplode(F.from_json(F.col(json_col), ArrayType(element_schema))).alias("array_index", "element")
    )
    return exploded.select(*others, F.col("array_index").cast("int").alias("array_index"), "element")


def decode_json_objects(docs: DataFrame, schema: StructType, json_col: str = "document") -> DataFrame:
    """Each JSON object document to one struct column ``element`` (keys
    matched exactly), with ``found`` false and ``element`` null when the
    document is empty."""
    others = [c for c in docs.columns if c != json_col]
    found = F.coalesce(F.col(json_col) != F.lit(""), F.lit(False))
    return docs.select(*others, found.alias("found"), F.when(found, F.from_json(F.col(json_col), schema)).alias("element"))


def decode_lists(docs: DataFrame, json_col: str = "document") -> DataFrame:
    """Stored order-list documents to one order row per array element.

    Adds ``array_index`` and the order columns; an empty document gives no
    rows. Keys are matched exactly in PascalCase; no defaults are applied.
    """
    decoded = decode_json_lists(docs, _STORED_DOC, json_col)
    others = [c for c in decoded.columns if c != "element"]
    return decoded.select(*others, *[_from_stored(F.col("element")).getField(c).alias(c) for c in ORDER_COLUMNS])


def decode_objects(docs: DataFrame, json_col: str = "document") -> DataFrame:
    """Stored single-order documents to one order each; ``found`` is false
    (and the order columns null) when the document is empty."""
    decoded = decode_json_objects(docs, _STORED_DOC, json_col)
    others = [c for c in decoded.columns if c != "element"]
    return decoded.select(*others, *[_from_stored(F.col("element")).getField(c).alias(c) for c in ORDER_COLUMNS])


def order_document(orders: DataFrame, naming=camel_case) -> Column:
    """One order row as JSON text: keys renamed at every level by
    ``naming``, declared order kept, nulls written, dates to microseconds."""
    target = renamed(ORDER, naming)
    date_key = naming("order_date")
    doc = F.struct(*[F.col(c) for c in ORDER_COLUMNS]).cast(target)
    doc = doc.withField(date_key, _wall_time_text(F.col("order_date")))
    return F.to_json(doc, {"ignoreNullFields": "false"})


def export_json(orders: DataFrame, naming=camel_case) -> DataFrame:
    """``id`` and ``json_text``: one JSON document per order."""
    return orders.select("id", order_document(orders, naming).alias("json_text"))


def export_parse_roundtrip(orders: DataFrame) -> DataFrame:
    """Orders that do not survive PascalCase export and strict decoding.

    One row per differing order: id and the first differing field in
    declared order. Correct code yields no rows.
    """
    exported = orders.select(
        "id",
        F.struct(*[F.col(c) for c in ORDER_COLUMNS]).alias("_stored"),
        order_document(orders, pascal_case).alias("document"),
    )
    decoded = decode_objects(exported.select("_stored", "document"))
    checks = []
    for c in ORDER_COLUMNS:
        stored = F.col("_stored").getField(c)
        back = F.col(c)
        if c == "id":
            stored, back = F.lower(stored), F.lower(back)
        checks.append(F.when(~stored.eqNullSafe(back), F.lit(c)))
    diff = decoded.select(F.col("_stored.id").alias("id"), F.coalesce(*checks).alias("field_name"))
    return diff.where(F.col("field_name").isNotNull())
