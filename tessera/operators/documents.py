"""Document collections: flat parent rows, child tables per array, ordinals.

Documents arrive as Extended JSON with ``{"$oid": ...}`` ids and
``{"$date": {"$numberLong": ...}}`` dates. Staging keeps one flat text row per
document: ids and dates become scalars, an embedded object collapses to its
first field (``client: {id: X}`` becomes ``X``), and an array is replaced by a
reference to its parent, its elements going to a child table of their own.
Fields are bound by name, so reordered or missing fields cannot shift values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import bdate, oid
from tessera.operators.keys import dense_ids


def is_oid(t: T.DataType) -> bool:
    return isinstance(t, T.StructType) and [f.name for f in t.fields] == ["$oid"]


def is_bdate(t: T.DataType) -> bool:
    return isinstance(t, T.StructType) and [f.name for f in t.fields] == ["$date"]


def scalar_text(c: Column, t: T.DataType) -> Column:
    """A document value as staging text: oids and dates unwrapped, objects collapsed."""
    if is_oid(t):
        return oid(c)
    if is_bdate(t):
        return bdate(c)
    if isinstance(t, T.StructType):
        first = t.fields[0]
        return scalar_text(c.getField(first.name), first.dataType)
    if isinstance(t, (T.StringType, T.TimestampNTZType, T.TimestampType)):
        return c
    return c.cast(T.StringType())


def flatten_documents(docs: DataFrame, key: str = "_id") -> DataFrame:
    """One flat text row per document; arrays become the document's key when present."""
    parent = oid(F.col(key))
    cols = []
    for f in docs.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.when(c.isNotNull(), parent).alias(f.name))
        else:
            cols.append(scalar_text(c, f.dataType).alias(f.name))
    return docs.select(*cols)


def explode_children(
    docs: DataFrame,
    field: str,
    key: str = "_id",
    coalesce_into: dict[str, str] | None = None,
) -> DataFrame:
    """Child table of array ``field``: one text row per element, in array order.

    Columns: ``<field>_id`` (the parent's id), ``pos`` (1-based), then the
    element's fields as text. An empty or NULL array gives no rows.
    ``coalesce_into`` maps a field to a fallback field read when it is NULL;
    the fallback is then dropped (order statuses keep the opening status's
    ``order_date`` as its ``time``).
    """
    element = docs.schema[field].dataType.elementType
    exploded = docs.select(
        oid(F.col(key)).alias(f"{field}_id"), F.posexplode(F.col(f"`{field}`")).alias("pos", "_el")
    )
    coalesce_into = coalesce_into or {}
    dropped = set(coalesce_into.values())
    cols = [F.col(f"{field}_id"), (F.col("pos") + 1).cast("int").alias("pos")]
    for f in element.fields:
        if f.name in dropped:
            continue
        value = scalar_text(F.col("_el").getField(f.name), f.dataType)
        if f.name in coalesce_into:
            fallback = element[coalesce_into[f.name]]
            value = F.coalesce(value, scalar_text(F.col("_el").getField(fallback.name), fallback.dataType))
        cols.append(value.alias(f.name))
    return exploded.select(*cols)


def explode_ordered_dishes(order_docs: DataFrame) -> DataFrame:
    return explode_children(order_docs, "ordered_dish")


def explode_statuses(order_docs: DataFrame) -> DataFrame:
    return explode_children(order_docs, "statuses", coalesce_into={"time": "order_date"})


def explode_menu(restaurant_docs: DataFrame) -> DataFrame:
    return explode_children(restaurant_docs, "menu")


# Array fields of each collection that become child tables, with their presets.
CHILD_TABLES = {
    "orders": {"ordered_dish": explode_ordered_dishes, "statuses": explode_statuses},
    "restaurants": {"menu": explode_menu},
    "clients": {},
}


def number_documents(docs: DataFrame, key: str = "_id") -> DataFrame:
    """Dense 1-based ordinal of each document by its id text in byte order."""
    ids = docs.select(oid(F.col(key)).alias(key))
    return dense_ids(ids, [key], id_col="ordinal")


def changed_since(docs: DataFrame, watermark, time_col: str = "update_time") -> DataFrame:
    """Documents whose update time, cut to whole seconds, is strictly after ``watermark``.

    A change later in the same second as the watermark is therefore skipped;
    the warehouse loads compare at full precision instead. ``watermark`` must
    not be None.
    """
    if watermark is None:
        raise ValueError("no document watermark is stored; run a full load first")
    ts = bdate(F.col(time_col))
    return docs.where(F.date_trunc("second", ts).cast(T.TimestampNTZType()) > F.lit(watermark).cast(T.TimestampNTZType()))


def first_value(c: Column, t: T.DataType) -> Column:
    """A value as text; of an object the first of its values that is not NULL, however deep."""
    if isinstance(t, T.StructType):
        return F.coalesce(*[first_value(c.getField(f.name), f.dataType) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return F.to_json(c)
    return c.cast(T.StringType())


def flatten_found(docs: DataFrame, key: str = "_id") -> DataFrame:
    """One text row per document with every field found in its schema; arrays become the document's key when present."""
    parent = first_value(F.col(key), docs.schema[key].dataType)
    return docs.select(*[
        (F.when(F.col(f"`{f.name}`").isNotNull(), parent) if isinstance(f.dataType, T.ArrayType)
         else scalar_text(F.col(f"`{f.name}`"), f.dataType)).alias(f.name) for f in docs.schema.fields])


def array_fields(docs: DataFrame) -> list[str]:
    return [f.name for f in docs.schema.fields if isinstance(f.dataType, T.ArrayType)]


def found_children(docs: DataFrame, field: str, key: str = "_id") -> DataFrame:
    """``parent_id, pos, element`` of any array field, ``pos`` from 1 and ``element`` a map of its non-NULL values as text.

    A map holds whatever keys an element has, so elements of later loads fit the
    same table. An element that is no object has its value under ``value``.
    """
    kind = docs.schema[field].dataType.elementType
    el = F.col("_el")
    fields = [(f.name, first_value(el.getField(f.name), f.dataType)) for f in kind.fields] if isinstance(kind, T.StructType) else [
        ("value", first_value(el, kind))]
    values = F.map_filter(F.map_from_arrays(F.array(*[F.lit(n) for n, _ in fields]), F.array(*[v for _, v in fields])), lambda _, v: v.isNotNull())
    return docs.select(first_value(F.col(key), docs.schema[key].dataType).alias("parent_id"), F.posexplode(F.col(f"`{field}`")).alias("pos", "_el")).select(
        "parent_id", (F.col("pos") + 1).cast("int").alias("pos"), values.alias("element"))
