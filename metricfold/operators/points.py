"""Point tables: last-write-wins upserts, inferred schemas and wide per-measurement tables.

Points are the long form of the schemaless parsers: one row per (payload,
line, field) with the value in the column of its kind. Every operator here
is an aggregate keyed by series and time (or by measurement and column), so
it combines map-side before its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.functions.timeutil import ns_to_timestamp
from metricfold.sources.schemaless import point_series_id

VALUE_COLUMNS = ["value_d", "value_l", "value_s", "value_b"]
KIND_COLUMN = {"double": "value_d", "long": "value_l", "unsigned": "value_s", "string": "value_s", "bool": "value_b"}
KIND_TYPE = {"double": "double", "long": "bigint", "unsigned": "decimal(20,0)", "string": "string", "bool": "boolean"}


def with_series(points: DataFrame) -> DataFrame:
    return points.select("*", point_series_id(F.col("measurement"), F.col("tags")).alias("series_id"))


def upsert(points: DataFrame, carry: tuple[str, ...] = ("measurement",)) -> DataFrame:
    """One row per (db, series_id, ts_ns, field): the write with the greatest (payload_id, pos).

    ``carry`` names columns that are the same for all points of a series.
    """
    p = with_series(points)
    last = F.max(F.struct("payload_id", "pos", "kind", *VALUE_COLUMNS)).alias("_w")
    g = p.groupBy("db", "series_id", "ts_ns", "field").agg(last, *[F.first(c).alias(c) for c in carry])
    return g.select(
        "db", *carry, "series_id", "ts_ns", "field", F.col("_w.kind").alias("kind"),
        *[F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS], F.col("_w.payload_id").alias("payload_id"),
    )


def has_value() -> Column:
    """The point's value is not NULL (NaN counts as a value)."""
    return F.col("value_d").isNotNull() | F.col("value_l").isNotNull() | F.col("value_s").isNotNull() | F.col("value_b").isNotNull()


def number() -> Column:
    """The point's value as a double where its kind is a number; NULL for text and booleans."""
    kind = F.col("kind")
    return F.when(kind == "double", F.col("value_d")).when(kind == "long", F.col("value_l").cast("double")).when(kind == "unsigned", F.col("value_s").try_cast("double"))


def infer_schema(points: DataFrame) -> DataFrame:
    """Per (db, measurement), each tag key and field with its kind, byte length and first payload.

    A field's kind is that of its first value in (payload_id, pos) order;
    ``length`` is the longest string value (or tag value) in UTF-8 bytes.
    """
    order = F.struct("payload_id", "pos")
    fields = points.groupBy("db", "measurement", F.col("field").alias("column")).agg(
        F.min_by("kind", order).alias("kind"),
        F.max(F.when(F.col("kind") == "string", F.octet_length("value_s"))).alias("length"),
        F.min("payload_id").alias("first_payload_id"),
    )
    tag_rows = points.select("db", "measurement", "payload_id", F.explode("tags").alias("column", "v"))
    tags = tag_rows.groupBy("db", "measurement", "column").agg(
        F.max(F.octet_length("v")).alias("length"), F.min("payload_id").alias("first_payload_id")
    )
    return fields.select(
        "db", "measurement", "column", F.lit(False).alias("is_tag"), "kind",
        F.when(F.col("kind") == "string", F.col("length")).cast("int").alias("length"), "first_payload_id",
    ).unionByName(
        tags.select(
            "db", "measurement", "column", F.lit(True).alias("is_tag"), F.lit("string").alias("kind"),
            F.col("length").cast("int").alias("length"), "first_payload_id",
        )
    )


#: Columns that every wide table has.
ROW_COLUMNS = ("db", "series_id", "ts", "ts_ns")


def column_names(fields: list[str], tags: list[str]) -> list[str]:
    """Names for a wide table's field and tag columns that differ whatever their case.

    A name that is taken, by ROW_COLUMNS or an earlier column, gets ``_field`` or
    ``_tag`` appended, and a number if that is taken too.
    """
    taken, names = {c.lower() for c in ROW_COLUMNS}, []
    for name, kind in [*((f, "field") for f in fields), *((t, "tag") for t in tags)]:
        free = name
        for n in range(len(taken) + 1):
            if free.lower() not in taken:
                break
            free = f"{name}_{kind}{n or ''}"
        taken.add(free.lower())
        names.append(free)
    return names


def wide_table(points: DataFrame, schema_rows: list, tag_keys: list[str]) -> DataFrame:
    """One row per (db, series_id, ts_ns): a typed column per field and a column per tag.

    ``schema_rows`` are (column, kind) pairs of the measurement's fields, a
    list as long as its schema (not its data). A value of another kind than
    its column's is ignored; per field the last write by (payload_id, pos)
    wins and an absent field keeps the earlier value. Fields and tags may have any
    name; :func:`column_names` says how clashes are named.
    """
    p = with_series(points)
    order = F.struct("payload_id", "pos")
    aggs = []
    for name, kind in schema_rows:
        src = KIND_COLUMN[kind]
        ok = (F.col("field") == name) & (F.col("kind") == kind) & F.col(src).isNotNull()
        aggs.append(F.max_by(F.col(src), F.when(ok, order)).cast(KIND_TYPE[kind]))
    for k in tag_keys:
        aggs.append(F.first(F.try_element_at(F.col("tags"), F.lit(k)), ignorenulls=True))
    g = p.groupBy("db", "series_id", "ts_ns").agg(F.count("*").alias("_rows"), *[a.alias(f"_c{i}") for i, a in enumerate(aggs)])
    names = column_names([n for n, _ in schema_rows], tag_keys)
    return g.select(
        "db", "series_id", ns_to_timestamp(F.col("ts_ns")).alias("ts"), "ts_ns", *[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)],
    )
