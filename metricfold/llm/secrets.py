"""Secrets in texts: patterns that stand alone, and credentials made of several parts.

An assignment to a key such as ``token``, a cloud access key and a long
hexadecimal string count by themselves. A user name, an encoded string or a
service address means little alone: these weak candidates are reported only
where complementary parts occur within one scope of the text. Only built-in
functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.llm.workspace import folded, stored

SPAN = "array<struct<start:int,place:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Pattern:
    """``kind`` of span: matches of ``regex`` whose group ``group`` has ``shortest`` characters and matches all of ``also``."""

    kind: str
    regex: str
    group: int = 0
    shortest: int = 1
    also: tuple[str, ...] = ()


#: Kinds that are reported wherever they match, in the order that sorts spans with the same start.
ALONE = (
    Pattern("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}"),  # a run of hexadecimal digits matches whole or not at all
)
#: Weak candidates by the part they play.
PARTS = (
    Pattern("identifier", r"""(?i:user(?:name)?|login|account|client_id|key_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 1, 3),
    Pattern("encoded", r"[A-Za-z0-9+/]{32,}={0,2}", 0, 32, ("[0-9]", "[a-z]", "[A-Z]")),
    Pattern("endpoint", r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""),
)


def spans(text: Column, pattern: Pattern, place: int) -> Column:
    """Leftmost non-overlapping matches as structs; positions are code points, the end is exclusive."""
    regex = F.lit(pattern.regex)
    matches = F.regexp_extract_all(text, regex, F.lit(0))
    between = F.slice(F.split(text, pattern.regex, -1), 1, F.size(matches))

    def step(at: Column, x: Column) -> Column:
        start = at["next"] + F.length(x["gap"])
        end = start + F.length(x["found"])
        value = F.regexp_extract(x["found"], pattern.regex, pattern.group)
        good = F.length(value) >= pattern.shortest
        for other in pattern.also:
            good = good & value.rlike(other)
        span = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(pattern.kind).alias("kind"), end.alias("end"))).cast(SPAN)
        return F.struct(end.alias("next"), F.when(good, F.concat(at["spans"], span)).otherwise(at["spans"]).alias("spans"))

    pairs = F.zip_with(between, matches, lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    none = F.array().cast(SPAN)
    found = folded(pairs, F.struct(F.lit(0).alias("next"), none.alias("spans")), step, "spans")
    return F.when(text.rlike(pattern.regex), found).otherwise(none)


def _not_covered(parts: DataFrame, key: list[str]) -> DataFrame:
    """The spans that count by themselves, and the weak candidates that overlap none of them."""
    order = Window.partitionBy(*key).orderBy("start", "place", "end")
    alone = F.col("place") < len(ALONE)
    behind = F.max(F.when(alone, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(alone, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = F.coalesce(behind <= F.col("start"), F.lit(True)) & F.coalesce(ahead >= F.col("end"), F.lit(True))
    return parts.withColumn("free", free).where(alone | F.col("free")).drop("free")


def _in_scope(parts: DataFrame, key: list[str], scope: int) -> DataFrame:
    """The weak candidates with their complements within ``scope`` characters.

    An ordered sweep over a text's parts gives each one the nearest part of every
    role before and after it, which decides the interval join without its pairs.
    A secret needs an identifier in scope, an identifier a secret, and an
    endpoint both.
    """
    order = Window.partitionBy(*key).orderBy("start", "place", "end")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)

    def near(role: str) -> Column:
        is_role = F.col("role") == role
        behind = F.max(F.when(is_role, F.col("end"))).over(before)
        ahead = F.min(F.when(is_role, F.col("start"))).over(after)
        return F.coalesce(F.col("start") - behind <= scope, F.lit(False)) | F.coalesce(ahead - F.col("end") <= scope, F.lit(False))

    judged = parts.withColumns({"by_identifier": near("identifier"), "by_secret": near("secret")})
    linked = (
        F.when(F.col("role") == "secret", F.col("by_identifier"))
        .when(F.col("role") == "identifier", F.col("by_secret"))
        .otherwise(F.col("by_identifier") & F.col("by_secret"))
    )
    return judged.where((F.col("place") >= len(ALONE)) & linked)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """``doc_id``, ``alone`` and ``spans`` for every row of ``docs``.

    Both are arrays of (start, place, kind, end), sorted: the spans that count by
    themselves, and all spans with the linked parts. A null text is empty and has
    none. Repeated rows have the same spans each. The work on a text grows about in
    proportion to its length and its matches, however many.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.col(doc_id).alias("id"),
        F.xxhash64(body).alias("text_key"),
        F.array_sort(F.concat(*(spans(body, p, i) for i, p in enumerate(ALONE)))).alias("alone"),
        F.concat(*(spans(body, p, i + len(ALONE)) for i, p in enumerate(PARTS))).alias("weak"),
    )
    found = stored(found, "spans")
    parts = found.where(F.size("weak") > 0).select("id", "text_key", F.explode(F.concat("alone", "weak")).alias("part")).select("id", "text_key", "part.*").distinct()
    parts = _not_covered(parts, ["id", "text_key"]).withColumn(
        "role", F.when(F.col("kind").isin("identifier", "endpoint"), F.col("kind")).when(F.col("kind") == "access", F.lit("identifier")).otherwise(F.lit("secret"))
    )
    linked = _in_scope(parts, ["id", "text_key"], scope).groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "place", "kind", "end")).alias("linked"))
    joined = found.alias("f").join(linked.alias("l"), F.col("f.id").eqNullSafe(F.col("l.id")) & (F.col("f.text_key") == F.col("l.text_key")), "left")
    return joined.select(F.col("f.id").alias(doc_id), "alone", F.array_sort(F.concat("alone", F.coalesce("linked", F.array().cast(SPAN)))).alias("spans"))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(found: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint")
