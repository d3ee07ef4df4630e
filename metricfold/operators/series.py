"""Series identity: canonical label sets, their hash names and registries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.functions.values import kv, last_wins_entries


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_labels(labels) -> Column:
    """``array<struct<name,value>>`` to (k, v) entries sorted by name in byte order.

    A name that repeats keeps its last value.
    """
    entries = F.transform(_col(labels), lambda l: kv(l["name"], l["value"]))
    return F.array_sort(last_wins_entries(entries))


def entries_text(entries) -> Column:
    """``k=v`` pairs of sorted entries joined with commas, unescaped."""
    return F.array_join(F.transform(_col(entries), lambda e: F.concat(e["k"], F.lit("="), e["v"])), ",")


def series_id(entries) -> Column:
    """``t_`` plus the lower-case hex MD5 of :func:`entries_text`."""
    return F.concat(F.lit("t_"), F.md5(entries_text(entries)))


def tags_key(tags) -> Column:
    """A map's entries sorted by key: an orderable, groupable stand-in for the map."""
    return F.array_sort(F.map_entries(_col(tags)))


def series_identity(series: DataFrame) -> DataFrame:
    """One row per distinct label set with its ``series_id``, label map and label JSON."""
    canon = series.select(canonical_labels("labels").alias("_e")).distinct()
    labels = F.map_from_entries(F.col("_e"))
    return canon.select(series_id("_e").alias("series_id"), labels.alias("labels"), F.to_json(labels).alias("labels_json"))


def register_new(candidates: DataFrame, registry: DataFrame | None, key: list[str]) -> DataFrame:
    """Rows of ``candidates`` whose key is not yet in ``registry``.

    The registry holds one row per series, so it grows with the number of
    series rather than with the data; the anti-join shuffles both on the key
    (or broadcasts the registry when Spark's size estimate allows). The
    result keeps the candidates' column order, so appended files share one
    layout.
    """
    if registry is None:
        return candidates
    return candidates.join(registry.select(*key).distinct(), key, "left_anti").select(*candidates.columns)
