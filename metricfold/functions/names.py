"""StatsD bucket names: sanitizing and splitting by templates.

Both are column expressions, so a table of names of any size is handled on
the executors with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricfold.functions.values import entries_to_map, kv

# Filter/template pairs applied when none are given.
DEFAULT_TEMPLATES = (
    "cpu.* measurement.field.host",
    "cpu.idle.* measurement.measurement.host",
    "* measurement.measurement.field",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_of(line) -> Column:
    """Bucket name of a StatsD line: text before the first colon, then before the first comma."""
    return F.substring_index(F.substring_index(_col(line), ":", 1), ",", 1)


def _sanitized(name) -> Column:
    """White-space runs to ``_``, ``/`` to ``-``, then anything outside ``[A-Za-z0-9_\\-.;=]`` removed."""
    n = F.regexp_replace(_col(name), r"[ \t\n\f\r]+", "_")
    n = F.regexp_replace(n, "/", "-")
    return F.regexp_replace(n, r"[^a-zA-Z0-9_\-.;=]", "")


def upstream_name(name) -> Column:
    """The sanitized name with dots as underscores."""
    return F.regexp_replace(_sanitized(name), r"\.", "_")


def converted_name(name) -> Column:
    """The sanitized name with ``.`` as ``_`` and then ``-`` as ``__``."""
    return F.regexp_replace(F.regexp_replace(_sanitized(name), r"\.", "_"), "-", "__")


def _parse_template(spec: str) -> tuple[list[str], list[str]]:
    parts = spec.split()
    if len(parts) != 2:
        raise ValueError(f"a template is 'filter template', got {spec!r}")
    return parts[0].split("."), parts[1].split(".")


def template_split(name, templates=DEFAULT_TEMPLATES) -> Column:
    """Struct of (measurement, field, tags) for a dotted name.

    A filter matches when each of its dot parts equals the name's part at the
    same place (``*`` matches any one part; the name may have more parts).
    Among the matching filters the one with the most literal parts wins, and
    the earlier one on a tie. Template parts give each name part a role:
    ``measurement`` parts join with ``_``, ``field`` parts join with ``_``
    (``value`` when there are none), and any other word is a tag name. A name
    that no filter matches keeps its whole text as the measurement.
    """
    n = _col(name)
    parts = F.split(n, r"\.", -1)
    size = F.size(parts)
    ranked = sorted(
        enumerate(_parse_template(t) for t in templates),
        key=lambda it: (-sum(p != "*" for p in it[1][0]), it[0]),
    )

    def part(i: int) -> Column:
        return F.when(size > i, F.element_at(parts, i + 1))

    def split_by(roles: list[str]) -> Column:
        meas = [part(i) for i, r in enumerate(roles) if r == "measurement"]
        field = [part(i) for i, r in enumerate(roles) if r == "field"]
        tags = [kv(F.lit(r), part(i)) for i, r in enumerate(roles) if r not in ("measurement", "field")]
        field_txt = F.concat_ws("_", *field) if field else F.lit("")
        return F.named_struct(
            F.lit("measurement"), F.concat_ws("_", *meas) if meas else F.lit(""),
            F.lit("field"), F.when(field_txt == "", F.lit("value")).otherwise(field_txt),
            F.lit("tags"), entries_to_map(F.filter(F.array(*tags), lambda e: e["v"].isNotNull()))
            if tags else F.create_map().cast("map<string,string>"),
        )

    out = F.named_struct(
        F.lit("measurement"), n, F.lit("field"), F.lit("value"),
        F.lit("tags"), F.create_map().cast("map<string,string>"),
    )
    for _, (flt, roles) in reversed(ranked):
        cond = size >= len(flt)
        for i, p in enumerate(flt):
            if p != "*":
                cond = cond & (part(i) == p)
        out = F.when(cond, split_by(roles)).otherwise(out)
    return out
