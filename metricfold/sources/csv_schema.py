"""CSV uploads judged and typed by the columns of their own target table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.functions.timeutil import ns_to_timestamp
from metricfold.functions.values import parse_number
from metricfold.sources.csv_upload import LINE, fields, parse_time, upload_verdicts

WHOLE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


@dataclass(frozen=True)
class TargetColumn:
    """A column of a target table; ``size`` limits bytes of ``binary`` and characters of ``nchar``."""

    name: str
    kind: str
    size: int = 0
    tag: bool = False

    @property
    def spark_type(self) -> str:
        return {"nchar": "string"}.get(self.kind, self.kind)

    def read(self, text: Column) -> Column:
        """The typed value; NULL when the text does not fit the type."""
        if self.kind == "timestamp":
            return ns_to_timestamp(parse_time(text))
        if self.kind in WHOLE:
            low, high = WHOLE[self.kind]
            number = F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("decimal(38,0)"))
            return F.when(number.between(F.lit(low), F.lit(high)), number.try_cast(self.kind))
        if self.kind == "double":
            return parse_number(text)
        if self.kind == "binary":
            return F.when(F.octet_length(text) <= self.size, F.encode(text, "UTF-8"))
        return F.when(F.length(text) <= self.size, text)


METER = (TargetColumn("ts", "timestamp"), TargetColumn("n1", "int"), TargetColumn("n2", "double"), TargetColumn("n3", "binary", 30))
DEFAULT_SCHEMAS = {
    "plant_a.readings": METER,
    "plant_b.readings": METER,
    "fleet.trips": (
        TargetColumn("ts", "timestamp"), TargetColumn("stops", "bigint"), TargetColumn("score", "double"),
        TargetColumn("note", "nchar", 40), TargetColumn("depot", "nchar", 40, tag=True),
    ),
}


def judged_by_schema(lines: DataFrame, schemas: dict[str, tuple[TargetColumn, ...]] = DEFAULT_SCHEMAS) -> DataFrame:
    """Every line with a column for each column of any target, and ``reason``: why its whole upload is rejected.

    Fields fill a target's columns by position, tags excepted. Columns that a
    target lacks are NULL. Uploads to a target without a schema are rejected.
    """
    names = {c.name: c.spark_type for columns in schemas.values() for c in columns if not c.tag}
    base = lines.select("upload_id", "line_no", "target", F.col("text").rlike(LINE).alias("fits"), fields(F.col("text")).alias("f"))
    values = {name: F.lit(None).cast(kind) for name, kind in names.items()}
    bad = F.lit("unknown_target")
    for target, columns in schemas.items():
        own = F.col("target") == target
        loaded = [c for c in columns if not c.tag]
        problem = F.when(~F.col("fits"), F.lit("bad_quoting")).when(F.size("f") < len(loaded), F.lit("too_few_columns"))
        for at, column in enumerate(loaded, 1):
            text = F.try_element_at("f", F.lit(at))
            value = column.read(text)
            values[column.name] = F.when(own, value).otherwise(values[column.name])
            problem = problem.when(text.isNotNull() & value.isNull(), F.lit(f"bad_{column.name}"))
        bad = F.when(own, problem).otherwise(bad)
    typed = base.select("upload_id", "line_no", "target", F.size("f").alias("width"), *[v.alias(n) for n, v in values.items()], bad.alias("bad"))
    return typed.join(upload_verdicts(typed), "upload_id").select("upload_id", "line_no", "target", *names, "reason")
