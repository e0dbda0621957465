"""Schema drift between an increment and its target table.

Columns are matched by name ignoring letter case, as Spark resolves them;
order and nullability never count as a change.  Three policies decide what a
write does with a difference:

* ``fail`` rejects the write before anything is staged;
* ``append_new_columns`` adds the increment's new columns to the table and
  converts incoming values to the table's existing types;
* ``sync_all_columns`` makes the table's columns and types equal to the
  increment's, rewriting the stored rows through staging.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

POLICIES = ("fail", "append_new_columns", "sync_all_columns")


class SchemaChangeError(ValueError):
    """An increment's columns differ from its target's under the fail policy."""


@dataclass(frozen=True)
class ColumnChange:
    column_name: str
    change: str  # added, dropped, retyped or case_changed
    target_type: str | None
    increment_type: str | None


def schema_diff(target: StructType, increment: StructType) -> list[ColumnChange]:
    """Column-by-column differences, in target order then new columns."""
    inc = {f.name.lower(): f for f in increment.fields}
    old = {f.name.lower(): f for f in target.fields}
    out = []
    for key, f in old.items():
        g = inc.get(key)
        if g is None:
            out.append(ColumnChange(key, "dropped", f.dataType.simpleString(), None))
        elif f.dataType != g.dataType:
            out.append(ColumnChange(key, "retyped", f.dataType.simpleString(), g.dataType.simpleString()))
        elif f.name != g.name:
            out.append(ColumnChange(key, "case_changed", f.dataType.simpleString(), g.dataType.simpleString()))
    for key, g in inc.items():
        if key not in old:
            out.append(ColumnChange(key, "added", None, g.dataType.simpleString()))
    return out


def schema_diff_frame(spark: SparkSession, target: StructType, increment: StructType) -> DataFrame:
    rows = [(c.column_name, c.change, c.target_type, c.increment_type) for c in schema_diff(target, increment)]
    return spark.createDataFrame(
        rows, "column_name string, change string, target_type string, increment_type string"
    )


def check_unchanged(target: StructType, increment: StructType) -> None:
    """Raise ``SchemaChangeError`` naming every added, dropped or retyped column."""
    changes = [c for c in schema_diff(target, increment) if c.change != "case_changed"]
    if changes:
        detail = ", ".join(f"{c.column_name} ({c.change})" for c in changes)
        raise SchemaChangeError(f"increment schema differs from the target: {detail}")


def conform(inc: DataFrame, target: StructType) -> DataFrame:
    """Select ``inc`` in the target's column names, order and types.

    Columns the increment lacks become null, as do values that the target's
    type can't hold; extra columns are left out.
    """
    have = {c.lower(): c for c in inc.columns}
    cols = []
    for f in target.fields:
        src = have.get(f.name.lower())
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(value.try_cast(f.dataType).alias(f.name))
    return inc.select(*cols)


def widened(target: StructType, increment: StructType) -> StructType:
    """The target's columns followed by the increment's new ones."""
    known = {f.name.lower() for f in target.fields}
    extra = [StructField(f.name, f.dataType, True) for f in increment.fields if f.name.lower() not in known]
    return StructType(list(target.fields) + extra)


def synced(target: StructType, increment: StructType) -> StructType:
    """The increment's columns and types, keeping the target's spelling of shared names."""
    old = {f.name.lower(): f.name for f in target.fields}
    return StructType([
        StructField(old.get(f.name.lower(), f.name), f.dataType, True) for f in increment.fields
    ])
