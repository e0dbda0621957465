"""Declarative data checks: uniqueness and presence of values.

A table's checks are evaluated with one aggregation for all not-null tests
and one grouping per unique test; the report is a DataFrame with one row
per test, so every test runs even when others fail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "model_name string, column_name string, test_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    column: str
    test: str  # 'unique' or 'not_null'


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null values (or tuples) found in more than one row, with their counts."""
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows missing a value in ``col``."""
    return df.where(F.col(col).isNull())


def run_checks(spark: SparkSession, model_name: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """One report row per check: failures and whether it passed.

    For 'unique' the failures are the distinct non-null values found in more
    than one row; for 'not_null' the rows with a null.
    """
    parts = []
    nulls = [c for c in checks if c.test == "not_null"]
    if nulls:
        wide = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"_{i}") for i, c in enumerate(nulls)])
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(c.column).alias("column_name"), F.lit("not_null").alias("test_name"),
                     F.col(f"_{i}").cast("bigint").alias("failures"))
            for i, c in enumerate(nulls)
        ]))))
    for c in checks:
        if c.test == "unique":
            n = check_unique(df, [c.column]).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(n.select(F.lit(c.column).alias("column_name"), F.lit("unique").alias("test_name"),
                                  F.col("failures").cast("bigint")))
        elif c.test != "not_null":
            raise ValueError(f"unknown test {c.test!r}")
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(model_name).alias("model_name"), "column_name", "test_name", "failures",
                      (F.col("failures") == 0).alias("passed"))
