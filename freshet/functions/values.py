"""Value helpers shared by the maintained tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loaders write this exact text for a missing value.
NULL_TEXT = "NULL"


def null_text(col: str) -> Column:
    """The column with the loader's exact ``NULL`` text read as null."""
    return F.when(F.col(col) == F.lit(NULL_TEXT), F.lit(None).cast("string")).otherwise(F.col(col)).alias(col)


def money_sum(col: str) -> Column:
    """Sum of decimal(10,2) money as decimal(20,2), null when no value."""
    return F.sum(F.col(col).cast("decimal(10,2)"))


def mean_over_present(col: str) -> Column:
    """Sum divided by the count of non-null values, as a double.

    Spelled out instead of ``avg`` so the result does not depend on decimal
    rounding of the average; null when the group has no value.
    """
    return F.try_divide(F.sum(col).cast("double"), F.count(col))
