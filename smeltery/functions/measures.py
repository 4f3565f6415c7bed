"""Numeric aggregates and predicates shared by the reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.columns import ColumnOrName, column


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `amount`, optionally filtered by `where`; return 0 if there are no non-null values."""
    filtered_amount = amount if where is None else F.when(where, column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0))


def is_finite(amount: ColumnOrName) -> Column:
    """Return true for a finite number; false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(column(amount).cast("double")) < math.inf, F.lit(False))
