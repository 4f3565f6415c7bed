"""Helpers for referencing columns by name and combining column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: `monotonically_increasing_id` is the partition id times this, plus the row's index within it.
IDS_PER_PARTITION = 1 << 33


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def column(source: ColumnOrName) -> Column:
    """Return the column with exactly this name; a `Column` is passed through."""
    # `F.col` makes four times as many JVM calls, and every operator uses this helper.
    return F.expr(quoted(source)) if isinstance(source, str) else source


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def all_not_null(cols: Iterable[ColumnOrName]) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this does not treat NaN as missing."""
    return all_of(F.isnotnull(column(source)) for source in cols)


def to_comparable_struct(cols: Iterable[ColumnOrName]) -> Column:
    """Build a struct that compares lexicographically by the columns, regardless of their names."""
    return F.struct(
        *(column(col).alias(f"step_{index}") for index, col in enumerate(cols))
    )


def map_lookup(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up the key in a small literal map, returning null if it is missing."""
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)


def row_index_in_partition() -> Column:
    """Return the row's zero-based index within its partition."""
    return F.monotonically_increasing_id() % IDS_PER_PARTITION
