"""Cleansing rules. Each accepts any value and never fails a job, with or without ANSI mode."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.columns import ColumnOrName, column, map_lookup, quoted


def decode(
    code: ColumnOrName, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces; `default` if unmapped."""
    invalid_codes = [key for key in labels if key != key.strip(" ").upper()]
    if invalid_codes:
        raise ValueError(f"codes must be trimmed and in upper case: {invalid_codes}")
    return F.coalesce(map_lookup(F.upper(F.trim(code)), labels), F.lit(default))


def expand_abbreviation(
    text: ColumnOrName, expansions: Mapping[str, str], if_null: str
) -> Column:
    """Expand an abbreviation on an exact match, leaving other text unchanged."""
    return F.coalesce(map_lookup(text, expansions), text, F.lit(if_null))


def parse_date_key(col_name: str) -> Column:
    """Parse an eight-digit yyyyMMdd integer as a date, returning null if it is invalid.

    Uses arithmetic instead of a date parser to avoid string conversion and exceptions on invalid
    keys, which matters on a column that is read for every sales row.
    """
    key = quoted(col_name)
    year = f"({key} div 10000)"
    month = f"({key} div 100 % 100)"
    day = f"({key} % 100)"
    return F.expr(f"""CASE WHEN {key} < 10000000 OR {key} > 99999999 THEN NULL
                 WHEN {month} = 0 OR {month} > 12 OR {day} = 0 THEN NULL
                 WHEN {day} > 28 AND {day} > day(last_day(make_date({year}, {month}, 1))) THEN NULL
                 ELSE make_date({year}, {month}, {day}) END""")


def null_if_out_of_range(
    date_col: ColumnOrName, earliest: date, latest: date
) -> Column:
    """Return the date if it is within the inclusive bounds, else null. Accepts ISO strings."""
    date_col = column(date_col).try_cast("date")
    return F.when(date_col.between(earliest, latest), date_col)


def strip_prefix(text: ColumnOrName, length: int) -> Column:
    """Remove the first `length` characters, returning an empty string if nothing remains."""
    return F.substr(text, F.lit(length + 1))


def replace_text(text: ColumnOrName, old: str, new: str = "") -> Column:
    """Replace every occurrence of `old` with `new`, which defaults to an empty string."""
    return F.replace(text, F.lit(old), F.lit(new))


def normalize_identifier(identifier: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits, in upper case; return null if none remain."""
    return F.nullif(
        F.upper(F.regexp_replace(identifier, "[^A-Za-z0-9]", "")), F.lit("")
    )
