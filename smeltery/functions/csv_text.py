"""CSV line parsing and strict type casting.

Spark's CSV reader maps fields by position, applies one header to all files of a read and keeps a
malformed record only as a whole. Rescuing individual values using each file's own header requires
field-level access.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.columns import ColumnOrName, column

#: Candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "date", "string")

# Matches a comma and the field after it, quoted (group 1) or unquoted (group 2). Possessive
# quantifiers keep matching linear in the input length.
_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*+))'

# Required string format for each type. A plain cast would also accept padding, "1d", "NaN"
# and partial dates.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted fields. Lines without quotes skip the regex.

    Delimiters are replaced with newlines, which cannot occur within a line. This avoids
    higher-order functions, so the expression remains eligible for codegen.
    """
    line = column(line)
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(","), line), _FIELD_PATTERN, "\n$1$2"
    )
    unquoted = F.replace(F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )


def parse_header(line: ColumnOrName) -> Column:
    """Parse a header line into an array of unquoted, lowercase column names."""
    return split_fields(F.lower(F.regexp_replace(line, "^\N{BYTE ORDER MARK}", "")))


def header_index(header: ColumnOrName, name: Column | str) -> Column:
    """Return the zero-based index of the name's first occurrence in the header; -1 if absent."""
    return F.array_position(header, name).cast("int") - 1


def field_name(header: Column, position: Column) -> Column:
    """Return a field's header name, or `_c<position>` if it is missing or already used."""
    name = F.get(header, position)
    positional_name = F.concat(F.lit("_c"), position)
    return F.when(header_index(header, name) == position, name).otherwise(
        positional_name
    )


def try_cast_text(text: Column, sql_type: str) -> Column:
    """Cast a string to `sql_type`, returning null if it is empty or invalid for that type."""
    if sql_type == "string":
        return F.nullif(text, F.lit(""))
    value = text.try_cast(sql_type)
    if sql_type in _TYPE_PATTERNS:
        value = F.when(text.rlike(_TYPE_PATTERNS[sql_type]), value)
    if sql_type == "double":
        # Values that overflow a double are cast to infinity.
        value = F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))
    return value


def type_rank(text: Column) -> Column:
    """Return the index in `INFERRED_TYPES` of the narrowest type the string can be cast to."""
    # Fast path: most strings start with a letter and need no regex matching.
    rank = F.when(text >= "A", INFERRED_TYPES.index("string"))
    for index, sql_type in enumerate(INFERRED_TYPES):
        rank = rank.when(try_cast_text(text, sql_type).isNotNull(), index)
    return rank


def common_type(min_rank: Column, max_rank: Column) -> Column:
    """Return the narrowest common type for a range of type ranks; only numeric types widen."""
    is_compatible = (max_rank <= INFERRED_TYPES.index("double")) | (
        min_rank == max_rank
    )
    return F.when(
        is_compatible, F.get(F.lit(list(INFERRED_TYPES)), max_rank)
    ).otherwise("string")


def to_json_object(entries: Column) -> Column:
    """Serialize an array of (key, value) structs, in order, as a compact JSON object; null if empty.

    Members are concatenated as strings because a map would reject duplicate keys.
    """
    members = F.transform(
        entries,
        lambda entry: F.btrim(
            F.to_json(F.map_from_entries(F.array(entry))), F.lit("{}")
        ),
    )
    return F.concat(
        F.lit("{"), F.nullif(F.array_join(members, ","), F.lit("")), F.lit("}")
    )
