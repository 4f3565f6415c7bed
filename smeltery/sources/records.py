"""Parse CSV lines into typed records and infer schemas from their values.

Inputs are data lines: `line_text` plus the `header` column names from the line's source file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions import csv_text
from smeltery.functions.columns import column, quoted

RESCUED_DATA = "_rescued_data"


class RecordParser:
    """Parses data lines into the schema's columns, `_rescued_data` and the `keep` columns.

    Fields are matched to columns by header name, ignoring order and case; empty or missing fields
    become null. Parsing never fails or drops data: a field that cannot be cast or has no matching
    column goes to `_rescued_data`, a JSON object mapping field names to raw text.

    The expressions are built once so that a stream can reuse them across micro-batches.
    """

    def __init__(self, schema: StructType, keep: Sequence[str] = ()):
        self._names = [column(name) for name in schema.names]
        self._keep = [column(name) for name in keep]
        self._fields = _prevent_inlining(csv_text.split_fields("line_text")).alias(
            "_fields"
        )
        self._positions = {}
        self._values = {}
        used_positions = []
        for index, field in enumerate(schema):
            position = f"_position_{index}"
            sql_type = field.dataType.simpleString()
            self._positions[position] = csv_text.header_index(
                "_header", field.name.lower()
            )
            self._values[field.name] = csv_text.try_cast_text(
                F.get("_fields", position), sql_type
            )
            used_positions.append(F.nvl2(column(field.name), position, F.lit(-1)))
        self._leftovers = _prevent_inlining(
            _leftovers(F.array_remove(F.array(*used_positions), -1))
        )
        self._rescued = _to_rescued_json(F.col("_leftovers")).alias(RESCUED_DATA)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each line into one typed record."""
        return (
            lines.withColumnRenamed("header", "_header")
            .select(self._fields, "_header", *self._keep)
            .withColumns(self._positions)
            .withColumns(self._values)
            .withColumn("_leftovers", self._leftovers)
            .select(*self._names, self._rescued, *self._keep)
        )


def _prevent_inlining(value: Column) -> Column:
    """Wrap `value` in a one-row generator so Spark cannot inline it into downstream filters."""
    return F.explode(F.array(value))


def _leftovers(used_positions: Column) -> Column:
    """Return a line's fields, header and `unused` positions, or null if nothing is unparsed."""
    unused = F.array_except(
        F.sequence(F.lit(0), F.size("_fields") - 1), used_positions
    ).alias("unused")
    has_unparsed_fields = F.size(F.array_remove("_fields", "")) > F.size(used_positions)
    return F.when(has_unparsed_fields, F.struct("_fields", "_header", unused))


def _to_rescued_json(unparsed: Column) -> Column:
    fields = unparsed["_fields"]
    header = unparsed["_header"]
    unused = unparsed["unused"]

    def build_entry(position: Column) -> Column:
        name = csv_text.field_name(header, position)
        return F.struct(name.alias("key"), F.get(fields, position).alias("value"))

    # Higher-order functions bypass codegen, so avoid them for a single new column or bad value.
    single_json = F.to_json(F.map_from_entries(F.array(build_entry(unused[0]))))
    entries = F.filter(
        F.transform(unused, build_entry), lambda entry: entry["value"] != ""
    )
    return F.when(F.size(unused) == 1, single_json).when(
        F.size(unused) > 1, csv_text.to_json_object(entries)
    )


def parse_rescued_data() -> Column:
    """Parse `_rescued_data` into a map of field names to raw text."""
    return F.from_json(RESCUED_DATA, "map<string,string>")


def promote_rescued(df: DataFrame, name: str, sql_type: str = "string") -> DataFrame:
    """Move the rescued field `name` to a new column, as if it had always been in the schema.

    Values that cannot be cast to `sql_type` remain in `_rescued_data`.
    """
    key = F.lit(name.lower())
    insert_at = df.columns.index(RESCUED_DATA)
    remaining = F.filter(F.map_entries("_found"), lambda entry: entry["key"] != key)
    updated_json = F.when(column(name).isNotNull(), csv_text.to_json_object(remaining))
    return (
        df.withColumn("_found", parse_rescued_data())
        .withColumn(
            name, csv_text.try_cast_text(F.try_element_at("_found", key), sql_type)
        )
        .withColumn(RESCUED_DATA, updated_json.otherwise(F.col(RESCUED_DATA)))
        .select(*map(quoted, [*df.columns[:insert_at], name, *df.columns[insert_at:]]))
    )


def compute_type_stats(lines: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute `value_count` and the range of type ranks per `group_by` and field `position`.

    Merge ranges across groups with `min` and `max`; `csv_text.common_type` resolves the SQL type.
    """
    fields = F.posexplode(csv_text.split_fields("line_text")).alias("position", "text")
    return (
        lines.select(*group_by, fields)
        .filter("text != ''")
        .withColumn("rank", csv_text.type_rank(F.col("text")))
        .groupBy(*group_by, "position")
        .agg(
            F.count("*").alias("value_count"),
            F.min("rank").alias("lowest_rank"),
            F.max("rank").alias("highest_rank"),
        )
    )


def infer_schema(lines: DataFrame, header: Sequence[str]) -> StructType:
    """Infer the narrowest types that fit all values in a file. Empty columns default to string."""
    type_stats = compute_type_stats(lines).filter(F.col("position") < len(header))
    sql_type = csv_text.common_type(F.col("lowest_rank"), F.col("highest_rank"))
    types_by_position = dict(type_stats.select("position", sql_type).collect())
    types = {
        name: types_by_position.get(header.index(name), "string") for name in header
    }
    return StructType.fromDDL(
        ", ".join(f"{quoted(name)} {types[name]}" for name in types)
    )
