"""Reports on archived CSV files: inferred schemas, header drift and rescued data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import materialize, work_folder
from smeltery.functions import csv_text
from smeltery.functions.columns import map_lookup
from smeltery.functions.measures import total
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import first_per_key
from smeltery.plans.feeds import FEEDS, FEEDS_BY_NAME
from smeltery.sources import records
from smeltery.sources.archive import (
    FILE_KEY,
    extract_data_lines,
    extract_headers,
    read_archive,
)
from smeltery.tables import AppendTable


def ingest_infer_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Infer each feed's column types from its first file and, for comparison, from all its files.

    A feed's first-file schema is stored in `root/schemas` when the feed is first seen. Later runs
    report that stored schema, so a difference from `overall_type` shows what is being rescued.
    """
    archive = read_archive(spark, data_dir)
    headers = extract_headers(archive)
    type_stats = records.compute_type_stats(
        extract_data_lines(archive, headers), FILE_KEY
    )
    columns = materialize(
        _get_header_positions(headers).join(type_stats, [*FILE_KEY, "position"], "left")
    )

    min_rank = F.col("lowest_rank")
    max_rank = F.col("highest_rank")
    first_files = headers.groupBy("feed").agg(F.min("file_name").alias("file_name"))
    first_file_types = columns.join(first_files, list(FILE_KEY), "left_semi").select(
        "feed",
        "column_name",
        "position",
        csv_text.common_type(min_rank, max_rank).alias("first_type"),
    )
    schemas = AppendTable(work_folder(spark, root) / "schemas").create(
        first_file_types.schema
    )
    schemas.append(first_file_types.join(schemas.read(), "feed", "left_anti"))

    overall_types = columns.groupBy("feed", "column_name").agg(
        csv_text.common_type(F.min(min_rank), F.max(max_rank)).alias("overall_type"),
        total("value_count").alias("value_count"),
    )
    return overall_types.join(schemas.read(), ["feed", "column_name"], "left").select(
        "feed", "column_name", "position", "first_type", "overall_type", "value_count"
    )


def ingest_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the feed's first header, and count short and long lines.

    Missing and extra columns are sorted and comma-separated. `reordered` compares only the columns
    in both headers. Short and long lines have fewer or more fields than their own file's header.
    """
    archive = read_archive(spark, data_dir)
    headers = extract_headers(archive)
    field_count_diff = F.col("surplus")
    line_counts = (
        extract_data_lines(archive, headers)
        .withColumn(
            "surplus", F.size(csv_text.split_fields("line_text")) - F.size("header")
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(field_count_diff < 0).alias("short_lines"),
            F.count_if(field_count_diff > 0).alias("long_lines"),
        )
    )

    def format_difference(left: str, right: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    first_headers = first_per_key(headers, ["feed"], ["file_name"])
    is_reordered = F.array_intersect("header", "expected") != F.array_intersect(
        "expected", "header"
    )
    drift = lookup_join(
        headers, first_headers.selectExpr("feed", "header AS expected"), ["feed"]
    ).select(
        *FILE_KEY,
        format_difference("expected", "header").alias("missing_columns"),
        format_difference("header", "expected").alias("extra_columns"),
        is_reordered.alias("reordered"),
    )
    return drift.join(line_counts, list(FILE_KEY), "left").fillna(0)


def ingest_rescue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rescued data by feed, column and reason: counts, first file and most common value.

    `reason` is `type_mismatch` for a value that cannot be cast to its column's type, `surplus_field`
    for one without its own header name, and `new_column` for a column not in the feed's schema.
    """
    rescued = _extract_rescued_fields(read_archive(spark, data_dir))
    group_keys = ["feed", "column_name", "reason"]
    counts = materialize(rescued.groupBy(*group_keys, "text", "file_name").count())

    value_counts = counts.groupBy(*group_keys, "text").agg(F.sum("count").alias("uses"))
    value_stats = value_counts.groupBy(*group_keys).agg(
        F.sum("uses").alias("value_count"),
        F.count("*").alias("distinct_values"),
        F.min_by("text", F.struct(-F.col("uses"), "text")).alias("commonest_value"),
    )
    file_stats = counts.groupBy(*group_keys).agg(
        F.count_distinct("file_name").alias("file_count"),
        F.min("file_name").alias("first_file"),
    )
    return value_stats.join(file_stats, group_keys).select(
        *group_keys,
        "value_count",
        "distinct_values",
        "file_count",
        "first_file",
        "commonest_value",
    )


def _get_header_positions(headers: DataFrame) -> DataFrame:
    """Return the first `position` of each `column_name` in each file's header."""
    names = headers.select(
        *FILE_KEY, "header", F.posexplode("header").alias("position", "column_name")
    )
    is_first = csv_text.header_index("header", F.col("column_name")) == F.col(
        "position"
    )
    return names.filter(is_first).drop("header")


def _extract_rescued_fields(archive: DataFrame) -> DataFrame:
    """Return the `text`, `column_name` and `reason` of every field that ingestion would rescue.

    Column names and types are resolved once per header. All feeds are then validated in a single
    scan, without building typed records.
    """
    archive = archive.filter(F.col("feed").isin(list(FEEDS_BY_NAME)))
    declared_types = {
        f"{feed.name}/{field.name}": field.dataType.simpleString()
        for feed in FEEDS
        for field in feed.schema
    }
    names = F.transform(
        "header", lambda _, index: csv_text.field_name(F.col("header"), index)
    )
    types = F.transform(
        names, lambda name: map_lookup(F.concat_ws("/", "feed", name), declared_types)
    )
    headers = extract_headers(archive).withColumn("types", types)

    text = F.col("text")
    position = F.col("position")
    name = F.col("column_name")
    sql_type = F.get("types", position)
    is_rescued = F.when(sql_type.isNull(), True)
    for type_name in sorted(set(declared_types.values())):
        is_rescued = is_rescued.when(
            sql_type == type_name, csv_text.try_cast_text(text, type_name).isNull()
        )
    reason = (
        F.when(sql_type.isNotNull(), "type_mismatch")
        .when(name.rlike(r"\A_c[0-9]+\z"), "surplus_field")
        .otherwise("new_column")
    )
    return (
        extract_data_lines(archive, headers)
        .select(
            "*",
            F.posexplode(csv_text.split_fields("line_text")).alias("position", "text"),
        )
        .filter((text != "") & is_rescued)
        .withColumn("column_name", csv_text.field_name(F.col("header"), position))
        .withColumn("reason", reason)
    )
