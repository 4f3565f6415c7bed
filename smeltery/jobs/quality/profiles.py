"""Jobs that profile bronze columns and find codes missing from the cleansing mappings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField

from smeltery.functions import cleansing
from smeltery.functions.measures import total
from smeltery.operators.stacking import union_with_label, union_all
from smeltery.plans import feeds
from smeltery.warehouse import open_layers

#: All source columns. Unpivoted rows carry an index into this list, not table and column names.
_PROFILED_FIELDS = [(feed, field) for feed in feeds.FEEDS for field in feed.schema]


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze source column: nulls, exact distinct count, blanks, padding and length.

    Each column is read once. Rows are counted by value, which allows partial aggregation before
    the shuffle, and the metrics are then computed over the distinct values. The blank, padding and
    length metrics are null for non-string columns.
    """
    layers = open_layers(spark, data_dir)
    tables = {feed: layers.bronze(feed) for feed in feeds.FEEDS}
    profiles = union_all(
        _profile_columns(tables, dtype) for dtype in ("string", "bigint", "double")
    )

    metadata = (
        F.lit([feed.name, field.name, _comparison_type(field)])
        for feed, field in _PROFILED_FIELDS
    )
    columns_df = spark.tvf.posexplode(F.array(*metadata)).toDF("slot", "names")
    is_string = F.col("names")[2] == "string"
    # Left join so that the columns of empty tables still appear in the profile.
    return columns_df.join(profiles, "slot", "left").select(
        F.col("names")[0].alias("table_name"),
        F.col("names")[1].alias("column_name"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        F.when(is_string, F.zeroifnull("blank_count")).alias("blank_count"),
        F.when(is_string, F.zeroifnull("padded_count")).alias("padded_count"),
        "max_length",
    )


def _comparison_type(field: StructField) -> str:
    """Return the type to cast a column to, so that numbers are compared numerically."""
    return {StringType(): "string", DoubleType(): "double"}.get(
        field.dataType, "bigint"
    )


def _profile_columns(tables: dict[feeds.Feed, DataFrame], dtype: str) -> DataFrame:
    """Compute metrics for all columns with comparison type `dtype`, keyed by `slot`."""
    entries_by_feed: dict[feeds.Feed, list[Column]] = {}
    for index, (feed, field) in enumerate(_PROFILED_FIELDS):
        if _comparison_type(field) == dtype:
            raw = (
                F.unix_date(field.name)
                if field.dataType == DateType()
                else F.col(field.name)
            )
            entries_by_feed.setdefault(feed, []).extend([F.lit(index), raw.cast(dtype)])
    unpivoted = union_all(
        tables[feed].select(F.explode(F.create_map(*entries)).alias("slot", "value"))
        for feed, entries in entries_by_feed.items()
    )

    value = F.col("value")
    metrics = [
        F.sum("count").alias("row_count"),
        total("count", where=value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
    ]
    if dtype == "string":
        is_blank = F.trim(value) == ""
        metrics += [
            total("count", where=is_blank).alias("blank_count"),
            total("count", where=~is_blank & (F.trim(value) != value)).alias(
                "padded_count"
            ),
            F.max(F.length(value)).alias("max_length"),
        ]
    return unpivoted.groupBy("slot", value).count().groupBy("slot").agg(*metrics)


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped raw codes with their silver value, frequency and first and last seen times.

    All bronze rows are counted, and `share` is the fraction of rows in the code's table. A code
    that is both new and frequent usually means that a cleansing mapping needs another entry.
    """
    layers = open_layers(spark, data_dir)
    raw = F.col("raw_value")

    def find_unmapped(
        feed: feeds.Feed, name: str, is_mapped: Column, fallback: Column
    ) -> DataFrame:
        bronze = layers.bronze(feed)
        code_stats = bronze.groupBy(F.col(name).alias("raw_value")).agg(
            F.count("*").alias("row_count"),
            F.min("ingest_datetime").alias("first_seen"),
            F.max("ingest_datetime").alias("last_seen"),
        )
        share = F.try_divide("row_count", bronze.agg(F.count("*")).scalar())
        return code_stats.filter(~is_mapped).withColumns(
            {"silver_value": fallback, "share": share}
        )

    code_mappings = {
        "cst_marital_status": (feeds.CRM_CUSTOMERS, feeds.MARITAL_STATUSES),
        "cst_gndr": (feeds.CRM_CUSTOMERS, feeds.GENDERS),
        "prd_line": (feeds.CRM_PRODUCTS, feeds.PRODUCT_LINES),
    }
    unmapped_by_column = {
        name: find_unmapped(
            feed, name, cleansing.decode(raw, labels).isNotNull(), F.lit(feeds.OTHER)
        )
        for name, (feed, labels) in code_mappings.items()
    }
    unmapped_by_column["cntry"] = find_unmapped(
        feeds.ERP_LOCATIONS,
        "cntry",
        raw.isNotNull() & raw.isin(list(feeds.COUNTRIES)),
        cleansing.expand_abbreviation(raw, feeds.COUNTRIES, if_null=feeds.OTHER),
    )
    return union_with_label("column_name", unmapped_by_column).select(
        "column_name",
        "raw_value",
        "silver_value",
        "row_count",
        "share",
        "first_seen",
        "last_seen",
    )
