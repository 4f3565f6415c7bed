"""Feed delivery checks for missing loads, volume anomalies and duplicate loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.functions.times import utc_day
from smeltery.operators.stacking import union_with_label
from smeltery.plans.feeds import FEEDS, Feed
from smeltery.sources.bronze import LOAD_ORDER
from smeltery.warehouse import open_layers

#: Minimum and maximum number of preceding days with loads used to compute a day's baseline.
MIN_HISTORY_DAYS, MAX_HISTORY_DAYS = 7, 28


def load_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    factor: float = 4.0,
    until: date | str | None = None,
) -> DataFrame:
    """Find days when a feed missed a load, or sent `factor` times fewer or more rows than usual.

    The baseline, `usual_rows`, is the median over the feed's most recent days with loads, so it is
    robust to a single backfill and carries forward through an outage of any length. A feed with
    regular gaps between loads is flagged `silent` once a gap exceeds `factor` times the median gap.
    Every feed is checked up to and including `until`, which defaults to the latest load date of
    any feed. Only ingestion timestamps are read, and the windows process one row per day.
    """
    layers = open_layers(spark, data_dir)
    day = utc_day("ingest_datetime").alias("load_date")
    daily_counts = materialize(
        union_with_label(
            "table_name", {feed.name: layers.bronze(feed).select(day) for feed in FEEDS}
        )
        .groupBy("table_name", "load_date")
        .agg(F.count("*").alias("row_count"))
    )
    end_date = F.lit(until or daily_counts.agg(F.max("load_date")).first()[0]).cast(
        "date"
    )
    feed_window = Window.partitionBy("table_name").orderBy("load_date")

    def rolling_median(col_name: str, end_offset: int) -> Column:
        history_window = feed_window.rowsBetween(
            end_offset - MAX_HISTORY_DAYS + 1, end_offset
        )
        has_history = F.count("*").over(history_window) >= MIN_HISTORY_DAYS
        return F.when(has_history, F.percentile(col_name, 0.5).over(history_window))

    next_load_date = F.coalesce(
        F.lead("load_date").over(feed_window), F.date_add(end_date, 1)
    )
    daily_counts = (
        daily_counts.filter(F.col("load_date") <= end_date)
        .withColumn(
            "pause", F.datediff("load_date", F.lag("load_date").over(feed_window)) - 1
        )
        .withColumns(
            {
                "usual_before": rolling_median("row_count", -1),
                "usual_after": rolling_median("row_count", 0),
                "usual_pause": rolling_median("pause", 0),
                "silent_days": F.datediff(next_load_date, "load_date") - 1,
            }
        )
    )
    row_count = F.col("row_count")
    days_since_load = F.col("later")
    anomaly = (
        F.when(
            days_since_load > 0,
            F.when(days_since_load > factor * F.col("usual_pause"), "silent"),
        )
        .when(row_count * factor < F.col("usual_before"), "drop")
        .when(row_count > F.col("usual_before") * factor, "spike")
    )
    return (
        daily_counts.selectExpr("*", "explode(sequence(0, silent_days)) AS later")
        .withColumn("anomaly", anomaly)
        .filter("anomaly IS NOT NULL")
        .selectExpr(
            "table_name",
            "date_add(load_date, later) AS load_date",
            "IF(later = 0, row_count, 0) AS row_count",
            "IF(later = 0, usual_before, usual_after) AS usual_rows",
            "anomaly",
        )
    )


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that duplicate the contents of an earlier load, regardless of file name.

    Upserts are last-write-wins, so a duplicate silently reverts any corrections made in between.
    Loads are compared by line count and a 64-bit checksum aggregated from per-line hashes, so no
    load has to be collected into a single partition.
    """
    layers = open_layers(spark, data_dir)

    def hash_lines(feed: Feed) -> DataFrame:
        # xxhash64 skips nulls, so include each column's null flag in the hash.
        columns = feed.schema.names
        line_hash = F.xxhash64("line_no", *columns, *map(F.isnull, columns))
        return layers.bronze(feed).select(*LOAD_ORDER, line_hash.alias("line"))

    content_window = Window.partitionBy("table_name", "line_count", "checksum").orderBy(
        *LOAD_ORDER
    )
    return (
        union_with_label("table_name", {feed.name: hash_lines(feed) for feed in FEEDS})
        .distinct()
        .groupBy("table_name", *LOAD_ORDER)
        .agg(F.count("*").alias("line_count"), F.bit_xor("line").alias("checksum"))
        .withColumns(
            {
                "repeat_no": F.row_number().over(content_window) - 1,
                "first_loaded_at": F.first("ingest_datetime").over(content_window),
                "first_file": F.first("file_name").over(content_window),
            }
        )
        .filter("repeat_no > 0")
        .drop("checksum")
    )
