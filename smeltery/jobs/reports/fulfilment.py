"""Shipping performance and order backlog reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.plans import star
from smeltery.plans.feeds import CRM_SALES, SALES_DATE_COLUMNS
from smeltery.warehouse import open_layers


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to ship and the share of late orders by customer country and order year.

    Orders are included if they have all three dates and did not ship before they were placed.
    Exact percentiles are computed from a histogram of days to ship, which avoids collecting or
    sorting each group's orders.
    """
    date_cols = ["sales_oder_date", "sales_ship_date", "sales_due_date"]
    order_date, ship_date, due_date = map(F.col, date_cols)
    silver = open_layers(spark, data_dir).silver
    histogram = (
        star.facts_sales(silver, ["order_year", *date_cols], customer=["country"])
        .filter((ship_date >= order_date) & due_date.isNotNull())
        .groupBy(
            "country", "order_year", F.datediff(ship_date, order_date).alias("days")
        )
        .agg(
            F.count("*").alias("orders"), F.count_if(ship_date > due_date).alias("late")
        )
    )
    order_count = F.sum("orders")
    window = Window.partitionBy("country", "order_year")
    cumulative = histogram.withColumns(
        {
            "so_far": order_count.over(window.orderBy("days")),
            "in_group": order_count.over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("in_group") * percent, F.col("days"))
        )

    return cumulative.groupBy("country", "order_year").agg(
        order_count.alias("order_count"),
        F.sum("late").alias("late_orders"),
        (F.sum("late") / order_count).alias("late_share"),
        (F.sum(F.col("days") * F.col("orders")) / order_count).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, shipped, open and overdue orders per day, including days with no activity.

    Each order is unpivoted into events (placed, shipped, became overdue, shipped overdue) rather
    than exploded into a row per open day. The running totals process one row per event date,
    regardless of order volume. Unshipped orders and those shipped before being placed are excluded.
    """
    order_date, ship_date, due_date = map(F.col, SALES_DATE_COLUMNS)
    overdue_from = F.when(due_date < order_date, order_date).otherwise(
        F.date_add(due_date, 1)
    )
    event_dates = {
        "placed": order_date,
        "shipped": ship_date,
        "fell_overdue": F.when(overdue_from < ship_date, overdue_from),
        "shipped_overdue": F.when(overdue_from < ship_date, ship_date),
    }
    daily_counts = (
        open_layers(spark, data_dir)
        .silver(CRM_SALES)
        .filter(ship_date >= order_date)
        .unpivot(
            [], [day.alias(event) for event, day in event_dates.items()], "event", "day"
        )
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            *(F.count_if(F.col("event") == event).alias(event) for event in event_dates)
        )
    )

    window = Window.orderBy("day")
    running_totals = daily_counts.withColumns(
        {
            "open_orders": F.sum(F.col("placed") - F.col("shipped")).over(window),
            "overdue_orders": F.sum(
                F.col("fell_overdue") - F.col("shipped_overdue")
            ).over(window),
            "quiet_days": F.zeroifnull(
                F.datediff(F.lead("day").over(window), "day") - 1
            ),
        }
    )
    return running_totals.selectExpr(
        "*", "explode(sequence(0, quiet_days)) AS later"
    ).selectExpr(
        "date_add(day, later) AS snapshot_date",
        "IF(later = 0, placed, 0) AS placed_orders",
        "IF(later = 0, shipped, 0) AS shipped_orders",
        "open_orders",
        "overdue_orders",
    )
