"""Daily sales totals, maintained incrementally as orders are added or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.files import Location
from smeltery.functions.measures import total
from smeltery.operators.merge_rules import RunningAggregate
from smeltery.plans.star import GOLD_PROPERTIES
from smeltery.streaming.runner import run_available_now
from smeltery.tables import Batch, KeyedTable

# Sum amounts as decimals so retractions leave no floating-point error. Amounts that cannot be cast
# to decimal (NaN, infinite or out of range) are counted by value in `odd_amount` instead.
_RUNNING_TOTALS = RunningAggregate(
    keys=["order_date", "odd_amount"],
    measures={"order_count": F.sum, "units": F.sum, "sales": F.sum},
)


class DailyTotals:
    """Order count, units and revenue per order date, based on the latest record of each order."""

    def __init__(self, orders: KeyedTable, location: Location):
        self.orders = orders
        self.table = KeyedTable(location, _RUNNING_TOTALS, GOLD_PROPERTIES)

    def follow(self, sales_df: DataFrame) -> None:
        """Upsert a cleansed sales stream into `orders`, updating totals after each micro-batch."""

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            self.orders.merge(batch_df, batch)
            self.catch_up()

        run_available_now(sales_df, self.table.checkpoint("sales"), process_batch)
        self.orders.fold_due()
        self.catch_up()
        if not self.table.exists():
            self.table.create(_compute_deltas(sales_df, 1).schema)

    def catch_up(self) -> None:
        """Update the totals with the changes to `orders` since the last processed version.

        That version is committed with the totals, so each change is applied exactly once.
        """
        processed_version = (
            self.table.describe().notes.get("counted", 0) if self.table.exists() else 0
        )
        latest_version = self.orders.version
        if latest_version > processed_version:
            before_df, after_df = self.orders.turnover(
                processed_version, latest_version
            )
            deltas_df = _compute_deltas(after_df, 1).unionByName(
                _compute_deltas(before_df, -1)
            )
            self.table.merge(deltas_df, notes=lambda: {"counted": latest_version})

    def read(self) -> DataFrame:
        """Return one row of totals for each date that has orders."""
        non_decimal_sales = F.col("odd_amount") * F.col("order_count")
        return (
            self.table.read()
            .filter("order_count > 0")
            .groupBy("order_date")
            .agg(
                F.sum("order_count").alias("order_count"),
                total("units").alias("units"),
                (total("sales").cast("double") + total(non_decimal_sales)).alias(
                    "sales"
                ),
            )
        )


def _compute_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    weight = F.lit(sign).cast("bigint")
    exact_amount = F.col("exact_amount")
    signed_amount = (F.col("sls_sales") * sign).try_cast("decimal(25, 12)")
    return orders_df.withColumn("exact_amount", signed_amount).select(
        F.col("sls_order_dt").alias("order_date"),
        F.when(exact_amount.isNull(), F.col("sls_sales")).alias("odd_amount"),
        weight.alias("order_count"),
        (weight * F.col("sls_quantity")).alias("units"),
        exact_amount.cast("decimal(38, 12)").alias("sales"),
    )
