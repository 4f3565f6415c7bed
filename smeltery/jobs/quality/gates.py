"""Three ways to apply the `valid_date` rule: report metrics, quarantine rows or reject loads."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import work_folder
from smeltery.functions.cleansing import parse_date_key
from smeltery.operators.expectations import Expectation, measure
from smeltery.operators.joins import lookup_join
from smeltery.operators.stacking import union_with_label
from smeltery.plans.feeds import CRM_FEEDS, CRM_SALES, MIN_ORDER_DATE
from smeltery.sources.bronze import LOAD_ORDER
from smeltery.streaming.flows import upsert_stream
from smeltery.tables import AppendTable, SnapshotTable
from smeltery.warehouse import open_layers

#: `valid_date`, split by failure cause. A quarantined row's reason is the first rule it violates.
ORDER_DATE_RULES = (
    Expectation("missing_date", "sls_order_dt IS NOT NULL", "drop"),
    Expectation("bad_date", "order_day IS NOT NULL", "drop"),
    Expectation("too_early", f"order_day >= DATE'{MIN_ORDER_DATE}'", "drop"),
)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleansed rows of each CRM feed that pass its expectations, before any upsert.

    `total` is the sum of `passed`, `failed` and `null_rows` (rows with no date to validate).
    """
    layers = open_layers(spark, data_dir)
    metrics = {
        feed.name: measure(layers.cleansed(feed), feed.expectations)
        for feed in CRM_FEEDS
    }
    return union_with_label("dataset", metrics)


def expectation_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert sales with a valid order date, and return the raw quarantined rows with a reason.

    Valid rows go to `root/screened_sales` and invalid rows to `root/quarantined_sales`.
    `order_in_silver` indicates whether the order reached silver through another row.
    """
    layers = open_layers(spark, data_dir)
    work_dir = work_folder(spark, root)
    silver = layers.keyed_table(CRM_SALES, work_dir / "screened_sales")
    quarantine = AppendTable(work_dir / "quarantined_sales", {"layer": "quarantine"})
    upsert_stream(
        layers.bronze_stream(CRM_SALES).withColumn(
            "order_day", parse_date_key("sls_order_dt")
        ),
        silver,
        ORDER_DATE_RULES,
        quarantine,
        transform=lambda valid_df: CRM_SALES.cleanse(
            valid_df.drop("order_day"), layers.run_date
        ),
    )
    silver_keys = silver.read().select(CRM_SALES.key, F.lit(True).alias("found"))
    return lookup_join(
        quarantine.read(), silver_keys, [CRM_SALES.key], nulls_match=True
    ).select(
        *CRM_SALES.attributes,
        "file_name",
        "line_no",
        "ingest_datetime",
        "reason",
        F.isnotnull("found").alias("order_in_silver"),
    )


def expectation_fail_gate(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_failing_percent: float = 5.0,
) -> DataFrame:
    """Accept or reject each sales load by failure rate, and build silver from accepted loads only.

    Validation results are stored in `root/load_verdicts` before any row is published, and returned
    with the number of silver rows each load contributes. A rejected load does not block later ones.
    """
    layers = open_layers(spark, data_dir)
    work_dir = work_folder(spark, root)
    checked = F.count_if("usable")
    failing = F.count_if(F.col("usable") & ~CRM_SALES.meets_expectations)
    # Use decimal arithmetic so that a load exactly at the threshold is accepted.
    accepted = failing * 100 <= checked * Decimal(str(max_failing_percent))
    load_metrics = (
        layers.conformed(CRM_SALES)
        .groupBy(*LOAD_ORDER)
        .agg(
            checked.alias("checked_rows"),
            failing.alias("failing_rows"),
            accepted.alias("accepted"),
        )
    )
    results = SnapshotTable(work_dir / "load_verdicts").replace(load_metrics).read()

    rejected_loads = results.filter("NOT accepted").select(*LOAD_ORDER)
    silver = layers.keyed_table(CRM_SALES, work_dir / "gated_sales").anew()
    silver.merge(
        lookup_join(layers.cleansed(CRM_SALES), rejected_loads, LOAD_ORDER, "left_anti")
    )

    silver_counts = (
        silver.read().groupBy(*LOAD_ORDER).agg(F.count("*").alias("silver_rows"))
    )
    return results.join(silver_counts, list(LOAD_ORDER), "left").fillna(
        {"silver_rows": 0}
    )
