"""Rule-based record linkage between customer ids that may belong to the same person."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.jobs.defaults import RUN_DATE
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup_join
from smeltery.operators.near_matches import find_pairs_within_one_edit
from smeltery.plans import star
from smeltery.plans.feeds import CRM_CUSTOMERS
from smeltery.warehouse import open_layers


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids that ever shared a customer number, directly or transitively.

    Superseded rows are included, because a reopened account is often renumbered later.
    `master_id` is the smallest id in the cluster; an unlinked id is its own `master_id`.
    """
    customers = (
        open_layers(spark, data_dir).bronze(CRM_CUSTOMERS).filter("cst_id IS NOT NULL")
    )
    components = connected_components(link_by_shared_number(customers))
    member_counts = components.groupBy("root").agg(F.count("*").alias("others"))
    ids = lookup_join(
        customers.select("cst_id").distinct(), components, {"cst_id": "node"}
    )
    ids = ids.selectExpr("cst_id", "coalesce(root, cst_id) AS master_id")
    return lookup_join(ids, member_counts, {"master_id": "root"}).selectExpr(
        "cst_id", "master_id", "1 + coalesce(others, 0) AS cluster_size"
    )


def link_by_shared_number(customers: DataFrame) -> DataFrame:
    """Link each id (`id_b`) to the smallest id (`id_a`) for each customer number it shares.

    This connects all ids that share a number with one edge per id instead of one per pair.
    """
    id_number_pairs = customers.filter("cst_id IS NOT NULL AND trim(cst_key) != ''")
    id_number_pairs = id_number_pairs.select("cst_key", "cst_id").distinct()
    number_stats = id_number_pairs.groupBy("cst_key").agg(
        F.min("cst_id").alias("id_a"), F.count("*").alias("holders")
    )
    shared_numbers = lookup_join(
        id_number_pairs, number_stats.filter("holders > 1"), ["cst_key"], "inner"
    )
    return shared_numbers.filter("cst_id != id_a").selectExpr("id_a", "cst_id AS id_b")


def customer_duplicate_pairs(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find likely duplicate customers: same birth date, and full names within edit distance 1.

    Case is ignored. `distance` is 0 for equal names and 1 otherwise; each pair appears once.
    """
    customers = star.conformed_customers(
        open_layers(spark, data_dir, run_date).silver,
        ["customer_id", "first_name", "last_name", "birth_date"],
    )
    eligible_customers = customers.filter(
        "birth_date IS NOT NULL AND first_name != '' AND last_name != ''"
    )
    names = eligible_customers.selectExpr(
        "customer_id AS id",
        "birth_date AS block",
        "lower(concat(first_name, ' ', last_name)) AS text",
    )
    return find_pairs_within_one_edit(names).toDF(
        "customer_id_a", "customer_id_b", "birth_date", "distance"
    )
