"""Build one golden record per person from all their CRM accounts and ERP data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import materialize, work_folder
from smeltery.functions.cleansing import decode, normalize_identifier
from smeltery.jobs.defaults import RUN_DATE
from smeltery.jobs.identity.erp_links import link_erp_ids
from smeltery.jobs.identity.links import link_by_shared_number
from smeltery.jobs.identity.matching import assign_master_ids
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import latest_per_key
from smeltery.operators.stacking import union_with_label
from smeltery.plans import star
from smeltery.plans.feeds import (
    COUNTRIES,
    CRM_CUSTOMERS,
    ERP_CUSTOMERS,
    ERP_LOCATIONS,
    OTHER,
    Feed,
)
from smeltery.session import run_in_parallel
from smeltery.tables import SnapshotTable
from smeltery.warehouse import open_layers

#: Survivorship rules: stable attributes use a majority vote, the others use the newest account.
MAJORITY_VOTE_COLUMNS = ("first_name", "last_name", "gender", "birth_date")
MOST_RECENT_COLUMNS = ("customer_number", "marital_status", "country")

# Matches parenthesized text and any whitespace, including Unicode separators.
_NOISE_PATTERN = r"(?:\([^()]*+\)|[\s\p{Z}])++"


def customer_golden_record(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
    min_probability: float = 0.9,
) -> DataFrame:
    """Merge each person's CRM accounts and ERP data into one golden record.

    Accounts are matched by an unsupervised model that compares names, birth dates, genders and
    countries. `master_id` is the person's smallest customer id, and the mapping from `customer_id`
    is written to `root/customer_masters`. ERP rows are joined by id, even a misspelt one, if the
    match reaches `min_probability`. The match result for every id is written to `root/erp_links`.
    """
    layers = open_layers(spark, data_dir, run_date)
    work_dir = work_folder(spark, root)
    feeds = (CRM_CUSTOMERS, ERP_CUSTOMERS, ERP_LOCATIONS)
    accounts, *erp_dfs = run_in_parallel(
        spark, lambda feed: materialize(layers.silver(feed)), feeds
    )
    crm_numbers = (
        accounts.select(normalize_identifier("cst_key").alias("number"))
        .dropna()
        .distinct()
    )
    crm_numbers = materialize(crm_numbers)
    link_dfs = run_in_parallel(
        spark, lambda df: link_erp_ids(df.select("cid"), crm_numbers), erp_dfs
    )
    links = union_with_label(
        "table_name", {feed.name: df for feed, df in zip(feeds[1:], link_dfs)}
    )
    links = SnapshotTable(work_dir / "erp_links").replace(links).read()

    def select_best_matches(feed: Feed, df: DataFrame) -> DataFrame:
        is_accepted = (F.col("table_name") == feed.name) & (
            F.col("probability") >= min_probability
        )
        matched_df = lookup_join(df, links.filter(is_accepted), ["cid"], "inner")
        return latest_per_key(matched_df, ["number"], ["probability", *layers.sequence])

    enriched_accounts = materialize(
        enrich_accounts(accounts, *map(select_best_matches, feeds[1:], erp_dfs))
    )
    number_links = link_by_shared_number(layers.bronze(CRM_CUSTOMERS))
    table = SnapshotTable(work_dir / "customer_masters", star.GOLD_PROPERTIES)
    master_ids = table.replace(
        assign_master_ids(enriched_accounts, number_links, min_probability)
    ).read()

    def get_latest_non_null(name: str) -> Column:
        sort_key = F.when(F.isnotnull(name), F.struct("created_date", "customer_id"))
        return F.max_by(name, sort_key).alias(name)

    return (
        enriched_accounts.join(master_ids, "customer_id")
        .groupBy("master_id")
        .agg(
            F.count("*").alias("member_count"),
            *(
                F.mode(name, deterministic=True).alias(name)
                for name in MAJORITY_VOTE_COLUMNS
            ),
            *map(get_latest_non_null, MOST_RECENT_COLUMNS),
            F.min("created_date").alias("customer_since"),
        )
    )


def enrich_accounts(
    accounts: DataFrame, profiles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join accounts to ERP rows on `number`, cleanse values and replace placeholders with null."""

    def clean_text(name: str) -> Column:
        return F.nullif(F.trim(F.regexp_replace(name, _NOISE_PATTERN, " ")), F.lit(""))

    df = accounts.withColumns(
        {
            "number": normalize_identifier("cst_key"),
            "cst_gndr": F.nullif("cst_gndr", F.lit(OTHER)),
        }
    )
    erp_gender = decode("gender", star.ERP_GENDERS).alias("erp_gender")
    df = lookup_join(df, profiles.select("number", "birthday", erp_gender), ["number"])
    df = lookup_join(df, locations.select("number", "country"), ["number"])
    cleansed_df = star.project_columns(
        df, star.CUSTOMER_COLUMNS, list(star.CUSTOMER_COLUMNS)
    ).withColumns(
        {
            "first_name": clean_text("first_name"),
            "last_name": clean_text("last_name"),
            "gender": F.nullif("gender", F.lit("n/a")),
            "marital_status": F.nullif("marital_status", F.lit(OTHER)),
            "country": F.nullif(clean_text("country"), F.lit(OTHER)),
        }
    )
    return cleansed_df.withColumn(
        "country", F.coalesce(decode("country", COUNTRIES), "country")
    )
