"""Built-in jobs. Each takes a session and a data directory and returns a DataFrame.

The data directory contains the six bronze tables as `<feed>.parquet`, and `landing_lines.parquet`
for the jobs that process CSV files. Jobs that need only bronze or silver also accept the root of a
persisted warehouse. Jobs that persist data take a `root`: if given, they resume from the state
that earlier runs left there; otherwise they start from scratch under `spark.checkpoint.dir`.
"""

from smeltery.jobs.building.extensions import (
    warehouse_add_feed,
    warehouse_publish_for_sql,
)
from smeltery.jobs.building.gold import (
    customer_surrogate_keys,
    dim_customers_conformed,
    gold_dim_customers,
    gold_dim_products,
    gold_facts_sales,
    sales_wide_export,
)
from smeltery.jobs.building.removals import (
    warehouse_erase_customers,
    warehouse_withdraw_loads,
)
from smeltery.jobs.building.runs import (
    warehouse_first_load,
    warehouse_full_refresh,
    warehouse_incremental_update,
    warehouse_restart_after_stop,
)
from smeltery.jobs.building.silver import (
    silver_crm_customers,
    silver_crm_products,
    silver_crm_sales,
    silver_erp_categories,
    silver_erp_customers,
    silver_erp_locations,
)
from smeltery.jobs.changes.history import (
    change_feed_customers,
    change_feed_dim_products,
    change_feed_sales,
    customer_history_type2,
    orders_with_customer_version,
    product_version_ranges,
    silver_sales_as_of,
)
from smeltery.jobs.changes.table_feeds import change_feed_bronze, change_feed_erp
from smeltery.jobs.changes.upserts import (
    upsert_customers_keep_known,
    upsert_order_lines,
    upsert_products_by_start_date,
    upsert_products_with_deletes,
)
from smeltery.jobs.identity.golden_record import customer_golden_record
from smeltery.jobs.identity.links import (
    customer_duplicate_pairs,
    customer_identity_clusters,
)
from smeltery.jobs.ingestion.inspection import (
    ingest_header_drift,
    ingest_infer_schema,
    ingest_rescue_report,
)
from smeltery.jobs.ingestion.loads import (
    bronze_crm_customers,
    bronze_crm_products,
    bronze_crm_sales,
    bronze_erp_categories,
    bronze_erp_customers,
    bronze_erp_locations,
    ingest_one_file_per_batch,
    ingest_undeclared_feed,
)
from smeltery.jobs.ingestion.maintenance import (
    bronze_retention_purge,
    ingest_promote_rescued_column,
)
from smeltery.jobs.live.tables import (
    stream_daily_revenue,
    stream_dim_customers,
    stream_drop_resent_rows,
    stream_facts_late_customers,
    stream_feed_health,
    stream_sales_enriched,
)
from smeltery.jobs.models.forecast import category_demand_forecast
from smeltery.jobs.models.late_shipments import late_shipment_model
from smeltery.jobs.models.recommendations import product_recommendations
from smeltery.jobs.models.segments import customer_segments
from smeltery.jobs.quality.amounts import order_lines_repaired, sales_consistency_audit
from smeltery.jobs.quality.deliveries import load_volume_anomalies, repeated_loads
from smeltery.jobs.quality.gates import (
    expectation_fail_gate,
    expectation_metrics,
    expectation_quarantine,
)
from smeltery.jobs.quality.keys import (
    crm_erp_key_match,
    fact_orphan_keys,
    late_arriving_customers,
)
from smeltery.jobs.quality.profiles import bronze_column_profile, unmapped_codes
from smeltery.jobs.quality.reconciliation import (
    load_reconciliation,
    overwritten_order_lines,
    upsert_tie_conflicts,
)
from smeltery.jobs.reports.customers import (
    customer_cohort_retention,
    customer_order_summary,
)
from smeltery.jobs.reports.estimates import (
    approx_distinct_buyers,
    approx_hot_keys,
    approx_sales_quantiles,
)
from smeltery.jobs.reports.fulfilment import open_order_backlog, shipping_performance
from smeltery.jobs.reports.sales import (
    monthly_sales_trend,
    product_margin_at_order_date,
    products_bought_together,
    sales_cube,
    top_products_by_country,
)

__all__ = [
    "approx_distinct_buyers",
    "approx_hot_keys",
    "approx_sales_quantiles",
    "bronze_column_profile",
    "bronze_crm_customers",
    "bronze_crm_products",
    "bronze_crm_sales",
    "bronze_erp_categories",
    "bronze_erp_customers",
    "bronze_erp_locations",
    "bronze_retention_purge",
    "category_demand_forecast",
    "change_feed_bronze",
    "change_feed_customers",
    "change_feed_dim_products",
    "change_feed_erp",
    "change_feed_sales",
    "crm_erp_key_match",
    "customer_cohort_retention",
    "customer_duplicate_pairs",
    "customer_golden_record",
    "customer_history_type2",
    "customer_identity_clusters",
    "customer_order_summary",
    "customer_segments",
    "customer_surrogate_keys",
    "dim_customers_conformed",
    "expectation_fail_gate",
    "expectation_metrics",
    "expectation_quarantine",
    "fact_orphan_keys",
    "gold_dim_customers",
    "gold_dim_products",
    "gold_facts_sales",
    "ingest_header_drift",
    "ingest_infer_schema",
    "ingest_one_file_per_batch",
    "ingest_promote_rescued_column",
    "ingest_rescue_report",
    "ingest_undeclared_feed",
    "late_arriving_customers",
    "late_shipment_model",
    "load_reconciliation",
    "load_volume_anomalies",
    "monthly_sales_trend",
    "open_order_backlog",
    "order_lines_repaired",
    "orders_with_customer_version",
    "overwritten_order_lines",
    "product_margin_at_order_date",
    "product_recommendations",
    "product_version_ranges",
    "products_bought_together",
    "repeated_loads",
    "sales_consistency_audit",
    "sales_cube",
    "sales_wide_export",
    "shipping_performance",
    "silver_crm_customers",
    "silver_crm_products",
    "silver_crm_sales",
    "silver_erp_categories",
    "silver_erp_customers",
    "silver_erp_locations",
    "silver_sales_as_of",
    "stream_daily_revenue",
    "stream_dim_customers",
    "stream_drop_resent_rows",
    "stream_facts_late_customers",
    "stream_feed_health",
    "stream_sales_enriched",
    "top_products_by_country",
    "unmapped_codes",
    "upsert_customers_keep_known",
    "upsert_order_lines",
    "upsert_products_by_start_date",
    "upsert_products_with_deletes",
    "upsert_tie_conflicts",
    "warehouse_add_feed",
    "warehouse_erase_customers",
    "warehouse_first_load",
    "warehouse_full_refresh",
    "warehouse_incremental_update",
    "warehouse_publish_for_sql",
    "warehouse_restart_after_stop",
    "warehouse_withdraw_loads",
]
