"""Silver and gold as plain Spark SQL over stored Parquet, for sessions without this library."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from smeltery.functions.columns import quoted
from smeltery.plans import star
from smeltery.plans.feeds import Feed
from smeltery.tables import KeyedTable

#: Terminator for each statement in a SQL script.
STATEMENT_SEPARATOR = ";\n"

_GOLD_VIEW_SPECS = {
    "gold_dim_customers": (
        star.CUSTOMER_COLUMNS,
        """silver_crm_customers
LEFT JOIN (SELECT cid, birthday, gender AS erp_gender FROM silver_erp_customers) AS profile
  ON cst_key = profile.cid
LEFT JOIN silver_erp_locations AS place ON cst_key = place.cid""",
    ),
    "gold_dim_products": (
        star.PRODUCT_COLUMNS,
        """silver_crm_products
LEFT JOIN silver_erp_categories ON prod_cat_sk = id
WHERE prd_end_dt IS NULL""",
    ),
    "gold_facts_sales": (
        star.FACT_COLUMNS,
        """silver_crm_sales
LEFT JOIN (SELECT cst_id AS customer_id FROM silver_crm_customers) ON sls_cust_id = customer_id""",
    ),
}


def build_silver_query(feed: Feed, table: KeyedTable, order_by: Sequence[str]) -> str:
    """Build a query pinned to the table's current snapshot; later versions are not visible.

    A single folder is scanned directly. Multiple folders are unioned and deduplicated using
    `order_by`, matching the table's own merge rule.
    """
    snapshot = table.describe()
    columns = ", ".join(map(quoted, feed.silver_columns))
    sources = [
        f"parquet.{quoted(folder.pattern)}" for folder in table.folders(snapshot)
    ]
    if not sources:
        types = {
            name: snapshot.schema[name].dataType.simpleString()
            for name in feed.silver_columns
        }
        null_cols = ", ".join(
            f"CAST(NULL AS {types[name]}) AS {quoted(name)}" for name in types
        )
        return f"SELECT {null_cols}\nWHERE false"
    if len(sources) == 1:
        return f"SELECT {columns}\nFROM {sources[0]}"
    sort_key = f"struct({', '.join(order_by)}) AS _sent_at"
    union_sql = "\n  UNION ALL ".join(
        f"SELECT {columns}, {sort_key} FROM {source}" for source in sources
    )
    keys = ", ".join(map(quoted, feed.keys))
    rank_expr = (
        f"row_number() OVER (PARTITION BY {keys} ORDER BY _sent_at DESC) AS _rank"
    )
    return f"SELECT {columns}\nFROM (SELECT *, {rank_expr} FROM (\n  {union_sql}\n))\nWHERE _rank = 1"


def build_gold_queries() -> dict[str, str]:
    """Build the star schema queries over the `silver_<feed>` views."""

    def build_query(column_exprs: Mapping[str, str], from_clause: str) -> str:
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in column_exprs.items()
        )
        return f"SELECT {select_list}\nFROM {from_clause}"

    return {
        view: build_query(*definition) for view, definition in _GOLD_VIEW_SPECS.items()
    }


def build_view_script(views: Mapping[str, str]) -> str:
    """Build a SQL script that creates the temporary views, in the given order, in any session."""
    return "".join(
        f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS\n{query}{STATEMENT_SEPARATOR}"
        for name, query in views.items()
    )
