"""Jobs that detect inconsistent sales amounts and dates, and repair the amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.columns import all_of, any_of
from smeltery.functions.measures import is_finite
from smeltery.plans.feeds import CRM_SALES, SALES_AMOUNT_COLUMNS, SALES_DATE_COLUMNS
from smeltery.warehouse import open_layers

#: Rounding tolerance (half a cent) when comparing an amount with quantity times price.
AMOUNT_TOLERANCE = 0.005


def sales_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders with inconsistent amounts or dates, one row per violated `rule`.

    Cleansing does not check these rules, and the orders are returned unrepaired.
    """
    amounts = [F.col(name) for name in SALES_AMOUNT_COLUMNS]
    order_date, ship_date, due_date = map(F.col, SALES_DATE_COLUMNS)
    amounts_finite = all_of(map(is_finite, amounts))
    violation_checks = {
        "missing_amount": ~amounts_finite,
        "not_positive": any_of(amount <= 0 for amount in amounts),
        "amount_mismatch": amounts_finite & ~_amounts_match(*amounts),
        "missing_date": any_of(map(F.isnull, SALES_DATE_COLUMNS)),
        "shipped_before_order": ship_date < order_date,
        "due_before_order": due_date < order_date,
    }
    violations = F.array(
        *(F.when(check, rule) for rule, check in violation_checks.items())
    )
    return (
        open_layers(spark, data_dir)
        .silver(CRM_SALES)
        .select(*CRM_SALES.attributes, F.explode(violations).alias("rule"))
        .filter("rule IS NOT NULL")
    )


def order_lines_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current order lines, deriving a bad amount, quantity or price from the other two.

    Only positive, finite values are used, and quantity and price take precedence over the amount.
    `repair` names the replaced column. It is `none` for consistent lines, including returns with a
    negative quantity, and `impossible` if no value can be derived; both are left unchanged.
    """
    amounts = [F.col(name) for name in SALES_AMOUNT_COLUMNS]
    sales, quantity, price = amounts
    has_sales, has_quantity, has_price = (
        is_finite(value) & (value > 0) for value in amounts
    )
    derived_qty = F.rint(F.try_divide(sales, price)).try_cast("int")
    repair = (
        F.when(has_price & (quantity != 0) & _amounts_match(*amounts), "none")
        .when(has_quantity & has_price, "sls_sales")
        .when(has_sales & has_quantity, "sls_price")
        .when(
            has_price & (derived_qty > 0) & _amounts_match(sales, derived_qty, price),
            "sls_quantity",
        )
        .otherwise("impossible")
    )
    derived_values = {
        "sls_sales": quantity * price,
        "sls_quantity": derived_qty,
        "sls_price": F.try_divide(sales, quantity),
    }
    repaired_cols = {
        name: F.when(F.col("repair") == name, value).otherwise(F.col(name))
        for name, value in derived_values.items()
    }
    lines = open_layers(spark, data_dir).order_lines()
    return lines.select(*CRM_SALES.attributes, repair.alias("repair")).withColumns(
        repaired_cols
    )


def _amounts_match(sales: Column, quantity: Column, price: Column) -> Column:
    return F.abs(sales - quantity * price) <= AMOUNT_TOLERANCE
