"""Demand forecast per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.measures import total
from smeltery.operators.joins import lookup_join
from smeltery.plans.feeds import CRM_PRODUCTS, CRM_SALES, MIN_ORDER_DATE
from smeltery.warehouse import open_layers

_MONTHS = range(1, 13)


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_year: int = MIN_ORDER_DATE.year,
    forecast_year: int = 2026,
) -> DataFrame:
    """Forecast monthly units per category id for `forecast_year` from trend and seasonality.

    History covers every month from `first_year` through `forecast_year - 1`, including discontinued
    products. `yearly_growth` is the factor by which the trend multiplies demand each year.
    """
    years = range(first_year, forecast_year)
    if len(years) < 2:
        raise ValueError("a trend needs at least two years of history")
    layers = open_layers(spark, data_dir)
    year = F.year("sls_order_dt")
    month = F.month("sls_order_dt")
    sales = (
        layers.silver(CRM_SALES).filter("sls_quantity > 0").filter(year.isin(*years))
    )
    categories = layers.silver(CRM_PRODUCTS).selectExpr(
        "prd_sk", "prod_cat_sk AS category_id"
    )
    history = (
        lookup_join(sales, categories, {"sls_prd_key": "prd_sk"}, "inner")
        .groupBy("category_id", year.alias("year"), month.alias("month"))
        .agg(F.sum("sls_quantity").alias("units"))
    )
    return _forecast_seasonal_trend(history, years)


def _forecast_seasonal_trend(history: DataFrame, years: range) -> DataFrame:
    """Forecast the next year by fitting ln(1 + units) with a linear trend and monthly intercepts.

    Over whole years, least squares has a closed form: the yearly slope is the regression on the
    centred year, and each month's intercept is its mean. One aggregation therefore fits all
    categories, and months without sales need no rows because their log value is 0.
    """
    mean_year = sum(years) / len(years)
    sum_of_squares = len(_MONTHS) * sum((year - mean_year) ** 2 for year in years)
    log_units = F.log1p("units")
    monthly_means = (
        total(log_units, where=F.col("month") == month) / len(years)
        for month in _MONTHS
    )
    fitted = history.groupBy("category_id").agg(
        (F.sum((F.col("year") - mean_year) * log_units) / sum_of_squares).alias(
            "slope"
        ),
        F.array(*monthly_means).alias("levels"),
        F.sum("units").alias("history_units"),
    )
    predicted_units = F.expm1(
        F.col("level") + F.col("slope") * (years.stop - mean_year)
    )
    return fitted.select("*", F.posexplode("levels").alias("place", "level")).select(
        "category_id",
        F.make_date(F.lit(years.stop), F.col("place") + 1, F.lit(1)).alias(
            "forecast_month"
        ),
        F.greatest(predicted_units, F.lit(0)).alias("forecast_units"),
        F.exp("slope").alias("yearly_growth"),
        "history_units",
    )
