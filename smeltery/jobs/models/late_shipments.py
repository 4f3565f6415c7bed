"""Predict the probability that an order ships after its due date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import Location, materialize, work_folder
from smeltery.functions.measures import total
from smeltery.jobs.defaults import CUTOFF_DATE
from smeltery.operators.joins import lookup_join
from smeltery.plans import star
from smeltery.tables import AppendTable, SnapshotTable
from smeltery.warehouse import open_layers

CATEGORICAL_FEATURES = ("country", "category", "product_line", "season")
NUM_HASHED_FEATURES = 4096

#: L2 regularisation strength: a Gaussian prior with variance 1 / EFFECT_PRECISION. Rare feature values
#: have little effect, so the model falls back on the late rate for the order's `allowed_days`.
EFFECT_PRECISION = 6.0

# Scale up the baseline log-odds so that its coefficient is almost unpenalised.
_BASELINE_SCALE = 10


@dataclass(frozen=True)
class LateShipmentModel:
    """Logistic regression that uses the late rate per `allowed_days` as a baseline feature.

    `regression` is None if the training data had only one class. Features are hashed, so missing
    and unseen values need no special handling.
    """

    shares: DataFrame
    overall_share: float
    regression: LogisticRegressionModel | None

    @classmethod
    def train(cls, orders: DataFrame, folder: Location) -> LateShipmentModel:
        """Train on `orders` and save the model as a new version in `folder`.

        Orders are first aggregated into weighted distinct samples to keep each iteration cheap.
        """
        samples = materialize(
            orders.groupBy(
                "late", "allowed_days", "quantity", *CATEGORICAL_FEATURES
            ).count()
        )
        count_exprs = total("count").alias("orders"), total(
            "count", F.col("late")
        ).alias("late_orders")
        n_orders, n_late = samples.agg(*count_exprs).first()
        baseline = cls(
            samples.groupBy("allowed_days").agg(*count_exprs),
            n_late / max(n_orders, 1),
            None,
        )

        regression_path = None
        if 0 < n_late < n_orders:
            estimator = LogisticRegression(
                weightCol="count",
                regParam=EFFECT_PRECISION / n_orders,
                standardization=False,
                tol=1e-4,
            )
            train_df = baseline._with_features(samples).withColumn(
                "label", F.col("late").cast("int")
            )
            regression_path = folder.new_child("regression").path
            estimator.fit(train_df).save(regression_path)
        SnapshotTable(folder).replace(
            baseline.shares,
            overall_share=baseline.overall_share,
            regression=regression_path,
        )
        # Reload, because a freshly fitted model references its session, which is not always serialisable.
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Location) -> LateShipmentModel:
        """Load the latest model version from `folder`."""
        table = SnapshotTable(folder)
        metadata = table.describe().notes
        regression = metadata["regression"] and LogisticRegressionModel.load(
            metadata["regression"]
        )
        return cls(table.read(), metadata["overall_share"], regression)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the predicted `late_probability`, and `baseline_probability` for comparison."""
        df = self._with_features(orders)
        probability = F.col("baseline_probability")
        if self.regression:
            df = self.regression.transform(df)
            probability = vector_to_array(F.col("probability"))[1]
        df = df.withColumn("late_probability", probability)
        return df.select(*orders.columns, "late_probability", "baseline_probability")

    def _with_features(self, orders: DataFrame) -> DataFrame:
        overall_rate = F.lit(self.overall_share)
        n_orders = F.col("orders")
        n_late = F.col("late_orders")
        smoothed_rate = F.coalesce(
            (n_late + overall_rate) / (n_orders + 1), overall_rate
        )
        df = lookup_join(orders, self.shares, ["allowed_days"]).withColumns(
            {
                "baseline_probability": F.coalesce(n_late / n_orders, overall_rate),
                "baseline_odds": (F.ln(smoothed_rate) - F.log1p(-smoothed_rate))
                * _BASELINE_SCALE,
                "size": F.log1p(F.greatest("quantity", F.lit(0))),
            }
        )
        input_cols = ["baseline_odds", "size", *CATEGORICAL_FEATURES]
        hasher = FeatureHasher(
            numFeatures=NUM_HASHED_FEATURES, inputCols=input_cols, outputCol="features"
        )
        return hasher.transform(df)


def late_shipment_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    train_before: date = CUTOFF_DATE,
) -> DataFrame:
    """Train a late-shipment classifier and predict the probability that later orders ship late.

    Orders dated before `train_before` form the training set, and the rest are scored. Features use
    only data available at order time. The model is saved in `root/late_shipments/model`, and the
    model and baseline mean squared errors are appended to `root/late_shipments/errors`.
    """
    orders = materialize(_get_shipped_orders(open_layers(spark, data_dir).silver))
    in_training = F.col("sales_oder_date") < train_before
    folder = work_folder(spark, root) / "late_shipments"
    model = LateShipmentModel.train(orders.filter(in_training), folder / "model")

    scored = model.score(orders.filter(~in_training))
    metrics = scored.agg(
        F.current_timestamp().alias("recorded_at"),
        F.count("*").alias("scored_orders"),
        _mean_squared_error("late_probability").alias("model_error"),
        _mean_squared_error("baseline_probability").alias("baseline_error"),
    )
    AppendTable(folder / "errors").append(metrics)
    return scored.select("order_number", "allowed_days", "late", "late_probability")


def _get_shipped_orders(silver: star.SilverReader) -> DataFrame:
    facts = star.facts_sales(
        silver, customer=["country"], product=["category", "product_line"]
    )
    return facts.selectExpr(
        "order_number",
        "sales_oder_date",
        "sales_ship_date > sales_due_date AS late",
        "datediff(sales_due_date, sales_oder_date) AS allowed_days",
        "sales_quantity AS quantity",
        "string(month(sales_oder_date)) AS season",
        "country",
        "category",
        "product_line",
    ).filter("late IS NOT NULL AND allowed_days IS NOT NULL")


def _mean_squared_error(probability_column: str) -> Column:
    return F.avg((F.col(probability_column) - F.col("late").cast("double")) ** 2)
