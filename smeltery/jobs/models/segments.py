"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import materialize, work_folder
from smeltery.functions.measures import is_finite
from smeltery.jobs.defaults import RUN_DATE
from smeltery.plans import star
from smeltery.tables import SnapshotTable
from smeltery.warehouse import open_layers

RFM_MEASURES = ("recency_days", "order_count", "sales")


@dataclass(frozen=True)
class SegmentModel:
    """Standardisation parameters for log RFM features, and centroids in the scaled space."""

    means: Sequence[float]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, customers: DataFrame, segments: int, seed: int = 0) -> SegmentModel:
        """Fit k-means on all customers. The input should be cheap to scan repeatedly."""

        def inverse_stddev(feature: Column) -> Column:
            stddev = F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
            return F.zeroifnull(F.try_divide(F.lit(1), stddev))

        count, means, scales = customers.agg(
            F.count("*"),
            F.array(*(F.zeroifnull(F.avg(x)) for x in _log_measures())),
            F.array(*map(inverse_stddev, _log_measures())),
        ).first()
        base_model = cls(means, scales, centres=[[0.0] * len(RFM_MEASURES)])
        if count == 0:
            return base_model
        features = customers.select(
            array_to_vector(F.array(*base_model._point())).alias("features")
        )
        kmeans_model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(
            features
        )
        centres = sorted(centre.tolist() for centre in kmeans_model.clusterCenters())
        return replace(base_model, centres=centres)

    @classmethod
    def stored_in(cls, table: SnapshotTable) -> SegmentModel:
        """Load the model from the metadata of a table written by `customer_segments`."""
        return cls(**table.describe().notes["model"])

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest centroid, numbered from most to least recent."""
        feature_cols = [f"_axis_{i}" for i in range(len(RFM_MEASURES))]

        def squared_distance(centre: Sequence[float]) -> Column:
            return sum(
                (F.col(name) - x) ** 2
                for name, x in zip(feature_cols, centre, strict=True)
            )

        nearest = (
            F.array_position("_distances", F.array_min("_distances")).cast("int") - 1
        )
        return (
            customers.withColumns(dict(zip(feature_cols, self._point(), strict=True)))
            .withColumn("_distances", F.array(*map(squared_distance, self.centres)))
            .withColumn("segment", nearest)
            .drop(*feature_cols, "_distances")
        )

    def _point(self) -> list[Column]:
        scaling = zip(_log_measures(), self.means, self.scales, strict=True)
        return [(x - mean) * scale for x, mean, scale in scaling]


def _log_measures() -> list[Column]:
    # Cap values so that a sum that overflowed to infinity cannot corrupt other customers' scaling.
    return [F.log1p(F.least(name, F.lit(sys.float_info.max))) for name in RFM_MEASURES]


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers with orders by recency, order count and revenue.

    Only orders dated on or before `run_date` with a positive, finite amount are included. The
    scaling parameters and centroids are stored with the result in `root/customer_segments`; load
    them with `SegmentModel.stored_in` to score new customers.
    """
    silver = open_layers(spark, data_dir, run_date).silver
    customers = materialize(
        star.facts_sales(silver, ["customer_key", "sales_oder_date", "sales"])
        .filter(F.isnotnull("customer_key") & (F.col("sales_oder_date") <= run_date))
        .filter(is_finite("sales") & (F.col("sales") > 0))
        .groupBy(F.col("customer_key").alias("customer_id"))
        .agg(
            F.datediff(F.lit(run_date), F.max("sales_oder_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            F.sum("sales").alias("sales"),
        )
    )
    model = SegmentModel.fit(customers, segments)
    table = SnapshotTable(
        work_folder(spark, root) / "customer_segments", star.GOLD_PROPERTIES
    )
    return table.replace(model.assign(customers), model=asdict(model)).read()
