"""Segmentation: k-means on standardised features, applied and reported in original units."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.predicates import all_finite
from segmentry.operators import clusters
from segmentry.operators.aggregates import group_size
from segmentry.operators.kmeans import kmeans_fit
from segmentry.operators.scaling import Scaler, fit_standard
from segmentry.scratch import checkpoint
from segmentry.sources.versions import get_current_version, write_version


@dataclass(frozen=True, eq=False)
class Segmentation:
    """A model that assigns unscaled rows to clusters using a fitted scaler and centroids."""

    scaler: Scaler
    centres: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``sq_distance`` to a batch or streaming DataFrame.

        The input columns keep their original units.
        """
        scaled_df, scaled_cols = _with_scaled_copies(df, self.scaler)
        return clusters.kmeans_assign(scaled_df, scaled_cols, self.centres).drop(
            *scaled_cols
        )

    def profile(
        self,
        df: DataFrame,
        by: Sequence[str] = (),
        weight: str = "1",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``cluster_profile`` for the model's features and extra columns in ``also``."""
        scaled_df, scaled_cols = _with_scaled_copies(df, self.scaler)
        labelled_df = clusters.kmeans_assign(scaled_df, scaled_cols, self.centres)
        return clusters.cluster_profile(
            labelled_df, self.scaler.columns, scaled_cols, by, weight, also
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version; if interrupted, the previous version stays current."""
        record = {"scales": dict(self.scaler.scales), "centres": self.centres.tolist()}
        write_version(spark, model_dir, lambda path: None, record)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Segmentation":
        """Load the latest committed model, which reproduces the original assignments exactly."""
        record = get_current_version(spark, model_dir).record
        scales = {column: tuple(params) for column, params in record["scales"].items()}
        return cls(Scaler(scales), np.array(record["centres"]))


class Segmenter:
    """Fits segmentation models on the training rows whose features are all finite.

    The input is read once and deduplicated into ``points``: distinct feature vectors with a count
    ``n``. Scaling, fitting and profiling all use these weighted points, which are far fewer than
    the input rows for features such as ages, scores or rounded measurements. Pass features that
    should not be standardised, such as 0/1 indicators, in ``unscaled``.
    """

    def __init__(
        self,
        train: DataFrame,
        standardised: Sequence[str],
        unscaled: Sequence[str] = (),
    ):
        features = [*standardised, *unscaled]
        self.points = checkpoint(
            group_size(train.filter(all_finite(features)), features)
        )
        standard_scaler = fit_standard(self.points, standardised, weight="n")
        self.scaler = Scaler(
            {**standard_scaler.scales, **dict.fromkeys(unscaled, (0, 1))}
        )

    def fit(self, k: int) -> Segmentation:
        """Fit a model with ``k`` clusters."""
        scaled_df = self.scaler.transform(self.points)
        return Segmentation(
            self.scaler, kmeans_fit(scaled_df, self.scaler.columns, k, "n").centres
        )

    def fit_each(self, k_values: Sequence[int]) -> dict[int, Segmentation]:
        """Fit one model per value of k, sharing the same passes over the data."""
        scaled_df = self.scaler.transform(self.points)
        models = clusters.fit_elbow_models(
            scaled_df, {"all": self.scaler.columns}, k_values, "n"
        )["all"]
        return {
            k: Segmentation(self.scaler, model.centres) for k, model in models.items()
        }

    def fit_at_bend(self, k_values: Sequence[int]) -> Segmentation:
        """Fit one model per value of k and return the one selected by the elbow method."""
        scaled_df = self.scaler.transform(self.points)
        models = clusters.fit_elbow_models(
            scaled_df, {"all": self.scaler.columns}, k_values, "n"
        )["all"]
        elbow_k = clusters.find_elbow({k: model.inertia for k, model in models.items()})
        return Segmentation(self.scaler, models[elbow_k].centres)

    def elbow(
        self, k_values: Sequence[int], feature_sets: clusters.FeatureSets | None = None
    ) -> DataFrame:
        """Run ``kmeans_elbow`` on named feature sets (by default, every feature as ``all``)."""
        feature_sets = feature_sets or {"all": self.scaler.columns}
        return clusters.kmeans_elbow(
            self.scaler.transform(self.points), feature_sets, k_values, "n"
        )

    def profile(self, model: Segmentation) -> DataFrame:
        """Profile a model's clusters on the training data."""
        return model.profile(self.points, weight="n")

    def compare_scaling(self, k: int) -> DataFrame:
        """Run ``compare_clusterings`` on the ``scaled`` and ``unscaled`` feature variants."""
        points_df, scaled_cols = _with_scaled_copies(self.points, self.scaler)
        variants = {"scaled": scaled_cols, "unscaled": self.scaler.columns}
        return clusters.compare_clusterings(
            points_df, variants, k, self.scaler.columns, "n"
        )


def _with_scaled_copies(df: DataFrame, scaler: Scaler) -> tuple[DataFrame, list[str]]:
    return scaler.transform(df, "__scaled"), [
        f"{column}__scaled" for column in scaler.columns
    ]
