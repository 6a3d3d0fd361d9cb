"""Pipeline stage that runs k-means clustering independently for each group of rows."""

from pyspark.ml import Model
from pyspark.sql import DataFrame

from segmentry.ml.stage import Learner, StageParam, Stage
from segmentry.operators.group_kmeans import BLOCK_POINTS, GroupSegmentation
from segmentry.operators.kmeans import SEED


class _HasGroups(Stage):
    features = StageParam("numeric columns to cluster on")
    by = StageParam("columns whose values make a group")


class GroupKMeans(Learner, _HasGroups):
    """Fits the feature scaling and centroids of a ``GroupSegmentation`` for any number of groups."""

    k = StageParam("number of centres per group")
    standardise = StageParam(
        "whether to standardise the features within each group", True
    )
    seed = StageParam("seed of the starting centres", SEED)
    block_points = StageParam(
        "distinct points that one task clusters at a time", BLOCK_POINTS
    )

    def _fit(self, df: DataFrame) -> "GroupKMeansModel":
        settings = self.settings
        features = self._present(df, settings.features)
        train_df = self._known_rows(df)
        segmentation = GroupSegmentation.fit(
            train_df,
            features,
            settings.k,
            settings.by,
            settings.standardise,
            settings.seed,
            settings.block_points,
        )
        return GroupKMeansModel(
            {"groups": segmentation.groups}, features=features, by=settings.by
        )


class GroupKMeansModel(_HasGroups, Model):
    """Assigns rows to clusters using the per-group scaling and centroids in ``groups``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        return GroupSegmentation(
            settings.features, settings.by, self.tables["groups"]
        ).transform(df)
