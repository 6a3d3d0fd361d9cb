"""Pipeline stages that encode and scale columns into numeric model features.

Category levels are stored in lookup DataFrames, so cardinality is not limited. A lookup table is
broadcast only if it is small enough. ``suffix`` is appended to the output column names; if it is
empty, the input columns are overwritten.
"""

from pyspark.ml import Model
from pyspark.sql import DataFrame

from segmentry.ml.stage import Learner, StageParam, Stage
from segmentry.operators.encoding import OrdinalEncoder, fit_ordinal
from segmentry.operators.matrix import MatrixEncoder
from segmentry.operators.scaling import GroupScaler, Scaler, fit_minmax, fit_standard
from segmentry.scratch import materialize

_SCALINGS = {"minmax": fit_minmax, "standard": fit_standard}


class _HasSuffix(Stage):
    suffix = StageParam("ending of the new columns' names", "")


class _CategoricalEstimator(Learner):
    columns = StageParam("columns to code")

    def _encoder(self, df: DataFrame) -> OrdinalEncoder:
        return fit_ordinal(
            self._known_rows(df), self._present(df, self.settings.columns)
        )


class OrdinalEncodingEstimator(_CategoricalEstimator, _HasSuffix):
    """Fits an ordinal encoding that indexes each column's levels in ascending order."""

    def _fit(self, df: DataFrame) -> "OrdinalCoderModel":
        return OrdinalCoderModel(
            self._encoder(df).dictionaries, suffix=self.settings.suffix
        )


class OrdinalCoderModel(_HasSuffix, Model):
    """Encodes each level as its index, and null or unseen values as -1."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return OrdinalEncoder(self.tables).transform(df, self.settings.suffix)

    def decode(self, df: DataFrame) -> DataFrame:
        """Map ordinal codes back to their original levels."""
        return OrdinalEncoder(self.tables).decode(df, self.settings.suffix)

    def extended(self, df: DataFrame) -> "OrdinalCoderModel":
        """Return a model that keeps existing codes and appends codes for new values in ``df``."""
        dictionaries = OrdinalEncoder(self.tables).extended(df).dictionaries
        return OrdinalCoderModel(dictionaries, suffix=self.settings.suffix)


class RankEncodingEstimator(_CategoricalEstimator, _HasSuffix):
    """Fits a rank encoding from each column's distinct values."""

    def _fit(self, df: DataFrame) -> "RankCoderModel":
        return RankCoderModel(
            self._encoder(df).dictionaries, suffix=self.settings.suffix
        )


class RankCoderModel(_HasSuffix, Model):
    """Encodes each value, seen or unseen, as the count of smaller fitted values, and null as -1."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return (
            OrdinalEncoder(self.tables)
            .ranking_also(df)
            .transform(df, self.settings.suffix)
        )


class OneHotEncodingEstimator(_CategoricalEstimator):
    """Fits a one-hot encoding that concatenates all columns' levels into one binary vector."""

    vector = StageParam(
        "name of an MLlib vector column to add as well; None for none", None
    )

    def _fit(self, df: DataFrame) -> "SparseOneHotModel":
        encoder = self._encoder(df)
        vector_column = self.settings.vector
        return SparseOneHotModel(
            encoder.dictionaries, sizes=encoder.sizes(), vector=vector_column
        )


class SparseOneHotModel(Stage, Model):
    """Adds the sparse one-hot columns produced by ``OrdinalEncoder.sparse_indicators``."""

    sizes = StageParam("number of levels of each column")
    vector = StageParam(
        "name of an MLlib vector column to add as well; None for none", None
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        encoder = OrdinalEncoder(self.tables, self.settings.sizes)
        return encoder.sparse_indicators(df, self.settings.vector)


class ColumnScaler(Learner, _HasSuffix):
    """Fits scaling offsets and spans, globally or per group; see ``operators.scaling``."""

    columns = StageParam("numeric columns to scale")
    method = StageParam(" or ".join(_SCALINGS), "minmax")
    by = StageParam("columns whose values make a group with scales of its own", ())

    def _fit(self, df: DataFrame) -> "ColumnScalerModel | GroupScalerModel":
        params = self.settings
        fit_df = self._known_rows(df)
        columns = self._present(df, params.columns)
        if params.by:
            groups = materialize(
                GroupScaler.fit(fit_df, columns, params.by, params.method).groups
            )
            return GroupScalerModel(
                {"groups": groups}, by=params.by, suffix=params.suffix
            )
        scaler = _SCALINGS[params.method](fit_df, columns)
        return ColumnScalerModel(scales=scaler.scales, suffix=params.suffix)


class ColumnScalerModel(_HasSuffix, Model):
    """Scales columns in a simple projection, without clipping."""

    scales = StageParam("offset and span of each column")

    def _transform(self, df: DataFrame) -> DataFrame:
        return Scaler(self.settings.scales).transform(df, self.settings.suffix)


class GroupScalerModel(_HasSuffix, Model):
    """Scales columns per group using the ``groups`` table. Null or unseen groups yield nulls."""

    by = StageParam("columns whose values make a group")

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        return GroupScaler(params.by, self.tables["groups"]).transform(
            df, params.suffix
        )


class MatrixEncodingEstimator(Learner, _HasSuffix):
    """Fits the category codes, caps and scaling ranges of a ``MatrixEncoder``."""

    features = StageParam("columns of the matrix")
    categories = StageParam("features that are coded before they are scaled", ())

    def _fit(self, df: DataFrame) -> "MatrixCoderModel":
        params = self.settings
        features = self._present(df, params.features)
        categories = self._present(df, params.categories)
        encoder = MatrixEncoder.fit(self._known_rows(df), features, categories)
        return MatrixCoderModel(
            encoder.codes.dictionaries, ranges=encoder.ranges, suffix=params.suffix
        )


class MatrixCoderModel(_HasSuffix, Model):
    """Encodes, caps and scales every feature."""

    ranges = StageParam("least and greatest finite value or code of each feature")

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._encoder().transform(df, self.settings.suffix)

    def coverage(self, df: DataFrame) -> DataFrame:
        """Return ``MatrixEncoder.coverage`` for rows already transformed by the upstream stages."""
        return self._encoder().coverage(df)

    def _encoder(self) -> MatrixEncoder:
        return MatrixEncoder(OrdinalEncoder(self.tables), self.settings.ranges)
