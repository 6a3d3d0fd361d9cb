"""Pipeline stages for column projection, dataset splitting, pruning and imputation."""

from pyspark.ml import Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from segmentry.functions.sql_text import as_column
from segmentry.ml.stage import Learner, StageParam, Stage
from segmentry.operators.columns import (
    nan_to_null,
    require_column_absent,
    select_columns,
    with_formulas,
)
from segmentry.operators.missing import (
    compute_fill_values,
    min_non_null_count,
    sparse_columns,
)
from segmentry.operators.outliers import Fences
from segmentry.operators.profile import row_null_count, table_info
from segmentry.operators.splitting import assign_split
from segmentry.scratch import checkpoint, create_local_table


class Projection(Stage, Transformer):
    """Derives, drops and renames columns, in that order. Drop and rename ignore missing columns."""

    formulas = StageParam("SQL expression of each column to add or replace", {})
    drop = StageParam("columns to drop", ())
    rename = StageParam("new name of each column to rename", {})

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        return (
            with_formulas(df, settings.formulas)
            .drop(*settings.drop)
            .withColumnsRenamed(settings.rename)
        )


class Splitter(Stage, Transformer):
    """Adds a ``split`` column using ``splitting.assign_split``, deterministic across runs."""

    key = StageParam("column that identifies a row")
    seed = StageParam("seed of the draws")
    test = StageParam("share of the rows that is held out for testing", 0.2)
    validate = StageParam(
        "share of the other rows that is held out for validating", 0.3
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        return assign_split(df, **vars(self.settings))


class ColumnPruner(Learner):
    """Identifies sparse columns at fit time, so the same ones are dropped from every DataFrame."""

    share = StageParam("least share of the rows in which a column has a value", 0.5)

    def _fit(self, df: DataFrame) -> Projection:
        info = table_info(self._known_rows(df))
        return Projection(drop=sparse_columns(info, self.settings.share))


class RowPruner(Learner):
    """Determines which columns to check and the minimum number of non-null values per row."""

    share = StageParam(
        "least share of the counted columns in which a row has a value", 0.75
    )
    ignore = StageParam("columns that do not count", ())

    def _fit(self, df: DataFrame) -> "RowPrunerModel":
        checked_columns = [
            column for column in df.columns if column not in self.settings.ignore
        ]
        min_non_null = min_non_null_count(self.settings.share, len(checked_columns))
        return RowPrunerModel(counted=checked_columns, required=min_non_null)


class RowPrunerModel(Stage, Model):
    """Drops rows with too many missing values, checking only the columns selected at fit time."""

    counted = StageParam("columns whose values count")
    required = StageParam("number of values that a row needs")
    mark_only = StageParam(
        "whether to keep all rows, and add n_present and is_kept", False
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        non_null_count = len(settings.counted) - row_null_count(df, settings.counted)
        if not settings.mark_only:
            return df.filter(non_null_count >= settings.required)
        output_columns = {
            "n_present": non_null_count,
            "is_kept": non_null_count >= settings.required,
        }
        for name in output_columns:
            require_column_absent(df, name)
        return df.withColumns(output_columns)


class _HasOutlierParams(Stage):
    columns = StageParam("numeric columns to judge")
    by = StageParam("columns whose values make a group with fences of its own", ())


class OutlierPruner(Learner, _HasOutlierParams):
    """Fits IQR outlier bounds (``outliers.Fences``), globally or for any number of groups."""

    k = StageParam("interquartile ranges between a quartile and its fence", 6)

    def _fit(self, df: DataFrame) -> Transformer:
        settings = self.settings
        if not (columns := self._present(df, settings.columns)):
            return Projection()
        fences = Fences.fit(self._known_rows(df), columns, settings.k, settings.by)
        return OutlierPrunerModel(
            {"groups": fences.groups}, columns=columns, by=settings.by
        )


class OutlierPrunerModel(_HasOutlierParams, Model):
    """Drops rows outside the bounds in ``groups``. Rows with a null or unseen group are kept."""

    mark_only = StageParam(
        "whether to keep all rows, and name their outlying columns", False
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        fences = Fences(settings.columns, settings.by, self.tables["groups"])
        return fences.mark(df) if settings.mark_only else fences.inside(df)


class MissingValueImputer(Learner):
    """Computes means, exact medians and modes for imputation, as in ``missing.impute``."""

    mean = StageParam("columns to fill with their mean", ())
    median = StageParam("columns to fill with their median", ())
    mode = StageParam(
        "columns, of any type, to fill with their most frequent value", ()
    )

    def _fit(self, df: DataFrame) -> "GapFillerModel":
        settings = self.settings
        mean_cols, median_cols, mode_cols = (
            self._present(df, columns)
            for columns in (settings.mean, settings.median, settings.mode)
        )
        column_types = dict.fromkeys(mean_cols + median_cols, DoubleType())
        column_types |= {column: df.schema[column].dataType for column in mode_cols}
        if not column_types:
            return GapFillerModel()
        train_df = checkpoint(select_columns(self._known_rows(df), list(column_types)))
        fill_values = compute_fill_values(train_df, mean_cols, median_cols, mode_cols)
        schema = StructType(
            [StructField(column, dtype) for column, dtype in column_types.items()]
        )
        fills_df = create_local_table(
            df.sparkSession, [[*map(fill_values.get, column_types)]], schema
        )
        return GapFillerModel({"fills": fills_df})


class GapFillerModel(Stage, Model):
    """Imputes missing values from the single-row ``fills`` table, which preserves data types."""

    where = StageParam("SQL condition for the rows to fill", "true")

    def _transform(self, df: DataFrame) -> DataFrame:
        if not self.tables:
            return df
        fills_df = self.tables["fills"]
        should_impute = F.expr(self.settings.where)
        (fill_values,) = fills_df.collect()
        imputed_columns = {
            field.name: F.coalesce(
                as_column(field.name),
                F.when(should_impute, F.lit(value).cast(field.dataType)),
            )
            for field, value in zip(fills_df.schema, fill_values, strict=True)
        }
        return nan_to_null(df, imputed_columns).withColumns(imputed_columns)
