"""Build the features, target and scaled matrix for the pricing error model from the snapshot."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.scalar import cast_int
from segmentry.ml.cleaning import MissingValueImputer, Projection
from segmentry.ml.encoding import MatrixEncodingEstimator
from segmentry.ml.stage import Stage
from segmentry.ml.storage import has_model, load_model, save_model
from segmentry.operators.columns import drop_columns
from segmentry.operators.encoding import add_indicators
from segmentry.operators.matrix import MatrixEncoder
from segmentry.operators.missing import (
    column_medians,
    drop_sparse_rows,
    fill_constant,
    fill_numeric,
    sparse_columns,
)
from segmentry.operators.profile import table_info
from segmentry.operators.splitting import IS_TRAIN, SPLITS, assign_split
from segmentry.plans import job
from segmentry.plans.properties.acquire import (
    acquire_property_snapshot,
    filter_geocoded_properties,
    with_descriptions,
)
from segmentry.plans.properties.domain import (
    FLOOR_AREA,
    RATIOS,
    load_properties,
    filter_plausible,
    with_county,
    with_features,
)
from segmentry.scratch import materialize, create_local_table, stage
from segmentry.session import run_concurrently
from segmentry.sources.parquet import (
    resolve_output_dir,
    write_features_and_target,
    write_table,
)

TARGET = "logerror"

INTEGER_FEATURES = ["bathroomcnt", FLOOR_AREA, "roomcnt", "age"]
CONTINUOUS_FEATURES = [
    "latitude",
    "longitude",
    "taxrate",
    "acres",
    "structure_dollar_per_sqft",
    "land_dollar_per_sqft",
    "bed_bath_ratio",
]
CATEGORICAL_FEATURES = ["heatingorsystemdesc", "propertylandusedesc", "county"]
COUNTY_INDICATORS = {
    "is_la": "Los Angeles",
    "is_orange": "Orange",
    "is_ventura": "Ventura",
}
FEATURES = [
    *INTEGER_FEATURES,
    *CONTINUOUS_FEATURES,
    *CATEGORICAL_FEATURES,
    *COUNTY_INDICATORS,
]

CONSTANT_FILL_VALUES = {"heatingorsystemdesc": "None"}
MEDIAN_IMPUTED_COLUMNS = [FLOOR_AREA, "age", "acres", *RATIOS]

# Lookup tables whose descriptions are used as features.
FEATURE_LOOKUP_TABLES = ["heatingorsystem", "propertylanduse"]

# Raw columns that are also imputed with the training median when all columns are retained.
EXTRA_MEDIAN_IMPUTED_COLUMNS = [
    "structuretaxvaluedollarcnt",
    "taxamount",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "lotsizesquarefeet",
    "unitcnt",
    "regionidzip",
    "yearbuilt",
    "censustractandblock",
]

# Keys, codes and near-duplicate columns, excluded from all models.
NON_FEATURE_COLUMNS = [
    "property_id",
    "parcelid",
    "tdate",
    "fips",
    "propertylandusetypeid",
    "heatingorsystemtypeid",
    "propertyzoningdesc",
    "calculatedbathnbr",
    "buildingqualitytypeid",
    "finishedsquarefeet12",
    "fullbathcnt",
    "regionidcounty",
    "regionidcity",
    "propertycountylandusecode",
]


class FeatureDeriver(Stage, Transformer):
    """Derives ``FEATURES`` from properties with lookup descriptions, without median imputation."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return _derive_features(df)


def fit_preprocessing(snapshot: DataFrame) -> PipelineModel:
    """Fit the pipeline that converts properties to model matrix rows, using the training split."""
    train = stage(
        _split_sales(_derive_features(snapshot)).filter(IS_TRAIN).select(*FEATURES)
    )
    stages = [
        MissingValueImputer(median=MEDIAN_IMPUTED_COLUMNS),
        Projection(formulas={c: f"try_cast({c} AS bigint)" for c in INTEGER_FEATURES}),
        MatrixEncodingEstimator(features=FEATURES, categories=CATEGORICAL_FEATURES),
    ]
    return PipelineModel([FeatureDeriver(), *Pipeline(stages=stages).fit(train).stages])


def feature_table(snapshot: DataFrame, plausible_only: bool = False) -> DataFrame:
    """Return the split, imputed ``FEATURES`` and ``TARGET`` for each sale.

    Medians come from the training split. Features are derived from raw values before imputation,
    so that no ratio mixes an observed value with a median.
    """
    sales = _split_sales(_derive_features(snapshot))
    sales = filter_plausible(sales) if plausible_only else sales
    sales = stage(sales.select("transaction_id", "split", *FEATURES, TARGET))
    return _impute_features(
        sales, column_medians(sales.filter(IS_TRAIN), MEDIAN_IMPUTED_COLUMNS)
    )


def fit_matrix_encoder(features: DataFrame) -> MatrixEncoder:
    """Fit category codes, caps and scaling ranges on a feature table's training split."""
    return MatrixEncoder.fit(features.filter(IS_TRAIN), FEATURES, CATEGORICAL_FEATURES)


def model_matrix(features: DataFrame) -> DataFrame:
    """Encode, cap and scale the features using parameters fitted on the training split."""
    return fit_matrix_encoder(features).transform(features.drop(TARGET))


def build_features_from_sources(
    spark: SparkSession, data_dir: str, plausible_only: bool = False
) -> DataFrame:
    """Build the ``feature_table`` from the source tables, joining only the required lookups."""
    snapshot = acquire_property_snapshot(spark, data_dir, FEATURE_LOOKUP_TABLES)
    return feature_table(snapshot, plausible_only)


def prepare_tax_roll(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Return scaled features for every geocoded property, without reading transactions."""
    preprocessed = load_model(spark, model_dir).transform(
        _load_tax_roll_with_descriptions(spark, data_dir)
    )
    return preprocessed.select("property_id", "parcelid", *FEATURES)


@job
def prepare_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each sale's 17 features and pricing error, and write them separately by split."""
    features = build_features_from_sources(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    write_features_and_target(
        features, TARGET, "transaction_id", output_path, "pricing_error"
    )
    return features


@job
def plausible_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for sales of properties within the plausibility bounds."""
    return build_features_from_sources(spark, data_dir, plausible_only=True)


@job
def prepare_model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scaled numeric model matrix and write it partitioned by split."""
    matrix = model_matrix(build_features_from_sources(spark, data_dir))
    return write_table(
        matrix, resolve_output_dir(spark, output_dir), "model_matrix", ["split"]
    )


@job
def apply_stored_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the ``preparation`` pipeline on training sales, save it and apply it to the tax roll."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/preparation"
    _fit_and_save_preprocessing(spark, data_dir, model_dir)
    return prepare_tax_roll(spark, data_dir, model_dir)


@job
def audit_stored_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count tax roll values that are unseen or out of range for the saved ``preparation`` pipeline.

    High counts indicate that it needs refitting. If none is saved, fit one on training sales first.
    """
    model_dir = f"{resolve_output_dir(spark, output_dir)}/preparation"
    if not has_model(spark, model_dir):
        _fit_and_save_preprocessing(spark, data_dir, model_dir)
    *upstream_stages, encoder = load_model(spark, model_dir).stages
    return encoder.coverage(
        PipelineModel(upstream_stages).transform(
            _load_tax_roll_with_descriptions(spark, data_dir)
        )
    )


@job
def prune_features_after_imputing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column_share: float = 0.5,
    row_share: float = 0.75,
) -> DataFrame:
    """Impute nulls in sales, drop sparse columns and rows, and report what each split retains.

    Imputing first preserves columns and rows whose only nulls can be replaced with a median. A
    column must be non-null in ``column_share`` of the training rows, and a row in ``row_share`` of
    the retained columns. The remaining rows are written partitioned by split.
    """
    snapshot = _with_county_features(acquire_property_snapshot(spark, data_dir))
    sales = stage(drop_columns(_split_sales(snapshot), NON_FEATURE_COLUMNS))
    medians, null_counts = run_concurrently(
        spark,
        lambda: column_medians(
            sales.filter(IS_TRAIN),
            MEDIAN_IMPUTED_COLUMNS + EXTRA_MEDIAN_IMPUTED_COLUMNS,
        ),
        lambda: _null_counts_by_split(sales.drop("transaction_id")),
    )
    imputable_columns = [
        *CONSTANT_FILL_VALUES,
        *[c for c, median in medians.items() if median is not None],
    ]
    n_filled = F.when(
        F.col("column_name").isin(imputable_columns), F.col("n_missing")
    ).otherwise(0)
    counts_before = null_counts.withColumns(
        {"n_filled": n_filled, "n_present": F.col("n_present") + n_filled}
    )

    imputed = fill_numeric(fill_constant(sales, CONSTANT_FILL_VALUES), medians)
    column_pruned = imputed.drop(
        *sparse_columns(counts_before.filter(IS_TRAIN), column_share)
    )
    pruned = drop_sparse_rows(
        column_pruned, row_share, ignore=["transaction_id", "split"]
    )
    written = write_table(
        pruned, resolve_output_dir(spark, output_dir), "pruned_features", ["split"]
    )

    counts_after = _null_counts_by_split(written).selectExpr(
        "split", "column_name", "n_present AS n_present_after", "n_rows AS n_rows_after"
    )
    return (
        counts_before.join(
            counts_after.drop("n_rows_after"), ["split", "column_name"], "left"
        )
        .join(counts_after.select("split", "n_rows_after").distinct(), "split")
        .selectExpr(
            "split",
            "column_name",
            "n_present_after IS NOT NULL AS is_kept",
            "n_filled",
            "n_present",
            "n_present_after",
            "n_rows_after",
        )
    )


def _fit_and_save_preprocessing(
    spark: SparkSession, data_dir: str, model_dir: str
) -> None:
    snapshot = acquire_property_snapshot(spark, data_dir, FEATURE_LOOKUP_TABLES)
    save_model(spark, fit_preprocessing(snapshot), model_dir)


def _load_tax_roll_with_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    properties = filter_geocoded_properties(load_properties(spark, data_dir))
    return with_descriptions(properties, data_dir, FEATURE_LOOKUP_TABLES)


def _with_county_features(properties: DataFrame) -> DataFrame:
    return add_indicators(
        with_features(with_county(properties)), "county", COUNTY_INDICATORS
    )


def _derive_features(properties: DataFrame) -> DataFrame:
    return fill_constant(_with_county_features(properties), CONSTANT_FILL_VALUES)


def _split_sales(sales: DataFrame) -> DataFrame:
    return assign_split(sales, "transaction_id", seed=13)


def _impute_features(
    features: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    imputed = fill_numeric(features, medians)
    return imputed.withColumns(
        {column: cast_int(column) for column in INTEGER_FEATURES}
    )


def _null_counts_by_split(sales: DataFrame) -> DataFrame:
    """Return ``table_info`` counts for each split, with zeros for empty splits."""
    split_column_pairs = [
        (split, c) for split in SPLITS for c in sales.columns if c != "split"
    ]
    grid = create_local_table(
        sales.sparkSession, split_column_pairs, "split string, column_name string"
    )
    return materialize(
        grid.join(table_info(sales, ["split"]), grid.columns, "left").fillna(0)
    )
