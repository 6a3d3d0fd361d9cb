"""Build the exploration table (pruned, split and imputed snapshot) and its derived datasets."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.scalar import cast_int
from segmentry.ml.cleaning import (
    ColumnPruner,
    MissingValueImputer,
    GapFillerModel,
    OutlierPruner,
    OutlierPrunerModel,
    RowPruner,
    RowPrunerModel,
    Splitter,
)
from segmentry.ml.encoding import ColumnScaler
from segmentry.ml.stage import Stage
from segmentry.ml.storage import load_model, save_model, get_stage
from segmentry.operators.columns import (
    conform_to_schema,
    drop_columns,
    numeric_columns,
    rename_columns,
)
from segmentry.operators.distributions import categorical_histogram, histogram
from segmentry.operators.duplicates import union_all
from segmentry.operators.encoding import ordinal_encode
from segmentry.operators.missing import fill_constant
from segmentry.operators.outliers import iqr_filter
from segmentry.operators.profile import describe
from segmentry.operators.scaling import minmax_scale, minmax_scale_by_group
from segmentry.operators.splitting import IS_TRAIN, split_tables
from segmentry.plans import job
from segmentry.plans.properties.acquire import acquire_property_snapshot, sales_history
from segmentry.plans.properties.domain import FLOOR_AREA, with_county
from segmentry.scratch import stage
from segmentry.session import run_concurrently
from segmentry.sources.parquet import resolve_output_dir, write_table

# Snapshot columns that duplicate another column or its description, plus free-text zoning.
REDUNDANT_COLUMNS = [
    "property_id",
    "fips",
    "propertylandusetypeid",
    "heatingorsystemtypeid",
    "propertyzoningdesc",
    "calculatedbathnbr",
]

# Impute categorical codes with the training mode and numeric amounts with the training median.
MODE_IMPUTED_COLUMNS = [
    "buildingqualitytypeid",
    "regionidcity",
    "regionidzip",
    "yearbuilt",
    "censustractandblock",
]
MEDIAN_IMPUTED_COLUMNS = [
    "taxamount",
    "taxvaluedollarcnt",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "finishedsquarefeet12",
    FLOOR_AREA,
    "fullbathcnt",
    "lotsizesquarefeet",
]

# Pruning is data-dependent. Analyses rely on these columns, so pruned ones are added back as null.
EXPLORATION_SCHEMA = """
    transaction_id bigint, split string, parcelid bigint, bathroomcnt double, bedroomcnt double,
    buildingqualitytypeid bigint, calculatedfinishedsquarefeet double, finishedsquarefeet12 double,
    fullbathcnt double, latitude double, longitude double, lotsizesquarefeet double,
    propertycountylandusecode string, rawcensustractandblock double, regionidcity bigint,
    regionidcounty bigint, regionidzip bigint, roomcnt double, unitcnt double, yearbuilt bigint,
    structuretaxvaluedollarcnt double, taxvaluedollarcnt double, assessmentyear bigint,
    landtaxvaluedollarcnt double, taxamount double, censustractandblock bigint, logerror double,
    tdate date, heatingorsystemdesc string, propertylandusedesc string, county string
"""

# Numeric columns that hold identifiers or dates rather than measures.
NON_MEASURE_COLUMNS = ["transaction_id", "parcelid", "regionidzip", "yearbuilt"]

# Measures used to flag a sale as an outlier within its neighbourhood.
OUTLIER_SCREEN_COLUMNS = [
    FLOOR_AREA,
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
    "taxamount",
]

# Columns treated as categorical features.
CATEGORICAL_COLUMNS = [
    "propertycountylandusecode",
    "regionidcity",
    "regionidcounty",
    "regionidzip",
    "yearbuilt",
    "tdate",
    "heatingorsystemdesc",
    "propertylandusedesc",
    "county",
]

# Short column names for analysts.
SHORT_NAMES = {
    FLOOR_AREA: "squarefeet",
    "propertycountylandusecode": "landusecode",
    "regionidcity": "city",
    "regionidzip": "zip",
}

# Standard sales history columns; the written tables include every column left after pruning.
HISTORY_SCHEMA = """
    transaction_id bigint, parcelid bigint, tdate date, logerror double, county string,
    heatingorsystemdesc string, n_present int, is_kept boolean, buildingqualitytypeid bigint,
    regionidcity bigint, regionidzip bigint, yearbuilt bigint, censustractandblock bigint,
    taxamount double, taxvaluedollarcnt double, structuretaxvaluedollarcnt double,
    landtaxvaluedollarcnt double, finishedsquarefeet12 double, calculatedfinishedsquarefeet double,
    fullbathcnt double, lotsizesquarefeet double
"""


class SaleLabeller(Stage, Transformer):
    """Add the county name, fill null heating types with "None" and drop ``REDUNDANT_COLUMNS``."""

    def _transform(self, sales: DataFrame) -> DataFrame:
        labelled = fill_constant(with_county(sales), {"heatingorsystemdesc": "None"})
        return drop_columns(labelled, REDUNDANT_COLUMNS)


def exploration_pipeline(columns: Sequence[str] | None = None) -> Pipeline:
    """Build the pipeline that prunes, splits and imputes labelled sales.

    Pruning runs first so that imputed values do not count towards a column's completeness. If
    ``columns`` is given, the imputer is fitted on those columns only.
    """
    median_columns, mode_columns = (
        [c for c in imputed_columns if columns is None or c in columns]
        for imputed_columns in (MEDIAN_IMPUTED_COLUMNS, MODE_IMPUTED_COLUMNS)
    )
    stages = [
        ColumnPruner(share=0.5),
        RowPruner(share=0.75, ignore=["transaction_id"]),
        Splitter(key="transaction_id", seed=123),
        MissingValueImputer(
            median=median_columns, mode=mode_columns, fit_on=IS_TRAIN, skip_absent=True
        ),
    ]
    return Pipeline(stages=stages)


def exploration_table(
    snapshot: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Label, prune, split and impute a stored snapshot, optionally selecting only ``columns``."""
    return _prune_split_and_impute(SaleLabeller().transform(snapshot), columns)


def fit_exploration(snapshot: DataFrame) -> PipelineModel:
    """Fit the cleaning pipeline (retained columns, row threshold, fill values) on a snapshot."""
    labeller = SaleLabeller()
    cleaning_model = exploration_pipeline().fit(stage(labeller.transform(snapshot)))
    return PipelineModel([labeller, *cleaning_model.stages])


def clean_and_flag_sales(sales: DataFrame, model: PipelineModel) -> DataFrame:
    """Clean each sale independently with a fitted pipeline, adding ``n_present`` and ``is_kept``.

    Rows below the completeness threshold are left unimputed so that they can be quarantined with
    their original values.
    """
    pruner = get_stage(model, RowPrunerModel)
    imputer = get_stage(model, GapFillerModel)
    return model.transform(
        sales, {pruner.mark_only: True, imputer.where: "is_kept"}
    ).drop("split")


def load_exploration_train(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Load the exploration table's training split; held-out rows are excluded from analysis."""
    table = conform_to_schema(
        _build_exploration_from_sources(spark, data_dir, columns), EXPLORATION_SCHEMA
    )
    return split_tables(table)["train"].select(columns or "*")


def remove_county_outliers(train: DataFrame) -> DataFrame:
    """Drop rows with any measure more than 6 IQRs outside their county's quartiles."""
    return iqr_filter(
        stage(train), numeric_columns(train, NON_MEASURE_COLUMNS), k=6, by=["county"]
    )


@job
def prepare_exploration_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploration table with all retained columns, partitioned by split.

    The returned DataFrame conforms to ``EXPLORATION_SCHEMA``.
    """
    table = _build_exploration_from_sources(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return conform_to_schema(
        write_table(table, output_path, "exploration_table", ["split"]),
        EXPLORATION_SCHEMA,
    )


@job
def readable_exploration_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split for analysts, with short column names and integer square feet."""
    train = rename_columns(load_exploration_train(spark, data_dir), SHORT_NAMES)
    return train.withColumn("squarefeet", cast_int("squarefeet"))


@job
def exploration_train_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bin histograms for numeric training columns and value counts for the rest."""
    raw_train = load_exploration_train(spark, data_dir).drop("transaction_id")
    train = stage(raw_train.withColumn(FLOOR_AREA, cast_int(FLOOR_AREA)))
    numeric = numeric_columns(train)
    categorical = [c for c in train.columns if c not in numeric]
    histograms = run_concurrently(
        spark,
        lambda: histogram(train, numeric, bins=10),
        lambda: categorical_histogram(train, categorical),
    )
    return union_all(histograms).selectExpr(
        "column_name", "bin_no", "lower_edge", "upper_edge", "value_text", "n"
    )


@job
def exploration_county_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise numeric training columns by county and write their 10-bin histograms."""
    train = stage(
        load_exploration_train(spark, data_dir).drop("transaction_id", "parcelid")
    )
    histograms = histogram(train, numeric_columns(train), bins=10, by=["county"])
    write_table(
        histograms, resolve_output_dir(spark, output_dir), "exploration_histograms"
    )
    return describe(train, by=["county"])


@job
def county_outlier_free_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove per-county outliers from the training split and write it partitioned by county."""
    inliers = remove_county_outliers(load_exploration_train(spark, data_dir))
    return write_table(
        inliers, resolve_output_dir(spark, output_dir), "outlier_free_train", ["county"]
    )


@job
def county_scaled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers from the training split and min-max scale its measures by county."""
    inliers = remove_county_outliers(load_exploration_train(spark, data_dir))
    measures = numeric_columns(inliers, NON_MEASURE_COLUMNS)
    return minmax_scale_by_group(
        inliers.select("transaction_id", "county", *measures), measures, ["county"]
    )


@job
def screen_sales_by_zip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = "regionidzip",
    k: float = 6,
) -> DataFrame:
    """Flag outliers and scale sales in all splits using training statistics for their zip code.

    Outlier bounds are fitted per ``group``, then scaling ranges are fitted on the training rows
    within those bounds. The model is saved as ``<group>_screening`` and reloaded before use. No
    rows are dropped: ``outlying`` is a comma-separated list of the measures that are out of bounds.
    """
    snapshot = acquire_property_snapshot(spark, data_dir)
    sales = stage(snapshot.select("transaction_id", group, *OUTLIER_SCREEN_COLUMNS))
    stages = [
        Splitter(key="transaction_id", seed=123),
        OutlierPruner(columns=OUTLIER_SCREEN_COLUMNS, k=k, by=[group], fit_on=IS_TRAIN),
        ColumnScaler(columns=OUTLIER_SCREEN_COLUMNS, by=[group], fit_on=IS_TRAIN),
    ]
    model_path = f"{resolve_output_dir(spark, output_dir)}/{group}_screening"
    save_model(spark, Pipeline(stages=stages).fit(sales), model_path)
    model = load_model(spark, model_path)
    screened = model.transform(
        sales, {get_stage(model, OutlierPrunerModel).mark_only: True}
    )
    outlying_expr = "array_join(outlying, ',') AS outlying"
    return screened.selectExpr(
        "transaction_id", "split", group, outlying_expr, *OUTLIER_SCREEN_COLUMNS
    )


@job
def prepare_exploration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode and min-max scale the exploration table, fitting on the training split."""
    table = conform_to_schema(
        _build_exploration_from_sources(spark, data_dir), EXPLORATION_SCHEMA
    ).drop("parcelid")
    encoded = stage(ordinal_encode(table, CATEGORICAL_COLUMNS, IS_TRAIN))
    return minmax_scale(encoded, numeric_columns(encoded, ["transaction_id"]), IS_TRAIN)


@job
def prepare_sales_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the cleaning pipeline, then apply it to the full sales history.

    Writes the model to ``exploration_model``, cleaned sales with all retained columns to
    ``sales_history``, and rows below the completeness threshold to ``sales_history_quarantine``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    model_path = f"{output_path}/exploration_model"
    save_model(
        spark, fit_exploration(acquire_property_snapshot(spark, data_dir)), model_path
    )
    sales = stage(
        clean_and_flag_sales(
            sales_history(spark, data_dir), load_model(spark, model_path)
        )
    )
    valid = sales.filter("is_kept").drop("n_present")
    quarantined = sales.filter("NOT is_kept")
    run_concurrently(
        spark,
        lambda: write_table(valid.drop("is_kept"), output_path, "sales_history"),
        lambda: write_table(
            quarantined.drop("is_kept"), output_path, "sales_history_quarantine"
        ),
    )
    return conform_to_schema(sales, HISTORY_SCHEMA)


def _build_exploration_from_sources(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    labelled = stage(
        SaleLabeller().transform(acquire_property_snapshot(spark, data_dir))
    )
    return _prune_split_and_impute(labelled, columns)


def _prune_split_and_impute(
    labelled: DataFrame, columns: Sequence[str] | None
) -> DataFrame:
    table = exploration_pipeline(columns).fit(labelled).transform(labelled)
    selected_columns = [
        c for c in table.columns if c != "split" and (columns is None or c in columns)
    ]
    return table.select("split", *selected_columns)
