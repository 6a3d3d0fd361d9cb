"""Profile the property tables: missing values, frequent values, quantiles and outliers."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import sketches
from segmentry.operators.aggregates import count_distinct
from segmentry.operators.columns import rename_columns
from segmentry.operators.correlation import corr_matrix, pivot_correlations
from segmentry.operators.frequencies import crosstab, top_values, value_counts
from segmentry.operators.joins import join_lookups
from segmentry.operators.outliers import outlier_summary
from segmentry.operators.profile import (
    column_stats,
    nulls_by_col,
    nulls_by_row,
    profile,
    row_null_count,
)
from segmentry.operators.quantiles import QUARTILES, quantiles
from segmentry.plans import job
from segmentry.plans.properties.acquire import acquire_property_snapshot, latest_sales
from segmentry.plans.properties.domain import (
    FLOOR_AREA,
    filter_known_counties,
    load_feed,
    load_properties,
    measure_columns,
)
from segmentry.scratch import checkpoint, materialize, stage
from segmentry.session import run_concurrently
from segmentry.sources.parquet import resolve_output_dir, write_table
from segmentry.sources.tables import load_table

SIZE_AND_VALUE_COLUMNS = [
    "taxvaluedollarcnt",
    "taxamount",
    "lotsizesquarefeet",
    FLOOR_AREA,
]
CONTINUOUS_COLUMNS = [
    "taxamount",
    "taxvaluedollarcnt",
    "lotsizesquarefeet",
    "latitude",
    "longitude",
]
CORRELATION_COLUMNS = [
    "logerror",
    "bathroomcnt",
    "bedroomcnt",
    FLOOR_AREA,
    "lotsizesquarefeet",
    "yearbuilt",
    "taxvaluedollarcnt",
    "taxamount",
    "latitude",
    "longitude",
    "garagecarcnt",
    "poolcnt",
]

_QUARTILES = list(QUARTILES.values())
_PERCENTILE_EXPR = "int(100 * probability) AS pct"


@job
def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values in each property column."""
    return nulls_by_col(load_properties(spark, data_dir))


@job
def missing_row_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties by number of nulls, to help choose a threshold for dropping rows."""
    return nulls_by_row(load_properties(spark, data_dir))


@job
def top_values_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values, including null, of each non-key property column."""
    return top_values(load_properties(spark, data_dir).drop("id", "parcelid"))


@job
def zip_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zip codes by property count within each county."""
    counts = value_counts(
        filter_known_counties(load_properties(spark, data_dir)),
        "regionidzip",
        ["county"],
    )
    return counts.withColumnRenamed("n", "n_properties")


@job
def distinct_zips_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct zip, city and census block counts per county, as a sanity check."""
    region_columns = ["regionidzip", "regionidcity", "censustractandblock"]
    counts = count_distinct(
        filter_known_counties(load_properties(spark, data_dir)),
        region_columns,
        ["county"],
    )
    return rename_columns(
        counts, ["county", "n_properties", "n_zips", "n_cities", "n_blocks"]
    )


@job
def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the pricing error and high-cardinality property columns."""
    feed = load_feed(spark, data_dir)
    errors = feed.select("id", "logerror").distinct().drop("id")
    error_quantiles, property_quantiles = run_concurrently(
        spark,
        lambda: quantiles(checkpoint(errors), ["logerror"], _QUARTILES),
        lambda: quantiles(
            load_properties(spark, data_dir), CONTINUOUS_COLUMNS, _QUARTILES
        ),
    )
    return error_quantiles.union(property_quantiles).selectExpr(
        "column_name", _PERCENTILE_EXPR, "n", "quantile_value"
    )


@job
def property_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate imputation values (mean, median, mode, max) for size and value columns."""
    return column_stats(load_properties(spark, data_dir), SIZE_AND_VALUE_COLUMNS)


@job
def property_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of pricing error and numeric measures for sold properties."""
    return corr_matrix(latest_sales(spark, data_dir), CORRELATION_COLUMNS)


@job
def correlate_all_property_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations of all numeric non-key columns in the full tax roll.

    Also writes ``property_correlations``, a square matrix for plotting a heat map.
    """
    properties = load_properties(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    columns = measure_columns(properties)
    matrix = materialize(corr_matrix(properties, columns))
    write_table(
        pivot_correlations(matrix, columns), output_path, "property_correlations"
    )
    return matrix


@job
def land_use_heating_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties for each combination of land use and heating system."""
    lookup_names = ["propertylanduse", "heatingorsystem"]
    lookups = [
        (load_table(spark, data_dir, f"{name}type"), [f"{name}typeid"])
        for name in lookup_names
    ]
    codes = load_properties(spark, data_dir).select(
        [f"{name}typeid" for name in lookup_names]
    )
    counts = crosstab(
        join_lookups(codes, lookups), "propertylandusedesc", "heatingorsystemdesc"
    )
    return counts.withColumnRenamed("n", "n_properties")


@job
def property_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier counts and distances per numeric column for the inner and outer IQR fences."""
    properties = load_properties(spark, data_dir)
    return outlier_summary(
        properties, measure_columns(properties), {"inner": 1.5, "outer": 3}
    )


@job
def profile_property_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the data type, null count and summary statistics of each snapshot column.

    Also writes each column's ten most frequent values and each row's null count.
    """
    output_path = resolve_output_dir(spark, output_dir)
    snapshot = stage(acquire_property_snapshot(spark, data_dir))
    report = profile(snapshot)
    null_counts = snapshot.select(
        "transaction_id", row_null_count(snapshot).alias("n_missing")
    )
    write_table(report.top_values, output_path, "snapshot_top_values")
    write_table(null_counts, output_path, "snapshot_missing_by_row")
    return report.columns


@job
def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of each numeric property column in one pass, within 0.1% rank error."""
    properties = load_properties(spark, data_dir)
    estimates = sketches.approx_quantiles(
        properties, measure_columns(properties), _QUARTILES
    )
    return estimates.selectExpr("column_name", _PERCENTILE_EXPR, "n", "estimate")


@job
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each property column's cardinality, to distinguish categories, measures and keys."""
    return sketches.approx_distinct(load_properties(spark, data_dir))


@job
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcel IDs and zip, land use and zoning codes with a frequency of about 1% or more."""
    code_columns = ["regionidzip", "propertycountylandusecode", "propertyzoningdesc"]
    frequent_parcels = sketches.approx_frequent(
        load_feed(spark, data_dir), ["parcelid"]
    )
    return frequent_parcels.union(
        sketches.approx_frequent(load_properties(spark, data_dir), code_columns)
    )


@job
def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate IQR fences and outliers for size and value columns by zip code."""
    return sketches.approx_fences(
        load_properties(spark, data_dir), SIZE_AND_VALUE_COLUMNS, ["regionidzip"], k=6
    )
