"""Aggregates and samples for plotting properties and pricing errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.binning import cut
from segmentry.operators.distributions import (
    box_stats,
    histogram,
    joint_histogram,
    sample_by_group,
)
from segmentry.operators.reshape import stack_labels
from segmentry.plans import job
from segmentry.plans.properties.acquire import county_errors, latest_sales
from segmentry.plans.properties.domain import (
    BIN_EDGES,
    FLOOR_AREA,
    filter_known_counties,
    load_properties,
    measure_columns,
)
from segmentry.scratch import checkpoint

POINTS_PER_STRIP = 200


@job
def property_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram for each numeric property column."""
    properties = load_properties(spark, data_dir)
    return histogram(properties, measure_columns(properties), bins=20)


@job
def county_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of pricing error, bedrooms, year built and floor area by county."""
    columns = ["logerror", *BIN_EDGES]
    sales = checkpoint(
        filter_known_counties(latest_sales(spark, data_dir)).select("county", *columns)
    )
    return histogram(sales, columns, bins=10, by=["county"])


@job
def county_error_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for pricing error by county."""
    errors = checkpoint(county_errors(spark, data_dir))
    return box_stats(errors, ["logerror"], ["county"]).drop("column_name")


@job
def error_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pricing error box plot statistics by county and bedroom, year built or area bin."""
    binned = _explode_by_bin(checkpoint(county_errors(spark, data_dir, *BIN_EDGES)))
    return _compute_error_box_stats(binned, "bin_label")


@job
def error_box_stats_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error box plot statistics per bedroom count and year built, to help choose bins."""
    levels = {
        column: F.col(column).cast("double") for column in ("bedroomcnt", "yearbuilt")
    }
    errors = checkpoint(county_errors(spark, data_dir, *levels))
    return _compute_error_box_stats(
        stack_labels(errors, levels, "plotted_by", "level"), "level"
    )


@job
def area_error_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of floor area and pricing error by county and bedroom bin."""
    return _build_area_error_grid(spark, data_dir, "bedroomcnt", "bedroom_bin")


@job
def area_error_grid_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of floor area and pricing error by county and construction period."""
    return _build_area_error_grid(spark, data_dir, "yearbuilt", "period")


@job
def sample_errors_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a reproducible, fixed-size sample of pricing errors per county for strip plots."""
    errors = checkpoint(county_errors(spark, data_dir, "transaction_id"))
    sampled = sample_by_group(
        errors, "transaction_id", ["county"], POINTS_PER_STRIP, seed="sample"
    )
    return sampled.selectExpr(
        "county", "transaction_id", "logerror", "n_in_group AS n_in_county"
    )


@job
def sample_errors_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a reproducible sample of errors per county and bedroom, year built or area bin."""
    binned = _explode_by_bin(
        checkpoint(county_errors(spark, data_dir, "transaction_id", *BIN_EDGES))
    )
    group_columns = ["county", "plotted_by", "bin_label"]
    sampled = sample_by_group(
        binned, "transaction_id", group_columns, POINTS_PER_STRIP, seed="sample"
    )
    rename_map = {"plotted_by": "column_name", "n_in_group": "n_in_bin"}
    return sampled.select(
        *group_columns, "transaction_id", "logerror", "n_in_group"
    ).withColumnsRenamed(rename_map)


def _explode_by_bin(errors: DataFrame) -> DataFrame:
    """Repeat each row once per binned column (``plotted_by``) where it has a ``bin_label``."""
    bins = {column: cut(column, edges) for column, edges in BIN_EDGES.items()}
    return stack_labels(errors, bins, "plotted_by", "bin_label")


def _compute_error_box_stats(errors: DataFrame, label_column: str) -> DataFrame:
    stats = box_stats(errors, ["logerror"], ["county", "plotted_by", label_column])
    return stats.drop("column_name").withColumnRenamed("plotted_by", "column_name")


def _build_area_error_grid(
    spark: SparkSession, data_dir: str, source_column: str, hue: str
) -> DataFrame:
    errors = county_errors(spark, data_dir, FLOOR_AREA, source_column)
    errors = checkpoint(
        errors.withColumn(hue, cut(source_column, BIN_EDGES[source_column]))
    )
    grid = joint_histogram(
        errors, FLOOR_AREA, "logerror", bins=20, by=["county"], hue=[hue]
    )
    return grid.withColumnsRenamed({"x_bin": "area_bin", "y_bin": "error_bin"})
