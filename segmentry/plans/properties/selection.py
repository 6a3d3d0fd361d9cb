"""Select rows and columns for analysis: cohorts, range filters, sparse data and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.predicates import compare
from segmentry.operators.aggregates import aggregate
from segmentry.operators.columns import (
    drop_by_suffix,
    drop_columns,
    rename_columns,
    select_by_suffix,
    select_numeric,
)
from segmentry.operators.duplicates import dedupe_by_key, require_unique, union_all
from segmentry.operators.filters import filter_any
from segmentry.operators.joins import join_summary
from segmentry.operators.missing import drop_sparse_rows, prune_missing, sparse_columns
from segmentry.operators.ordering import head, sort_values
from segmentry.operators.outliers import (
    iqr_filter,
    iqr_removal_counts,
    add_outlier_distances,
)
from segmentry.operators.profile import column_completeness, table_info
from segmentry.operators.reshape import stack_segments, with_all_levels
from segmentry.plans import job
from segmentry.plans.properties.acquire import acquire_property_snapshot, latest_sales
from segmentry.plans.properties.domain import (
    FLOOR_AREA,
    filter_known_counties,
    load_properties,
    filter_plausible,
    single_home_rules,
    with_features,
)
from segmentry.scratch import checkpoint, materialize, stage
from segmentry.sources.parquet import resolve_output_dir, write_table

# Columns used for outlier detection.
OUTLIER_MEASURES = [
    "bathroomcnt",
    "bedroomcnt",
    FLOOR_AREA,
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
    "taxamount",
    "unitcnt",
]

# propertyzoningdesc is free text; calculatedbathnbr duplicates bathroomcnt.
EXCLUDED_COLUMNS = ["propertyzoningdesc", "calculatedbathnbr"]


def filter_single_unit_homes(sales: DataFrame) -> DataFrame:
    """Keep rows matching any single-unit rule, recording the first match in ``first_rule``."""
    return filter_any(sales, single_home_rules(sales))


@job
def single_unit_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of likely single-unit homes, validating that transaction IDs are unique."""
    columns = [
        "transaction_id",
        "parcelid",
        "tdate",
        "logerror",
        "propertylandusetypeid",
    ]
    cohort = checkpoint(
        filter_single_unit_homes(latest_sales(spark, data_dir)).select(
            *columns, "first_rule"
        )
    )
    require_unique(cohort, ["transaction_id"])
    return cohort


@job
def single_unit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot column completeness for single-unit homes, to help choose what to prune."""
    cohort = filter_single_unit_homes(acquire_property_snapshot(spark, data_dir))
    return column_completeness(cohort.drop("first_rule"))


@job
def single_unit_complete_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a null-free table of single-unit homes and return the retained transactions."""
    cohort = stage(
        filter_single_unit_homes(acquire_property_snapshot(spark, data_dir)).drop(
            "first_rule"
        )
    )
    complete_cases = prune_missing(
        cohort, column_share=0.6, row_share=0.75, drop_remaining=True
    )
    written = write_table(
        complete_cases,
        resolve_output_dir(spark, output_dir),
        "single_unit_complete_cases",
    )
    return written.selectExpr(
        "transaction_id",
        "parcelid",
        "tdate",
        f"{len(written.columns)} AS n_kept_columns",
    )


@job
def single_unit_outlier_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distance above the cohort's upper IQR fence for single-unit sales."""
    cohort = filter_single_unit_homes(latest_sales(spark, data_dir)).select(
        "transaction_id", *OUTLIER_MEASURES
    )
    distances = add_outlier_distances(checkpoint(cohort), OUTLIER_MEASURES)
    return select_by_suffix(distances, "_outliers", also=["transaction_id"])


@job
def cohort_rule_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each single-unit rule's matches: total, missed by the land use rule, and exclusive."""
    properties = load_properties(spark, data_dir)
    rules = single_home_rules(properties)
    patterns = properties.groupBy(
        *[rule.alias(name) for name, rule in rules.items()]
    ).count()
    patterns = patterns.withColumn(
        "n_rules", sum(F.col(name).cast("int") for name in rules)
    )
    conditions = {name: name for name in rules} | {"any": "n_rules > 0"}
    count_filters = {
        "n_matched": "true",
        "n_gained": "NOT land_use",
        "n_only": "n_rules = 1",
    }
    agg_exprs = [
        f"sum(count) FILTER (WHERE {predicate}) AS {name}"
        for name, predicate in count_filters.items()
    ]
    counts = aggregate(stack_segments(patterns, conditions), ["segment"], agg_exprs)
    counts = with_all_levels(counts, "segment", conditions, zero=list(count_filters))
    return counts.withColumnRenamed("segment", "rule_name")


@job
def stack_extracts_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bedroom, garage and one-unit extracts; deduplicate by ID, keeping the first."""
    properties = load_properties(spark, data_dir)
    extracts = [
        properties.filter("bedroomcnt > 0").select("id", "bedroomcnt", "bathroomcnt"),
        properties.filter("garagecarcnt > 0").select(
            "garagecarcnt", "id", "bathroomcnt"
        ),
        properties.filter("unitcnt = 1").select("unitcnt", "bedroomcnt", "id"),
    ]
    combined = union_all(extracts, number_column="extract_no")
    deduplicated = dedupe_by_key(
        combined, ["id"], ["extract_no"], F.expr("int(count(*)) AS n_extracts")
    )
    return deduplicated.select(
        "id",
        "extract_no",
        "n_extracts",
        "bedroomcnt",
        "bathroomcnt",
        "garagecarcnt",
        "unitcnt",
    )


@job
def filter_plausible_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep properties within fixed bounds on rooms, zip code, lot size, floor area and tax rate."""
    return filter_plausible(with_features(load_properties(spark, data_dir))).select(
        "id",
        "parcelid",
        "bathroomcnt",
        "bedroomcnt",
        "regionidzip",
        FLOOR_AREA,
        "acres",
        "taxrate",
    )


@job
def filter_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep small, old or Orange County properties not known to be single-unit or have a garage."""
    is_candidate = (
        compare("bedroomcnt", "<=", 3)
        | compare("yearbuilt", "<", 1940)
        | compare("fips", "==", 6059)
    )
    return (
        load_properties(spark, data_dir)
        .filter(
            compare("unitcnt", "!=", 1)
            & ~compare("garagecarcnt", ">", 0)
            & is_candidate
        )
        .select("id", "unitcnt", "garagecarcnt", "bedroomcnt", "yearbuilt", "fips")
    )


@job
def sort_by_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's position when sorted by year built, with nulls last."""
    years = load_properties(spark, data_dir).select("id", "parcelid", "yearbuilt")
    return sort_values(years, ["yearbuilt"], key="id")


@job
def preview_count_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room and amenity counts of the first five properties."""
    counts = select_by_suffix(
        select_numeric(load_properties(spark, data_dir)), "cnt", also=["id"]
    )
    selected = drop_columns(drop_by_suffix(counts, "dollarcnt"), ["fullbathcnt"])
    renamed = rename_columns(
        selected, {"fireplacecnt": "fireplace", "garagecarcnt": "garage"}
    )
    return head(renamed, "id")


@job
def prune_sparse_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    remove: Sequence[str] = EXCLUDED_COLUMNS,
) -> DataFrame:
    """Write the tax roll after dropping the ``remove`` columns, sparse columns and sparse rows.

    Returns each column's status and its non-null counts before and after pruning.
    """
    properties = load_properties(spark, data_dir)
    selected = drop_columns(properties, remove)
    counts_before = materialize(table_info(properties))
    pruned = drop_sparse_rows(selected.drop(*sparse_columns(counts_before, 0.5)), 0.75)
    written = write_table(
        pruned, resolve_output_dir(spark, output_dir), "pruned_properties"
    )
    counts_after = materialize(table_info(written))

    column_name = F.col("column_name")
    status = F.when(column_name.isin(*remove), "removed").when(
        column_name.isin(pruned.columns), "kept"
    )
    column_statuses = counts_before.withColumn("status", status.otherwise("sparse"))
    column_statuses = column_statuses.selectExpr(
        "column_name", "status", "n_present AS n_present_before"
    )
    retained_counts = counts_after.selectExpr(
        "column_name", "n_present AS n_present_after"
    )
    report = column_statuses.join(retained_counts, "column_name", "left")
    return join_summary(report, counts_after.selectExpr("max(n_rows) AS n_rows_after"))


@job
def iqr_filter_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop properties with any measure more than six IQRs below Q1 or above Q3."""
    properties = load_properties(spark, data_dir)
    measures = properties.select("id", "fips", "regionidzip", *OUTLIER_MEASURES)
    return iqr_filter(measures, OUTLIER_MEASURES, k=6)


@job
def iqr_multiplier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties that three IQR multipliers would remove per county, to help choose one."""
    measures = filter_known_counties(load_properties(spark, data_dir)).select(
        "county", *OUTLIER_MEASURES
    )
    return iqr_removal_counts(measures, OUTLIER_MEASURES, [1.5, 3, 6], ["county"])
