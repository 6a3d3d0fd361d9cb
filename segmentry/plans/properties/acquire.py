"""Build the snapshot of sold properties from the transaction feed and the tax roll."""

from collections.abc import Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.predicates import first_match
from segmentry.operators.aggregates import aggregate, group_max
from segmentry.operators.columns import rename_columns
from segmentry.operators.duplicates import duplicate_rows
from segmentry.operators.filters import (
    filter_date_range,
    filter_not_null,
    filter_by_keys,
)
from segmentry.operators.joins import join_distinct, join_latest, join_lookups
from segmentry.plans import job
from segmentry.plans.properties.domain import (
    STUDY_YEAR,
    filter_known_counties,
    load_feed,
    load_properties,
)
from segmentry.scratch import stage
from segmentry.sources.csv import read_csv, write_csv
from segmentry.sources.parquet import resolve_output_dir, write_table
from segmentry.sources.snapshots import get_or_build_snapshot, snapshot_name
from segmentry.sources.tables import STRUCTURE_LOOKUP_TABLES, load_table

# Each lookup maps the property column <name>typeid to its description, <name>desc.
LOOKUP_TABLES = [
    "airconditioning",
    "architecturalstyle",
    "buildingclass",
    "heatingorsystem",
    "propertylanduse",
    "story",
    "typeconstruction",
]

# Snapshot audit outcomes and their predicates, in priority order; the first match applies.
AUDIT_OUTCOMES = {
    "no_parcel": "parcelid IS NULL",
    "no_date": "transactiondate IS NULL",
    "superseded": "transactiondate < latest",
    f"outside_{STUDY_YEAR}": f"year(transactiondate) != {STUDY_YEAR}",
    "no_property": "is_located IS NULL",
    "no_coordinates": "NOT is_located",
    "kept": "true",
}

_SALE_COLUMNS = [
    "parcelid",
    "id AS transaction_id",
    "transactiondate AS tdate",
    "logerror",
]


def feed_to_transactions(feed: DataFrame) -> DataFrame:
    """Drop feed rows with a null parcel ID or date, and rename columns to match the snapshot."""
    return filter_not_null(feed, ["parcelid", "transactiondate"]).selectExpr(
        *_SALE_COLUMNS
    )


def filter_geocoded_properties(properties: DataFrame) -> DataFrame:
    """Keep properties that have both coordinates, and rename ``id`` to ``property_id``."""
    geocoded = filter_not_null(properties, ["latitude", "longitude"])
    return geocoded.withColumnRenamed("id", "property_id")


def with_descriptions(
    properties: DataFrame, data_dir: str, code_lists: Sequence[str]
) -> DataFrame:
    """Join the description from each lookup table. Null or unknown codes get a null description."""
    load_cached = cache(partial(load_table, properties.sparkSession, data_dir))
    join_keys, lookups = {}, []
    for name in code_lists:
        if name in STRUCTURE_LOOKUP_TABLES:
            # Join against the unfiltered table so these lookups can share a single scan.
            join_keys[f"_{name}"] = F.expr(f"concat('{name} ', {name}typeid)")
            exprs = (
                f"concat(codelist, ' ', typeid) AS _{name}",
                f"typedesc AS {name}desc",
            )
            lookups.append(
                (load_cached("structure_codes").selectExpr(*exprs), [f"_{name}"])
            )
        else:
            lookups.append((load_cached(f"{name}type"), [f"{name}typeid"]))
    return join_lookups(properties.withColumns(join_keys), lookups).drop(*join_keys)


def read_sales_export(spark: SparkSession, path: str) -> DataFrame:
    """Read sales from a CSV export of a database join, as written by data frame tools.

    These files start with an unnamed index column, use ``NA`` for nulls, and have two ``id``
    columns: the property ID, then the transaction ID.
    """
    column_mapping = {
        "id": "property_id",
        "id.1": "transaction_id",
        "transactiondate": "tdate",
    }
    return rename_columns(read_csv(spark, path, row_id="export_row"), column_mapping)


def join_latest_sales(
    feed: DataFrame, properties: DataFrame, since: date | None = None
) -> DataFrame:
    """Inner join each parcel's latest transactions to its geocoded property record.

    Ties on the latest date are all kept. Parcels last sold before ``since`` are excluded.
    """
    transactions = feed_to_transactions(feed)
    if since:
        transactions = transactions.filter(transactions.tdate >= since)
    return join_latest(
        transactions, filter_geocoded_properties(properties), "parcelid", "tdate"
    )


def latest_sales(
    spark: SparkSession, data_dir: str, year: int | None = STUDY_YEAR
) -> DataFrame:
    """Return ``join_latest_sales`` rows for parcels last sold in ``year``, or any year if None."""
    feed = load_feed(spark, data_dir)
    properties = load_properties(spark, data_dir)
    if year is None:
        return join_latest_sales(feed, properties)
    start, end = date(year, 1, 1), date(year, 12, 31)
    return filter_date_range(
        join_latest_sales(feed, properties, since=start), "tdate", start, end
    )


def sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deduplicated transactions for geocoded properties, with the snapshot's columns.

    Unlike the snapshot, this includes superseded sales, undated sales and sales from other years.
    """
    transactions = load_feed(spark, data_dir).selectExpr(*_SALE_COLUMNS)
    properties = filter_geocoded_properties(load_properties(spark, data_dir))
    sales = join_distinct(transactions, properties, "parcelid")
    return with_descriptions(sales, data_dir, LOOKUP_TABLES)


def county_errors(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Select non-null ``county`` and ``logerror``, plus ``columns``, from the latest sales."""
    sales = filter_known_counties(latest_sales(spark, data_dir)).filter(
        "logerror IS NOT NULL"
    )
    return sales.select("county", "logerror", *columns)


@job
def acquire_property_snapshot(
    spark: SparkSession, data_dir: str, code_lists: Sequence[str] = LOOKUP_TABLES
) -> DataFrame:
    """Return the study year's latest sales with all property columns and lookup descriptions.

    Properties with a null or unknown code are kept, with a null description.
    """
    return with_descriptions(latest_sales(spark, data_dir), data_dir, code_lists)


@job
def audit_snapshot_losses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each transaction as kept in the snapshot, or with its first exclusion reason.

    Writes the audit table and a summary of transaction and delivery counts per outcome.
    """
    feed = load_feed(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    geocode_flags = load_properties(spark, data_dir).selectExpr(
        "parcelid", "latitude IS NOT NULL AND longitude IS NOT NULL AS is_located"
    )
    latest_dates = aggregate(feed, ["parcelid"], ["max(transactiondate) AS latest"])
    parcels = stage(latest_dates.join(geocode_flags, "parcelid", "left"))
    outcome = first_match(
        {name: F.expr(condition) for name, condition in AUDIT_OUTCOMES.items()}
    )
    deliveries = join_lookups(feed, [(parcels, ["parcelid"])]).select(
        F.col("id").alias("transaction_id"),
        "parcelid",
        F.col("transactiondate").alias("tdate"),
        outcome.alias("outcome"),
    )
    counts = deliveries.groupBy(*deliveries.columns).agg(
        F.count("*").alias("n_deliveries")
    )
    audit = write_table(counts, output_path, "snapshot_audit")
    agg_exprs = ["count(*) AS n_transactions", "sum(n_deliveries) AS n_deliveries"]
    write_table(
        aggregate(audit, ["outcome"], agg_exprs), output_path, "snapshot_outcomes"
    )
    return audit.select(
        "transaction_id", "parcelid", "tdate", "n_deliveries", "outcome"
    )


def get_or_build_sales_snapshot(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str,
    year: int | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Read the ``latest_sales`` snapshot from ``cache_dir``, building it first if needed."""
    source = f"latest sales of {year or 'any year'} in {data_dir}"
    return get_or_build_snapshot(
        spark,
        cache_dir,
        snapshot_name("latest_sales", source),
        source,
        lambda: latest_sales(spark, data_dir, year),
        refresh=refresh,
    ).rows


@job
def cached_property_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Ensure the snapshot of latest sales across all years exists, then read it from the cache."""
    output_path = resolve_output_dir(spark, output_dir)
    get_or_build_sales_snapshot(spark, data_dir, output_path, refresh=refresh)
    snapshot = get_or_build_sales_snapshot(spark, data_dir, output_path)
    sale_columns = ["transaction_id", "parcelid", "tdate", "logerror"]
    return snapshot.select(
        *sale_columns, "fips", "latitude", "longitude", "propertyzoningdesc"
    )


@job
def export_snapshot_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the snapshot to CSV and return the data read back from the files."""
    snapshot = acquire_property_snapshot(spark, data_dir)
    return write_csv(
        snapshot, resolve_output_dir(spark, output_dir), "property_snapshot_csv"
    )


@job
def export_by_county(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write properties partitioned by county and return the written rows' IDs and codes."""
    properties = filter_known_counties(load_properties(spark, data_dir))
    output_path = resolve_output_dir(spark, output_dir)
    exported = write_table(properties, output_path, "county_properties", ["county"])
    return exported.select(
        "county", "id", "parcelid", "fips", "regionidzip", "propertycountylandusecode"
    )


@job
def latest_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sale date for each parcel."""
    transactions = feed_to_transactions(load_feed(spark, data_dir))
    return group_max(transactions, ["parcelid"], ["tdate"]).withColumnRenamed(
        "max_tdate", "tdate"
    )


@job
def latest_transaction_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction for each parcel, breaking ties by highest transaction ID.

    ``n_on_latest_date`` above 1 indicates a tie. The deduplication, per-day and per-parcel steps
    each partially aggregate before their shuffle, so frequently sold parcels do not cause skew.
    """
    transactions = feed_to_transactions(load_feed(spark, data_dir)).distinct()
    daily_aggs = [
        "max(transaction_id) AS transaction_id",
        "max_by(logerror, transaction_id) AS logerror",
        "count(*) AS n",
    ]
    parcel_aggs = [
        "max_by(transaction_id, tdate) AS transaction_id",
        "max(tdate) AS tdate",
        "max_by(logerror, tdate) AS logerror",
        "sum(n) AS n_transactions",
        "max_by(n, tdate) AS n_on_latest_date",
    ]
    daily_sales = aggregate(transactions, ["parcelid", "tdate"], daily_aggs)
    return aggregate(daily_sales, ["parcelid"], parcel_aggs)


@job
def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's exact duplicate rows, excluding one occurrence of each."""
    return duplicate_rows(load_feed(spark, data_dir))


@job
def listed_unsold_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return properties listed in ``unique_properties`` that have no transactions."""
    properties = load_properties(spark, data_dir)
    listed = filter_by_keys(
        properties, "parcelid", load_table(spark, data_dir, "unique_properties")
    )
    unsold = filter_by_keys(
        listed, "parcelid", load_feed(spark, data_dir), exclude=True
    )
    return unsold.select("id", "parcelid", "fips", "regionidzip", "taxvaluedollarcnt")
