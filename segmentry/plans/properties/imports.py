"""Ingest the property tables from externally delivered files."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.aggregates import aggregate
from segmentry.scratch import stage
from segmentry.session import run_concurrently
from segmentry.sources.csv import read_csv
from segmentry.sources.deliveries import Rule, load_deliveries
from segmentry.sources.parquet import write_table
from segmentry.sources.tables import SCHEMAS

EXTRACT_SCHEMA = """
    id bigint, bedroomcnt double, bathroomcnt double, yearbuilt bigint, propertyzoningdesc string
"""

# Strings that represent null in source extracts.
EXTRACT_NULL_MARKERS = ("", "NA", "NaN", "N/A", "null")

# Column aliases and text encoding used by the assessors' legacy systems.
ASSESSOR_COLUMN_MAPPING = {
    "Record No.": "id",
    "Nº": "id",
    "Bedrooms": "bedroomcnt",
    "Recámaras": "bedroomcnt",
    "Bathrooms": "bathroomcnt",
    "Baños": "bathroomcnt",
    "Year built": "yearbuilt",
    "Año": "yearbuilt",
    "Zoning": "propertyzoningdesc",
    "Zonificación": "propertyzoningdesc",
}
ASSESSOR_ENCODING = "windows-1252"

# SQL expression that identifies a transaction's daily batch.
TRANSACTION_BATCH_KEY = "coalesce(string(transactiondate), 'undated')"

# SQL expression that identifies a property's district batch.
PROPERTY_BATCH_KEY = "coalesce(string(regionidzip), 'unplaced')"

# Validation rules that every tax roll row must pass for its district's batch to be loaded.
TAX_ROLL_RULES = (
    Rule("parcelid", "parcelid IS NOT NULL"),
    Rule("fips", "fips IN (6037, 6059, 6111)"),
    Rule("regionidzip", "regionidzip BETWEEN 0 AND 99999"),
)

# Extracts may contain any subset of the columns, and text fields may span multiple lines.
_EXTRACT_READ_OPTIONS = {
    "multi_line": True,
    "exact_columns": False,
    "header_column": "file_header",
}


class QuarantineResult(NamedTuple):
    """The valid and rejected rows written by an import."""

    rows: DataFrame
    rejected_rows: DataFrame


def import_extracts(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    schema: str = EXTRACT_SCHEMA,
    null_markers: Sequence[str] = EXTRACT_NULL_MARKERS,
    name: str = "property_extracts",
    **csv_options: Any,
) -> DataFrame:
    """Load a directory of CSV extracts with varying columns into one typed table.

    Each row keeps its ``file_header`` to distinguish a missing column from a null value.
    ``csv_options``, such as ``aliases``, are passed to ``read_csv``.
    """
    df = read_csv(
        spark,
        input_path,
        schema,
        null_markers=null_markers,
        **_EXTRACT_READ_OPTIONS | csv_options,
    )
    return write_table(df, output_dir, name)


def import_assessor_extracts(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Load assessor extracts with legacy column names and encodings into one table."""
    csv_options = {
        "aliases": ASSESSOR_COLUMN_MAPPING,
        "legacy_encoding": ASSESSOR_ENCODING,
    }
    return import_extracts(
        spark, input_path, output_dir, name="assessor_extracts", **csv_options
    )


def import_extracts_with_quarantine(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    schema: str = EXTRACT_SCHEMA,
    null_markers: Sequence[str] = EXTRACT_NULL_MARKERS,
    name: str = "property_extracts",
    **csv_options: Any,
) -> QuarantineResult:
    """Like ``import_extracts``, but quarantine malformed rows so they cannot fail a long load.

    Rejected rows are written to ``<name>_rejected_rows`` with the values that parsed and the
    ``fault`` column from ``read_csv``, which holds the unparsed text. The files are parsed once.
    """
    options = {
        **_EXTRACT_READ_OPTIONS,
        **csv_options,
        "null_markers": null_markers,
        "fault_column": "fault",
    }
    parsed = stage(read_csv(spark, input_path, schema, **options))
    tables = run_concurrently(
        spark,
        lambda: write_table(
            parsed.filter("fault IS NULL").drop("fault"), output_dir, name
        ),
        lambda: write_table(
            parsed.filter("fault IS NOT NULL"), output_dir, f"{name}_rejected_rows"
        ),
    )
    return QuarantineResult(*tables)


def load_county_rolls(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Load county CSV exports into ``tax_roll`` and return every row with its load status.

    ``is_loaded`` distinguishes loaded rows from rejected ones. ``misfits`` lists a rejected row's
    unparseable values as ``column=text`` so that the county can correct them.
    """
    result = import_extracts_with_quarantine(
        spark, input_path, output_dir, SCHEMAS["properties_2017"], name="tax_roll"
    )
    all_rows = result.rows.unionByName(result.rejected_rows, allowMissingColumns=True)
    bad_values_expr = "transform(map_entries(fault.bad_values), bad -> concat(bad.key, '=', bad.value))"
    status_columns = {
        "is_loaded": F.isnull("fault"),
        "misfits": F.array_join(F.expr(bad_values_expr), "; "),
    }
    return all_rows.withColumns(status_columns).drop("file_header", "fault")


def load_daily_feed(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Load the feed's valid daily batches and reconcile each against the written table.

    ``n_rows`` is the batch's source row count. ``n_loaded`` and ``n_with_logerror`` are counted
    from the written table to reveal any rows or ``logerror`` values lost from a valid batch.
    """
    result = load_deliveries(
        spark, input_path, SCHEMAS["predictions_2017"], output_dir, "feed"
    )
    transactions = result.rows.withColumn("delivery", F.expr(TRANSACTION_BATCH_KEY))
    loaded_counts = aggregate(
        transactions,
        ["delivery"],
        ["count(*) n_loaded", "count(logerror) n_with_logerror"],
    )
    return (
        result.deliveries.drop("n_files")
        .join(loaded_counts, "delivery", "left")
        .fillna(0)
    )


def load_district_rolls(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Load the tax roll batches, one per zip code, that pass all ``TAX_ROLL_RULES``.

    ``n_rows`` is the batch's source row count; ``n_loaded`` is its row count in the written table.
    """
    schema = SCHEMAS["properties_2017"]
    result = load_deliveries(
        spark, input_path, schema, output_dir, "tax_roll", TAX_ROLL_RULES
    )
    properties = result.rows.withColumn("delivery", F.expr(PROPERTY_BATCH_KEY))
    loaded_counts = aggregate(properties, ["delivery"], ["count(*) AS n_loaded"])
    batch_statuses = result.deliveries.select("delivery", "status", "n_rows")
    return batch_statuses.join(loaded_counts, "delivery", "left").fillna(0)
