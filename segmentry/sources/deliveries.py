"""Validate and ingest Parquet deliveries, accepting or rejecting each delivery as a whole."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmentry.functions.sql_text import quote, text
from segmentry.scratch import materialize, create_local_table
from segmentry.sources.files import escape_glob_path, path_depth
from segmentry.sources.footers import validate_files
from segmentry.sources.parquet import write_table

_VALIDATION_COLUMNS = ["status", "bad_column", "fault"]


class Rule(NamedTuple):
    """A row-level SQL constraint on a column. As with CHECK, false is a violation but null is not."""

    column: str
    condition: str


class IngestionResult(NamedTuple):
    """The rows ingested from valid deliveries, a per-delivery summary, and the rejected files."""

    rows: DataFrame
    deliveries: DataFrame
    refused_files: DataFrame


def load_deliveries(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    output_dir: str,
    table_name: str,
    rules: Sequence[Rule] = (),
) -> IngestionResult:
    """Write valid deliveries to ``table_name`` and report the files that failed validation.

    A delivery is a file or directory directly under ``location`` and takes its name, minus any
    ``key=`` prefix. It is valid if all its files pass ``validate_files`` and no row violates a
    ``NOT NULL`` constraint in the schema or one of the ``rules``. Files with such violations get
    the status ``broken_rule``. Row-level checks run only on deliveries whose footers are all valid.

    ``deliveries`` reports ``n_files`` and ``n_rows`` for each ``delivery``, plus the ``status`` and
    ``bad_column`` of its alphabetically first error. The table has exactly the declared columns.
    Invalid files are listed in the table ``<table_name>_refused_files``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    not_null_rules = [
        Rule(f.name, f"{quote(f.name)} IS NOT NULL") for f in schema if not f.nullable
    ]
    files = _with_delivery(
        validate_files(spark, location, schema), path_depth(spark, location)
    )
    deliveries = _summarise_deliveries(files)
    valid_df = _read_valid_deliveries(deliveries, schema)
    if valid_df is not None and (not_null_rules or rules):
        files = _with_validation_results(
            files, _find_rule_violations(valid_df, [*not_null_rules, *rules])
        )
        deliveries = _summarise_deliveries(files)
        valid_df = _read_valid_deliveries(deliveries, schema)

    rejected_files = files.filter("fault IS NOT NULL").drop("path")
    return IngestionResult(
        write_table(
            create_local_table(spark, [], schema) if valid_df is None else valid_df,
            output_dir,
            table_name,
        ),
        deliveries.drop("path"),
        write_table(rejected_files, output_dir, f"{table_name}_refused_files"),
    )


def _with_delivery(files: DataFrame, depth: int) -> DataFrame:
    delivery_path_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{1,{depth + 1}}}"
    basename_expr = "url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
    files_with_path = files.withColumn(
        "path", F.regexp_extract("file", delivery_path_pattern, 0)
    )
    return files_with_path.withColumn(
        "delivery", F.expr(f"regexp_replace({basename_expr}, '^[^=]*=', '')")
    )


def _summarise_deliveries(files: DataFrame) -> DataFrame:
    first_error_expr = "min(IF(fault IS NULL, NULL, struct(status, bad_column)))"
    return materialize(
        files.groupBy("delivery", "path").agg(
            F.expr(f"coalesce({first_error_expr}.status, 'ok') AS status"),
            F.expr(f"{first_error_expr}.bad_column AS bad_column"),
            F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
            F.expr("count(*) AS n_files"),
        )
    )


def _read_valid_deliveries(
    deliveries: DataFrame, schema: StructType
) -> DataFrame | None:
    valid_paths = [
        escape_glob_path(row.path)
        for row in deliveries.filter("status = 'ok'").collect()
    ]
    reader = deliveries.sparkSession.read.schema(schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*valid_paths) if valid_paths else None


def _find_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``_VALIDATION_COLUMNS`` for each file with rows that violate a rule.

    The filter is pushed down to the scan, which reads only the columns used by the rules and skips
    row groups whose statistics show that they contain no violations.
    """
    violation_predicates = [f"NOT ({rule.condition})" for rule in rules]
    count_exprs = ", ".join(
        f"struct({text(column)} AS name, {text(condition)} AS rule, count_if({predicate}) AS n)"
        for (column, condition), predicate in zip(
            rules, violation_predicates, strict=True
        )
    )
    by_file = df.filter(" OR ".join(violation_predicates)).groupBy(
        F.col("_metadata.file_path").alias("file")
    )
    messages_expr = (
        "transform(broken, b -> concat(b.rule, ' in ', b.n, ' of its rows'))"
    )
    return by_file.agg(
        F.expr(f"filter(array({count_exprs}), b -> b.n > 0) AS broken")
    ).selectExpr(
        "file",
        "'broken_rule' AS status",
        "broken[0].name AS bad_column",
        f"concat('breaks ', array_join({messages_expr}, '; ')) AS fault",
    )


def _with_validation_results(files: DataFrame, results: DataFrame) -> DataFrame:
    updates = materialize(
        results.select("file", F.struct(*_VALIDATION_COLUMNS).alias("later"))
    )
    merged_columns = {
        name: F.coalesce(f"later.{name}", name) for name in _VALIDATION_COLUMNS
    }
    return files.join(updates, "file", "left").withColumns(merged_columns).drop("later")
