"""Jobs that parse and analyse raw CSV lines from a two-period, two-group study of ``x``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.scalar import replace_values
from segmentry.operators.columns import compute_once
from segmentry.operators.distributions import histogram
from segmentry.operators.frequencies import value_counts
from segmentry.operators.inference import ttest_student
from segmentry.operators.profile import describe
from segmentry.operators.reshape import stack_segments, with_all_levels
from segmentry.plans import job
from segmentry.scratch import checkpoint
from segmentry.session import run_concurrently
from segmentry.sources.parquet import resolve_output_dir, write_table
from segmentry.sources.tables import load_table

HEADER = "x,time,group"
NULL_MARKERS = ["", "NA"]
PERIOD_LABELS = {"one": 1, "two": 2}

# Stricter than Spark's cast, which also accepts spaces, "NaN", hex digits and a trailing "d".
NUMBER_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"

# Segments to compare, mapped to their filter predicates.
GROUP_SEGMENTS = {
    "all": "true",
    "group_a": "group_name = 'a'",
    "group_b": "group_name = 'b'",
}
PERIOD_SEGMENTS = {"period_1": "time = 'one'", "period_2": "time = 'two'"}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``status``, ``x``, ``time`` and ``group_name`` columns.

    Headers and empty lines are dropped. Quoting is not supported and fields are not trimmed.
    ``status`` is ``ok``, ``field_count`` or ``bad_number``; parsed fields are null unless ``ok``.
    """
    line = F.expr(
        "IF(endswith(line_text, chr(13)), left(line_text, len(line_text) - 1), line_text)"
    )
    lines = compute_once(
        lines.filter(~line.isin("", HEADER)), "_fields", F.split(line, ",", 4)
    )
    x, time, group = (F.get("_fields", i) for i in range(3))
    lines = compute_once(
        lines, "_number", F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double"))
    )
    status = (
        F.when(F.size("_fields") != 3, "field_count")
        .when(x.isin(NULL_MARKERS) | (F.abs("_number") < math.inf), "ok")
        .otherwise("bad_number")
    )
    is_valid = F.col("status") == "ok"
    typed_columns = {
        "x": F.when(is_valid, F.col("_number")),
        "time": F.when(is_valid & (time != ""), time),
        "group_name": F.when(is_valid & (group != ""), group),
    }
    return (
        lines.withColumn("status", status)
        .withColumns(typed_columns)
        .drop("_fields", "_number")
    )


@job
def read_period_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV lines, write valid rows to a typed table and quarantine the rest as raw text."""
    output_path = resolve_output_dir(spark, output_dir)
    lines = parse_lines(load_table(spark, data_dir, "period_csv"))
    lines = lines.withColumn("period_label", replace_values("time", PERIOD_LABELS))
    audit_columns = ["line_id", "file_name", "status"]
    valid = lines.filter("status = 'ok'").select(
        *audit_columns, "x", "period_label", "group_name"
    )
    invalid = lines.filter("status != 'ok'").select(*audit_columns, "line_text")
    readings, quarantined = run_concurrently(
        spark,
        lambda: write_table(valid, output_path, "period_readings"),
        lambda: write_table(invalid, output_path, "period_quarantine"),
    )
    return readings.unionByName(
        quarantined.select(audit_columns), allowMissingColumns=True
    )


@job
def period_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements per group label, including unexpected and null labels."""
    return value_counts(
        _load_measurements(spark, data_dir), "group_name", keep_null=True
    )


@job
def period_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise ``x`` overall, per period and per group, and write its histograms."""
    segments = GROUP_SEGMENTS | PERIOD_SEGMENTS
    stacked = stack_segments(checkpoint(_load_measurements(spark, data_dir)), segments)
    histograms = histogram(stacked, ["x"], bins=5, by=["segment"])
    write_table(histograms, resolve_output_dir(spark, output_dir), "period_histograms")
    summary = describe(stacked, ["x"], by=["segment"]).drop("column_name")
    return with_all_levels(summary, "segment", list(segments), zero=["n"])


@job
def period_change_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Student's t-test on ``x`` between the two periods, overall and per group."""
    stacked = stack_segments(_load_measurements(spark, data_dir), GROUP_SEGMENTS)
    results = ttest_student(stacked, "x", "time", [("one", "two")], by=["segment"])
    results = results.drop("group_a", "group_b").withColumnsRenamed(
        {"n_a": "n_1", "n_b": "n_2", "mean_a": "mean_1", "mean_b": "mean_2"}
    )
    return with_all_levels(
        results, "segment", list(GROUP_SEGMENTS), zero=["n_1", "n_2"]
    )


def _load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = parse_lines(load_table(spark, data_dir, "period_csv"))
    return lines.filter("x IS NOT NULL").select("x", "time", "group_name")
