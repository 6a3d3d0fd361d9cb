"""Shared DuckDB SQL helpers for the jobs' reference queries.

The queries are deliberately simple and independent of the Spark code, so that tests can compare
the two implementations. They expect each source table to be registered as a view of the same name.
"""

from collections.abc import Sequence


def for_each_column(
    template: str, columns: Sequence[str], separator: str = ", "
) -> str:
    """Substitute each column for ``{c}`` in the template and join the results."""
    return separator.join(template.format(c=column) for column in columns)


def split_expr(
    key: str, seed: int = 123, test: float = 0.2, held_out: float = 0.44
) -> str:
    """Build an expression that assigns a row's split from a hash of the seed and its key."""
    key_hash = f"('0x' || substr(md5('{seed}:' || {key}), 1, 8))::bigint / 4294967296"
    return f"""CASE WHEN {key_hash} < {test} THEN 'test'
        WHEN {key_hash} < {held_out} THEN 'validate' ELSE 'train' END"""


def unpivot_columns(table: str, columns: Sequence[str], select_prefix: str = "") -> str:
    """Build a subquery that unpivots columns into ``column_name`` and ``x``.

    An all-null row is appended so that every column appears even if the table is empty.
    """
    padded_table = f"(FROM {table} UNION ALL BY NAME SELECT NULL AS blank)"
    template = f"SELECT {select_prefix} '{{c}}' AS column_name, {{c}}::double AS x FROM {padded_table}"
    return f"({for_each_column(template, columns, ' UNION ALL ')})"


def quantile_expr(value: str, probability: float) -> str:
    """Build an expression for an exact, interpolated quantile."""
    return f"quantile_cont({value}::double, {probability})"


def outlier_condition(
    columns: Sequence[str], k: float | str, partition: str = ""
) -> str:
    """Build a window expression that checks whether any column is outside its Tukey fences."""
    q1, q3 = (f"{quantile_expr('{c}', p)} OVER ({partition})" for p in (0.25, 0.75))
    is_outlier = f"{{c}} < {q1} - {k} * ({q3} - {q1}) - 1e-9 OR {{c}} > {q3} + {k} * ({q3} - {q1}) + 1e-9"
    return f"coalesce({for_each_column(is_outlier, columns, ' OR ')}, false)"


def outlier_distances(columns: Sequence[str]) -> str:
    """Build window expressions for each column's distance above its upper fence, Q3 + 1.5 * IQR."""
    q1, q3 = (f"{quantile_expr('{c}', p)} OVER ()" for p in (0.25, 0.75))
    excess = f"{{c}} - ({q3} + 1.5 * ({q3} - {q1}))"
    distance = (
        f"CASE WHEN {excess} > 1e-9 THEN {excess} WHEN {{c}} IS NOT NULL THEN 0 END"
    )
    return for_each_column(f"{distance} AS {{c}}_outliers", columns)


def minmax_scale_expr(partition: str = "", value: str = "{c}") -> str:
    """Build a window expression for min-max scaling, fitted on the finite training values."""
    train_value = f"CASE WHEN split = 'train' AND isfinite({value}::double) THEN {value}::double END"
    low = f"min({train_value}) OVER ({partition})"
    high = f"max({train_value}) OVER ({partition})"
    return (
        f"({value} - {low}) / CASE WHEN {high} = {low} THEN 1 ELSE {high} - {low} END"
    )


def ordinal_code_template(levels_table: str) -> str:
    """Build a template that ordinal-encodes ``t.{c}`` using the sorted values in ``levels_table``.

    Null and unseen values are encoded as -1.
    """
    return f"""coalesce((
        SELECT code FROM (
            SELECT level, row_number() OVER (ORDER BY level) - 1 AS code
            FROM (SELECT DISTINCT {{c}} AS level FROM {levels_table}) WHERE level IS NOT NULL
        ) WHERE level = t.{{c}}), -1)"""


def histogram_range_exprs(value: str, partition: str = "") -> tuple[str, str]:
    """Build window expressions for the lower and upper bounds of a histogram."""
    low, high = (f"{agg}({value}::double) OVER ({partition})" for agg in ("min", "max"))
    padding = f"CASE WHEN {low} = {high} THEN 0.5 ELSE 0 END"
    return f"({low} - {padding})", f"({high} + {padding})"


def bin_expr(value: str, bins: int, partition: str = "") -> str:
    """Build a window expression for a value's equal-width bin index."""
    low, high = histogram_range_exprs(value, partition)
    bin_index = f"floor(({value} - {low}) * {bins} / ({high} - {low}))"
    return (
        f"(CASE WHEN {value} IS NOT NULL THEN least({bin_index}, {bins - 1}) END)::int"
    )


def histogram_query(long_table: str, bins: int, keys: str = "column_name") -> str:
    """Build a query for the histogram of ``x`` per key, including empty bins."""
    low, high = histogram_range_exprs("x", f"PARTITION BY {keys}")
    return f"""
    SELECT {keys}, bin_no::int AS bin_no, lo + bin_no * (hi - lo) / {bins} AS lower_edge,
           lo + (bin_no + 1) * (hi - lo) / {bins} AS upper_edge,
           count(*) FILTER (found = bin_no) AS n
    FROM (
        SELECT *, unnest(range({bins})) AS bin_no FROM (
            SELECT {keys}, {low} AS lo, {high} AS hi,
                   {bin_expr("x", bins, f"PARTITION BY {keys}")} AS found
            FROM {long_table} WHERE x IS NOT NULL
        )
    ) GROUP BY {keys}, bin_no, lo, hi
    """


def box_plot_query(long_table: str, keys: str) -> str:
    """Build a query for the box plot statistics of ``x`` per key."""
    is_inlier = "x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9"
    return f"""
    SELECT {keys}, count(x) AS n, q1, median, q3,
           min(x) FILTER ({is_inlier}) AS whisker_low, max(x) FILTER ({is_inlier}) AS whisker_high,
           count(*) FILTER (NOT ({is_inlier})) AS n_outliers
    FROM {long_table} JOIN (SELECT {keys}, {QUARTILES} FROM {long_table} GROUP BY ALL) USING ({keys})
    GROUP BY {keys}, q1, median, q3
    """


def outlier_summary_query(long_table: str, fence_multipliers: str) -> str:
    """Build a query that summarises outlier distances above the upper fence.

    The result has one row per column and (fence, k) pair in ``fence_multipliers``.
    """
    return f"""
    SELECT column_name, fence, upper_fence, count(x) AS n_outliers, {STATISTICS}
    FROM (
        SELECT column_name, fence, q3 + k * (q3 - q1) AS upper_fence,
               CASE WHEN cell.x - upper_fence > 1e-9 THEN cell.x - upper_fence END AS x
        FROM {long_table} cell
        JOIN (SELECT column_name, {QUARTILES} FROM {long_table} GROUP BY ALL) USING (column_name),
        (VALUES {fence_multipliers}) widths(fence, k)
    ) GROUP BY column_name, fence, upper_fence
    """


def correlation_query(table: str, key: str, columns: Sequence[str]) -> str:
    """Build a query for the correlation matrix, using pairwise complete observations."""
    long_table = unpivot_columns(table, columns, f"{key},")
    pair_filter = "FILTER (a.x IS NOT NULL AND b.x IS NOT NULL)"
    return f"""
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) {pair_filter} AS n,
           CASE WHEN min(a.x) {pair_filter} < max(a.x) {pair_filter} AND min(b.x) {pair_filter} < max(b.x) {pair_filter}
                THEN corr(a.x, b.x) END AS r
    FROM {long_table} a JOIN {long_table} b ON a.{key} IS NOT DISTINCT FROM b.{key} GROUP BY 1, 2
    """


def profile_query(table: str, dtypes: dict[str, str]) -> str:
    """Build a query for each column's type, null count, top value count and summary statistics."""
    column_queries = [
        f"""SELECT '{c}' AS column_name, '{dtype}' AS data_type, count(*) AS n_rows,
               count({c}) AS n_present, count(*) - count({c}) AS n_missing,
               (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {table} GROUP BY {c}))
                   AS top_count,
               {STATISTICS}
        FROM (
            SELECT {c}, {c if dtype in ("bigint", "double") else "NULL"}::double AS x FROM {table}
        )""" for c, dtype in dtypes.items()
    ]
    return " UNION ALL ".join(column_queries)


def parse_schema_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema string into a mapping of column names to types."""
    return dict(field.split() for field in schema.split(","))


QUARTILES = (
    "quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3"
)
STATISTICS = f"""avg(x) AS mean, list_stddev_samp([v - min(x) FOR v IN list(x)]) AS std,
    min(x) AS min_value, {QUARTILES}, max(x) AS max_value"""
