"""DuckDB reference queries for the restaurant tips jobs."""

from itertools import combinations_with_replacement

from segmentry.plans import common_sql as sql
from segmentry.sources.tables import SCHEMAS

_NUMERIC_COLUMNS = ["total_bill", "tip", "diners"]
_CATEGORICAL_COLUMNS = ["sex", "smoker", "day_name", "meal_time"]

WITH_BILLS = f"""
WITH bills AS (
    SELECT * REPLACE (nullif(total_bill, 'nan') AS total_bill, nullif(tip, 'nan') AS tip),
           {sql.split_expr("bill_id")} AS split
    FROM restaurant_tips
), coded AS (
    SELECT * REPLACE (
        list_position(['Male', 'Female'], sex) - 1 AS sex,
        list_position(['Yes', 'No'], smoker) - 1 AS smoker,
        list_position(['Thur', 'Fri', 'Sat', 'Sun'], day_name) - 1 AS day_name,
        list_position(['Lunch', 'Dinner'], meal_time) - 1 AS meal_time
    ) FROM bills
)"""

TIPS_PROFILE = f"{WITH_BILLS} {sql.profile_query('bills', sql.parse_schema_types(SCHEMAS['restaurant_tips']))}"

TIPS_ENCODE_AND_SPLIT = f"""{WITH_BILLS}
SELECT bill_id, total_bill, tip, diners,
       {sql.for_each_column("coalesce({c}, -1)::int AS {c}_code", _CATEGORICAL_COLUMNS)}, split
FROM coded
"""

TIPS_OUTLIER_DISTANCES = f"""{WITH_BILLS}
SELECT bill_id, total_bill, tip, diners, {sql.outlier_distances(_NUMERIC_COLUMNS)} FROM bills
"""

TIPS_OUTLIER_SUMMARY = f"""{WITH_BILLS}
SELECT * EXCLUDE (fence)
FROM ({sql.outlier_summary_query(sql.unpivot_columns("bills", _NUMERIC_COLUMNS), "('inner', 1.5)")})
"""

TIPS_CORRELATION_MATRIX = WITH_BILLS + sql.correlation_query(
    "coded", "bill_id", _NUMERIC_COLUMNS + _CATEGORICAL_COLUMNS
)

TIPS_MEANS_BY_SMOKER = f"""{WITH_BILLS}
SELECT smoker, count(*) AS n_bills, {sql.for_each_column("avg({c}) AS mean_{c}", _NUMERIC_COLUMNS)}
FROM bills WHERE smoker IS NOT NULL GROUP BY smoker
"""

TIPS_HISTOGRAMS = WITH_BILLS + sql.histogram_query(
    sql.unpivot_columns(
        "coded WHERE split = 'train'", _NUMERIC_COLUMNS + _CATEGORICAL_COLUMNS
    ),
    5,
)

TIPS_BOX_STATS = WITH_BILLS + sql.box_plot_query(
    sql.unpivot_columns("bills", _NUMERIC_COLUMNS), "column_name"
)

TIPS_JOINT_HISTOGRAM = f"""{WITH_BILLS}, binned AS (
    SELECT {sql.bin_expr("total_bill", 20)} AS bill_bin, {sql.bin_expr("tip", 20)} AS tip_bin
    FROM bills WHERE total_bill IS NOT NULL AND tip IS NOT NULL
)
SELECT 'cell' AS kind, bill_bin, tip_bin, count(*) AS n FROM binned GROUP BY bill_bin, tip_bin
UNION ALL SELECT 'bill', bill_bin, -1, count(*) FROM binned GROUP BY bill_bin
UNION ALL SELECT 'tip', -1, tip_bin, count(*) FROM binned GROUP BY tip_bin
"""

_PAIRS = " UNION ALL ".join(
    f"SELECT sex, '{a}' AS column_a, '{b}' AS column_b, {a} AS bin_a, {b} AS bin_b FROM binned"
    for a, b in combinations_with_replacement(_NUMERIC_COLUMNS, 2)
)

TIPS_PAIR_HISTOGRAMS = f"""{WITH_BILLS}, binned AS (
    SELECT sex, {sql.for_each_column(sql.bin_expr("bills.{c}", 10) + " AS {c}", _NUMERIC_COLUMNS)}
    FROM bills WHERE sex IN ('Male', 'Female')
)
SELECT *, count(*) AS n FROM ({_PAIRS}) WHERE bin_a IS NOT NULL AND bin_b IS NOT NULL GROUP BY ALL
"""
