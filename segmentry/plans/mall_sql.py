"""DuckDB reference queries for the non-clustering mall jobs."""

from segmentry.plans import common_sql as sql

_COLUMNS = ["customer_id", "gender", "age", "annual_income", "spending_score"]
_CELLS = sql.unpivot_columns("mall_customers", [c for c in _COLUMNS if c != "gender"])
_NULL_STATS_TEMPLATE = """SELECT '{c}' AS column_name, count({c}) AS n_present, count(*) - count({c}) AS n_missing,
    100 * n_missing / nullif(count(*), 0) AS pct_missing FROM mall_customers"""

MALL_SUMMARY_REPORT = f"""
WITH described AS (
    SELECT column_name, {sql.STATISTICS}, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {_CELLS} WHERE x IS NOT NULL GROUP BY column_name
), outliers AS (
    SELECT column_name, count(*) FILTER (x > upper_fence) AS n_outliers,
           avg(x - upper_fence) FILTER (x > upper_fence) AS mean_excess
    FROM {_CELLS} JOIN described USING (column_name) GROUP BY column_name
)
SELECT * FROM ({sql.for_each_column(_NULL_STATS_TEMPLATE, _COLUMNS, " UNION ALL ")})
LEFT JOIN described USING (column_name) LEFT JOIN outliers USING (column_name)
"""

_KEEP_COLUMN_TEMPLATE = (
    "count({c}) OVER () >= round_even(count(*) OVER () / 2, 0) AS {c}_kept"
)
_RANK_TEMPLATE = (
    "CASE WHEN {c}_kept THEN dense_rank() OVER (ORDER BY {c}) - 1 END AS {c}_rank"
)
_TRAIN_RANK_TEMPLATE = """CASE WHEN {c}_kept THEN (
    SELECT count(DISTINCT seen.{c}) FROM complete seen
    WHERE seen.split = 'train' AND seen.{c} < t.{c}
) END AS {c}_rank"""


def _rank_scaled_query(rank_template: str) -> str:
    scale_template = sql.minmax_scale_expr(value="{c}_rank") + " AS {c}_scaled"
    return f"""
    WITH judged AS (
        SELECT *, {sql.for_each_column(_KEEP_COLUMN_TEMPLATE, _COLUMNS)} FROM mall_customers
    ), complete AS (
        SELECT *, {sql.split_expr("customer_id")} AS split
        FROM judged WHERE {sql.for_each_column("({c} IS NOT NULL OR NOT {c}_kept)", _COLUMNS, " AND ")}
    ), ranked AS (
        SELECT customer_id, split, {sql.for_each_column(rank_template, _COLUMNS)} FROM complete t
    )
    SELECT *, {sql.for_each_column(scale_template, _COLUMNS)} FROM ranked
    """


PREPARE_MALL_RANK_SCALED = _rank_scaled_query(_RANK_TEMPLATE)
RANK_UNSEEN_CUSTOMERS = _rank_scaled_query(_TRAIN_RANK_TEMPLATE)
