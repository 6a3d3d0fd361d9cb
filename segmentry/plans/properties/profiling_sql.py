"""DuckDB SQL equivalents of the exact profiling jobs."""

from segmentry.plans import common_sql as sql
from segmentry.plans.properties.acquire_sql import (
    COUNTY_PROPERTIES,
    MEASURE_COLUMNS,
    PROPERTY_TYPES,
    SNAPSHOT_TYPES,
    WITH_SALES,
)

_NON_NULL_COUNTS = "SELECT '{c}' AS column_name, count(*) AS n, count({c}) AS n_present FROM properties_2017"

MISSING_BY_COLUMN = f"""
SELECT column_name, n - n_present AS n_missing, n_present, n_missing / nullif(n, 0) AS frac_missing,
       100 * frac_missing AS pct_missing,
       round_even(100000 * n_present / nullif(n, 0), 0) / 1000 AS pct_present
FROM ({sql.for_each_column(_NON_NULL_COUNTS, PROPERTY_TYPES, " UNION ALL ")})
"""

MISSING_ROW_DISTRIBUTION = f"""
SELECT gaps AS num_cols_missing, 100 * gaps / 59 AS pct_cols_missing, count(*) AS num_rows
FROM (SELECT {sql.for_each_column("({c} IS NULL)::int", PROPERTY_TYPES, " + ")} AS gaps FROM properties_2017)
GROUP BY gaps
"""

_STRING_COLUMNS = [c for c, dtype in PROPERTY_TYPES.items() if dtype == "string"]

TOP_VALUES_PER_COLUMN = f"""
SELECT column_name,
       row_number() OVER (
           PARTITION BY column_name
           ORDER BY count(*) DESC, number_value NULLS LAST, text_value NULLS LAST
       )::int AS place,
       number_value, text_value, count(*) AS n_rows
FROM (
    {sql.for_each_column("SELECT '{c}', {c}::double, NULL FROM properties_2017", MEASURE_COLUMNS, " UNION ALL ")}
    {sql.for_each_column("UNION ALL SELECT '{c}', NULL, {c} FROM properties_2017", _STRING_COLUMNS, " ")}
) cells(column_name, number_value, text_value)
GROUP BY column_name, number_value, text_value QUALIFY place <= 10
"""

ZIP_VALUE_COUNTS = f"""
SELECT county, regionidzip, count(*) AS n_properties,
       row_number() OVER (PARTITION BY county ORDER BY count(*) DESC, regionidzip) AS place
FROM {COUNTY_PROPERTIES} WHERE regionidzip IS NOT NULL GROUP BY county, regionidzip
"""

DISTINCT_ZIPS_BY_COUNTY = f"""
SELECT county, count(*) AS n_properties, count(DISTINCT [regionidzip]) AS n_zips,
       count(DISTINCT [regionidcity]) AS n_cities, count(DISTINCT [censustractandblock]) AS n_blocks
FROM {COUNTY_PROPERTIES} GROUP BY county
"""

_CONTINUOUS_COLUMNS = [
    "taxamount",
    "taxvaluedollarcnt",
    "lotsizesquarefeet",
    "latitude",
    "longitude",
]

EXACT_QUANTILES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {pct} AS pct, count({column}) AS n,
        {sql.quantile_expr(column, pct / 100)} AS quantile_value FROM {table}"""
    for column, table in [
        ("logerror", "(SELECT DISTINCT * FROM predictions_2017)"),
        *[(column, "properties_2017") for column in _CONTINUOUS_COLUMNS],
    ]
    for pct in (25, 50, 75)
)

PROPERTY_FILL_CANDIDATES = sql.for_each_column(
    """SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, median({c}) AS median,
        (SELECT {c} FROM properties_2017 WHERE {c} IS NOT NULL
         GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS mode,
        max({c}) AS max_value
    FROM properties_2017""",
    [
        "taxvaluedollarcnt",
        "taxamount",
        "lotsizesquarefeet",
        "calculatedfinishedsquarefeet",
    ],
    " UNION ALL ",
)

_CORRELATION_COLUMNS = """logerror bathroomcnt bedroomcnt calculatedfinishedsquarefeet lotsizesquarefeet
    yearbuilt taxvaluedollarcnt taxamount latitude longitude garagecarcnt poolcnt""".split()

PROPERTY_CORRELATION_MATRIX = WITH_SALES + sql.correlation_query(
    "sales", "transaction_id", _CORRELATION_COLUMNS
)

LAND_USE_HEATING_CROSSTAB = """
WITH counts AS (
    SELECT propertylandusedesc, heatingorsystemdesc, count(*) AS n
    FROM properties_2017
    JOIN propertylandusetype USING (propertylandusetypeid)
    JOIN heatingorsystemtype USING (heatingorsystemtypeid)
    WHERE propertylandusedesc IS NOT NULL AND heatingorsystemdesc IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT propertylandusedesc,
           unnest((SELECT list(DISTINCT heatingorsystemdesc) FROM counts)) AS heatingorsystemdesc
    FROM (SELECT DISTINCT propertylandusedesc FROM counts)
)
SELECT grid.*, coalesce(n, 0) AS n_properties
FROM grid LEFT JOIN counts USING (propertylandusedesc, heatingorsystemdesc)
"""

PROPERTY_OUTLIER_SUMMARY = sql.outlier_summary_query(
    sql.unpivot_columns("properties_2017", MEASURE_COLUMNS),
    "('inner', 1.5), ('outer', 3)",
)

PROFILE_PROPERTY_SNAPSHOT = (
    f"{WITH_SALES} {sql.profile_query('snapshot', SNAPSHOT_TYPES)}"
)

# DuckDB's corr() loses precision on large values, so subtract each column pair's minimums first.
CORRELATE_ALL_PROPERTY_COLUMNS = f"""
WITH cells AS MATERIALIZED {sql.unpivot_columns("properties_2017", MEASURE_COLUMNS, "id,")}, pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           IF(b.x IS NULL, NULL, a.x) AS x, IF(a.x IS NULL, NULL, b.x) AS y
    FROM (FROM cells WHERE x IS NOT NULL OR id IS NULL) a
    JOIN (FROM cells WHERE x IS NOT NULL OR id IS NULL) b ON a.id IS NOT DISTINCT FROM b.id
), shifted AS (
    SELECT column_a, column_b, x - min(x) OVER pair AS dx, y - min(y) OVER pair AS dy
    FROM pairs WINDOW pair AS (PARTITION BY column_a, column_b)
)
SELECT column_a, column_b, count(dx) AS n, IF(max(dx) > 0 AND max(dy) > 0, corr(dx, dy), NULL) AS r
FROM shifted GROUP BY ALL
"""
