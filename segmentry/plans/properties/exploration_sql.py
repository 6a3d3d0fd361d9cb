"""DuckDB SQL equivalents of the exploration table and its derived datasets."""

from segmentry.plans import common_sql as sql
from segmentry.plans.properties.acquire_sql import (
    COUNTY,
    SNAPSHOT_TYPES,
    WITH_SALES,
    join_descriptions_query,
)
from segmentry.plans.properties.exploration import EXPLORATION_SCHEMA
from segmentry.plans.properties.features_sql import (
    MEDIAN_IMPUTE_TEMPLATE,
    MODE_IMPUTE_TEMPLATE,
)
from segmentry.plans.properties.selection_sql import with_completeness

_DROPPED_COLUMNS = (
    """transaction_id property_id fips propertylandusetypeid heatingorsystemtypeid
    propertyzoningdesc calculatedbathnbr""".split()
)
_MODE_IMPUTED_COLUMNS = "buildingqualitytypeid regionidcity regionidzip yearbuilt censustractandblock".split()
_MEDIAN_IMPUTED_COLUMNS = """taxamount taxvaluedollarcnt structuretaxvaluedollarcnt landtaxvaluedollarcnt
    finishedsquarefeet12 calculatedfinishedsquarefeet fullbathcnt lotsizesquarefeet""".split()
_CATEGORICAL_COLUMNS = (
    """propertycountylandusecode regionidcity regionidcounty regionidzip yearbuilt tdate
    heatingorsystemdesc propertylandusedesc county""".split()
)

_COMPLETENESS_COLUMNS = [
    *[c for c in SNAPSHOT_TYPES if c not in _DROPPED_COLUMNS],
    "county",
]
_COLUMN_TYPES = {
    c: dtype
    for c, dtype in sql.parse_schema_types(EXPLORATION_SCHEMA).items()
    if c in _COMPLETENESS_COLUMNS
}
_ATTRIBUTE_COLUMNS = [c for c in _COLUMN_TYPES if c != "parcelid"]
_NUMERIC_COLUMNS = [
    c for c in _ATTRIBUTE_COLUMNS if _COLUMN_TYPES[c] in ("bigint", "double")
]
_COUNTY_OUTLIER_COLUMNS = [
    c for c in _NUMERIC_COLUMNS if c not in ("regionidzip", "yearbuilt")
]

WITH_EXPLORATION = f"""{WITH_SALES}, labelled AS (
    SELECT * REPLACE (coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc),
           {COUNTY} AS county
    FROM snapshot
), pruned AS (
    SELECT transaction_id, {sql.split_expr("transaction_id")} AS split,
           {sql.for_each_column("CASE WHEN {c}_kept THEN {c} END AS {c}", _COLUMN_TYPES)}
    FROM {with_completeness("labelled", _COMPLETENESS_COLUMNS, 0.5)} WHERE n_filled >= round_even(0.75 * n_kept, 0)
), train AS (
    FROM pruned WHERE split = 'train'
), exploration AS (
    SELECT * REPLACE (
        {sql.for_each_column(MODE_IMPUTE_TEMPLATE, _MODE_IMPUTED_COLUMNS)}, {sql.for_each_column(MEDIAN_IMPUTE_TEMPLATE, _MEDIAN_IMPUTED_COLUMNS)}
    ) FROM pruned
), explored AS (
    FROM exploration WHERE split = 'train'
), outlier_free AS (
    FROM explored WHERE county IS NOT NULL
    QUALIFY NOT {sql.outlier_condition(_COUNTY_OUTLIER_COLUMNS, 6, "PARTITION BY county")}
)"""

PREPARE_EXPLORATION_TABLE = f"{WITH_EXPLORATION} FROM exploration"

_SALE_COLUMNS = "parcelid tdate logerror county heatingorsystemdesc".split()
_NULL_IF_DROPPED_TEMPLATE = "CASE WHEN {c}_kept THEN {c} END AS {c}"

PREPARE_SALES_HISTORY = f"""{WITH_EXPLORATION}, learned AS (
    SELECT {sql.for_each_column("count({c}) >= round_even(count(*) / 2, 0) AS {c}_kept", _COMPLETENESS_COLUMNS)}
    FROM labelled
), all_sales AS (
    SELECT DISTINCT t.id AS transaction_id, transactiondate AS tdate, logerror, p.*
    FROM predictions_2017 t JOIN properties_2017 p ON t.parcelid = p.parcelid
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), counted AS (
    SELECT *, {sql.for_each_column("({c}_kept AND {c} IS NOT NULL)::int", _COMPLETENESS_COLUMNS, " + ")} AS n_present,
           round_even(0.75 * ({sql.for_each_column("{c}_kept::int", _COMPLETENESS_COLUMNS, " + ")}), 0) AS threshold
    FROM learned, (
        SELECT * REPLACE (coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc),
               {COUNTY} AS county
        FROM ({join_descriptions_query("all_sales")})
    )
), judged AS (
    SELECT transaction_id, {sql.for_each_column(_NULL_IF_DROPPED_TEMPLATE, _SALE_COLUMNS)}, n_present,
           n_present >= threshold AS is_kept, {sql.for_each_column(_NULL_IF_DROPPED_TEMPLATE, _MODE_IMPUTED_COLUMNS + _MEDIAN_IMPUTED_COLUMNS)}
    FROM counted
)
SELECT * REPLACE ({sql.for_each_column(MODE_IMPUTE_TEMPLATE, _MODE_IMPUTED_COLUMNS)}, {sql.for_each_column(MEDIAN_IMPUTE_TEMPLATE, _MEDIAN_IMPUTED_COLUMNS)})
FROM judged WHERE is_kept UNION ALL FROM judged WHERE NOT is_kept
"""

READABLE_EXPLORATION_TRAIN = f"""{WITH_EXPLORATION}
SELECT * REPLACE (trunc(squarefeet)::bigint AS squarefeet) FROM (
    SELECT * EXCLUDE (split) RENAME (
        calculatedfinishedsquarefeet AS squarefeet, propertycountylandusecode AS landusecode,
        regionidcity AS city, regionidzip AS zip
    ) FROM explored
)
"""

_HISTOGRAM_COLUMNS = ["parcelid", *_NUMERIC_COLUMNS]
_VALUE_COUNTS_TEMPLATE = """SELECT '{c}', row_number() OVER (ORDER BY {c}) - 1, NULL, NULL, {c}::varchar, count(*)
    FROM explored WHERE {c} IS NOT NULL GROUP BY {c}"""

EXPLORATION_TRAIN_DISTRIBUTIONS = f"""{WITH_EXPLORATION}, truncated AS (
    SELECT * REPLACE (trunc(calculatedfinishedsquarefeet) AS calculatedfinishedsquarefeet)
    FROM explored
)
SELECT column_name, bin_no::bigint AS bin_no, lower_edge, upper_edge, NULL AS value_text, n
FROM ({sql.histogram_query(sql.unpivot_columns("truncated", _HISTOGRAM_COLUMNS), 10)})
UNION ALL {sql.for_each_column(_VALUE_COUNTS_TEMPLATE, [c for c in _COLUMN_TYPES if c not in _HISTOGRAM_COLUMNS], " UNION ALL ")}
"""

EXPLORATION_COUNTY_SUMMARY = f"""{WITH_EXPLORATION}
SELECT county, column_name, count(*) AS n, {sql.STATISTICS}
FROM {sql.unpivot_columns("explored", _NUMERIC_COLUMNS, "county,")}
WHERE county IS NOT NULL AND x IS NOT NULL GROUP BY county, column_name
"""

COUNTY_OUTLIER_FREE_TRAIN = (
    f"{WITH_EXPLORATION} SELECT * EXCLUDE (split) FROM outlier_free"
)

COUNTY_SCALED_TRAIN = f"""{WITH_EXPLORATION}
SELECT transaction_id, county,
       {sql.for_each_column(sql.minmax_scale_expr("PARTITION BY county", "t.{c}") + " AS {c}", _COUNTY_OUTLIER_COLUMNS)}
FROM outlier_free t
"""

_OUTLIER_SCREEN_COLUMNS = (
    "calculatedfinishedsquarefeet lotsizesquarefeet taxvaluedollarcnt taxamount".split()
)
_QUARTILES_TEMPLATE = f"{sql.quantile_expr('{c}', 0.25)} AS {{c}}_q1, {sql.quantile_expr('{c}', 0.75)} AS {{c}}_q3"
_OUTLIER_NAME_TEMPLATE = """IF({c} < {c}_q1 - 6 * ({c}_q3 - {c}_q1) - 1e-9
    OR {c} > {c}_q3 + 6 * ({c}_q3 - {c}_q1) + 1e-9, '{c}', NULL)"""

SCREEN_SALES_BY_ZIP = f"""{WITH_SALES}, drawn AS (
    SELECT *, {sql.split_expr("transaction_id")} AS own_split FROM snapshot
), hinges AS (
    SELECT regionidzip, {sql.for_each_column(_QUARTILES_TEMPLATE, _OUTLIER_SCREEN_COLUMNS)}
    FROM drawn WHERE own_split = 'train' GROUP BY regionidzip
), screened AS (
    SELECT *, concat_ws(',', {sql.for_each_column(_OUTLIER_NAME_TEMPLATE, _OUTLIER_SCREEN_COLUMNS)}) AS outlying,
           IF(outlying = '' AND regionidzip IS NOT NULL, own_split, 'unused') AS split
    FROM drawn LEFT JOIN hinges USING (regionidzip)
)
SELECT transaction_id, own_split AS split, regionidzip, outlying,
       {sql.for_each_column(sql.minmax_scale_expr("PARTITION BY regionidzip", "t.{c}") + " AS {c}", _OUTLIER_SCREEN_COLUMNS)}
FROM screened t
"""

PREPARE_EXPLORATION_MATRIX = f"""{WITH_EXPLORATION}, coded AS (
    SELECT * REPLACE ({sql.for_each_column(sql.ordinal_code_template("explored") + " AS {c}", _CATEGORICAL_COLUMNS)})
    FROM exploration t
)
SELECT transaction_id, split,
       {sql.for_each_column(sql.minmax_scale_expr(value="coded.{c}") + " AS {c}", _ATTRIBUTE_COLUMNS)}
FROM coded
"""
