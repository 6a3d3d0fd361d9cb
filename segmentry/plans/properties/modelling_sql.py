"""DuckDB SQL equivalents of the feature table and model matrix jobs."""

from segmentry.plans import common_sql as sql
from segmentry.plans.properties.acquire_sql import COUNTY, SNAPSHOT_TYPES, WITH_SALES
from segmentry.plans.properties.features_sql import DERIVED_FEATURES
from segmentry.plans.properties.modelling import (
    EXTRA_MEDIAN_IMPUTED_COLUMNS,
    NON_FEATURE_COLUMNS,
)
from segmentry.plans.properties.selection_sql import IS_PLAUSIBLE

_INTEGER_FEATURES = ["bathroomcnt", "calculatedfinishedsquarefeet", "roomcnt", "age"]
_RATIO_FEATURES = [
    "taxrate",
    "acres",
    "structure_dollar_per_sqft",
    "land_dollar_per_sqft",
    "bed_bath_ratio",
]
_CATEGORICAL_FEATURES = ["heatingorsystemdesc", "propertylandusedesc", "county"]
_COUNTY_INDICATORS = ["is_la", "is_orange", "is_ventura"]
_FEATURES = [
    *_INTEGER_FEATURES,
    "latitude",
    "longitude",
    *_RATIO_FEATURES,
    *_CATEGORICAL_FEATURES,
    *_COUNTY_INDICATORS,
]

# Compute the median by averaging the two middle values; interpolation fails on infinities.
_MEDIAN_IMPUTE_TEMPLATE = """coalesce({c}::double, (
    SELECT (quantile_disc({c}::double, 0.5) - quantile_disc(-{c}::double, 0.5)) / 2
    FROM derived WHERE split = 'train'
)) AS {c}"""
_CAP_INFINITE_TEMPLATE = """CASE WHEN {c} = 'inf'::double
    THEN (SELECT max({c}) FROM train_features WHERE isfinite({c})) ELSE {c} END AS {c}"""
_SPLIT_SALES = (
    f"SELECT *, {sql.split_expr('transaction_id', seed=13)} AS split FROM snapshot"
)


def feature_ctes(condition: str = "true", rows: str = _SPLIT_SALES) -> str:
    """Build ``features`` and ``matrix`` CTEs for split-labelled ``rows`` matching ``condition``."""
    return f"""derived AS (
        SELECT *, {DERIVED_FEATURES}, {COUNTY} AS county FROM ({rows}) WHERE {condition}
    ), filled AS (
        SELECT * REPLACE ({sql.for_each_column(_MEDIAN_IMPUTE_TEMPLATE, ["calculatedfinishedsquarefeet", "age", *_RATIO_FEATURES])})
        FROM derived
    ), features AS (
        SELECT transaction_id, split, {sql.for_each_column("trunc({c})::bigint AS {c}", _INTEGER_FEATURES)},
               latitude / 1e6 AS latitude, longitude / 1e6 AS longitude, {", ".join(_RATIO_FEATURES)},
               coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc,
               propertylandusedesc, county,
               (fips IS NOT DISTINCT FROM 6037)::int AS is_la,
               (fips IS NOT DISTINCT FROM 6059)::int AS is_orange,
               (fips IS NOT DISTINCT FROM 6111)::int AS is_ventura, logerror
        FROM filled
    ), train_features AS (
        FROM features WHERE split = 'train'
    ), numbers AS (
        SELECT * REPLACE (
            {sql.for_each_column(sql.ordinal_code_template("train_features") + " AS {c}", _CATEGORICAL_FEATURES)},
            {sql.for_each_column(_CAP_INFINITE_TEMPLATE, _RATIO_FEATURES)}
        ) FROM features t
    ), matrix AS (
        SELECT transaction_id, split,
               {sql.for_each_column(sql.minmax_scale_expr(value="numbers.{c}") + " AS {c}", _FEATURES)}
        FROM numbers
    )"""


PREPARE_FEATURE_TABLE = f"{WITH_SALES}, {feature_ctes()} FROM features"

PLAUSIBLE_FEATURE_TABLE = f"{WITH_SALES}, {feature_ctes(IS_PLAUSIBLE)} FROM features"

PREPARE_MODEL_MATRIX = f"{WITH_SALES}, {feature_ctes()} FROM matrix"

# Treat the tax roll as an extra split that is transformed but never used for fitting.
_SALES_AND_TAX_ROLL = f"""{_SPLIT_SALES} UNION ALL BY NAME
    SELECT *, id AS transaction_id, 'roll' AS split FROM properties_2017
    LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid)
    LEFT JOIN propertylandusetype USING (propertylandusetypeid)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

APPLY_STORED_PREPARATION = f"""{WITH_SALES}, {feature_ctes(rows=_SALES_AND_TAX_ROLL)}
SELECT id AS property_id, parcelid, matrix.* EXCLUDE (transaction_id, split)
FROM matrix JOIN properties_2017 ON id = transaction_id WHERE split = 'roll'
"""

_MISSING_COUNTS = (
    "'{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_missing"
)
_OUT_OF_RANGE_COUNTS = f"""SELECT {_MISSING_COUNTS}, count({{c}}) FILTER (low IS NULL) AS n_unseen,
        count(*) FILTER ({{c}} < low) AS n_below, count(*) FILTER ({{c}} > high) AS n_above
    FROM roll, (SELECT min({{c}}) low, max({{c}}) high FROM train_features WHERE isfinite({{c}}))"""
_UNSEEN_LEVEL_COUNTS = f"""SELECT {_MISSING_COUNTS}, count({{c}}) - count(level), 0, 0
    FROM roll LEFT JOIN (SELECT DISTINCT {{c}} AS level FROM train_features) ON {{c}} = level"""

AUDIT_STORED_PREPARATION = f"""{WITH_SALES}, {feature_ctes(rows=_SALES_AND_TAX_ROLL)},
roll AS (FROM features WHERE split = 'roll')
{sql.for_each_column(_OUT_OF_RANGE_COUNTS, [c for c in _FEATURES if c not in _CATEGORICAL_FEATURES], " UNION ALL ")}
UNION ALL {sql.for_each_column(_UNSEEN_LEVEL_COUNTS, _CATEGORICAL_FEATURES, " UNION ALL ")}
"""

_CANDIDATE_FEATURES = [
    c
    for c in dict.fromkeys([*SNAPSHOT_TYPES, *_FEATURES])
    if c not in ("transaction_id", *NON_FEATURE_COLUMNS)
]
_NOT_NULL_FLAGS = "SELECT transaction_id, split, '{c}' AS column_name, {c} IS NOT NULL AS had FROM carried"
_MEDIAN_IMPUTED_COLUMNS = [
    "calculatedfinishedsquarefeet",
    "age",
    *_RATIO_FEATURES,
    *EXTRA_MEDIAN_IMPUTED_COLUMNS,
]

PRUNE_FEATURES_AFTER_IMPUTING = f"""{WITH_SALES}, {feature_ctes()}, carried AS (
    SELECT *, {sql.for_each_column("0 AS {c}", _COUNTY_INDICATORS)} FROM derived
), cells AS (
    SELECT *, had OR column_name = 'heatingorsystemdesc' OR column_name IN {tuple(_MEDIAN_IMPUTED_COLUMNS)}
              AND bool_or(had AND split = 'train') OVER (PARTITION BY column_name) AS has
    FROM ({sql.for_each_column(_NOT_NULL_FLAGS, _CANDIDATE_FEATURES, " UNION ALL ")})
), judged AS (
    SELECT column_name, count(*) FILTER (has) >= round_even(0.5 * count(has), 0) AS is_kept
    FROM unnest({_CANDIDATE_FEATURES}) names(column_name)
    LEFT JOIN (FROM cells WHERE split = 'train') USING (column_name) GROUP BY column_name
), survivors AS (
    SELECT transaction_id, true AS survives FROM cells JOIN judged USING (column_name)
    GROUP BY transaction_id
    HAVING count_if(has AND is_kept) >= round_even(0.75 * count(*) FILTER (is_kept), 0)
)
SELECT split, column_name, is_kept, count(*) FILTER (has AND NOT had) AS n_filled,
       count(*) FILTER (has) AS n_present,
       CASE WHEN is_kept THEN count(*) FILTER (has AND survives) END AS n_present_after,
       count(survives) AS n_rows_after
FROM (SELECT *, unnest(['train', 'validate', 'test']) AS split FROM judged)
LEFT JOIN cells USING (split, column_name) LEFT JOIN survivors USING (transaction_id)
GROUP BY split, column_name, is_kept
"""
