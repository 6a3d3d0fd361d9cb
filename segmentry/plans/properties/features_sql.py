"""DuckDB SQL equivalents of the tax roll feature engineering jobs."""

from segmentry.plans import common_sql as sql
from segmentry.plans.properties.acquire_sql import COUNTY, COUNTY_PROPERTIES

_FLOOR_AREA = "calculatedfinishedsquarefeet"

# DuckDB division follows IEEE 754, so only the NaN from 0/0 needs converting to null.
DERIVED_FEATURES = f"""
    2017 - yearbuilt AS age, lotsizesquarefeet / 43560 AS acres,
    nullif(taxamount / taxvaluedollarcnt, 'nan') AS taxrate,
    nullif(structuretaxvaluedollarcnt / {_FLOOR_AREA}, 'nan') AS structure_dollar_per_sqft,
    nullif(landtaxvaluedollarcnt / lotsizesquarefeet, 'nan') AS land_dollar_per_sqft,
    nullif(bedroomcnt / bathroomcnt, 'nan') AS bed_bath_ratio
"""

DERIVE_PROPERTY_FEATURES = f"""
SELECT id, {COUNTY} AS county, latitude / 1e6 AS latitude, longitude / 1e6 AS longitude,
       {DERIVED_FEATURES},
       CASE WHEN isfinite(bed_bath_ratio)
            THEN round_even(bed_bath_ratio::varchar::decimal(30, 20) * 100, 0) / 100
            ELSE bed_bath_ratio END AS bed_bath_rounded,
       trunc(bathroomcnt)::bigint AS whole_baths
FROM properties_2017
"""

_WITH_SPLIT = f"""
WITH t AS (SELECT *, {sql.split_expr("id")} AS split FROM properties_2017),
     train AS (FROM t WHERE split = 'train')"""

MEDIAN_IMPUTE_TEMPLATE = (
    "coalesce({c}::double, (SELECT median({c}::double) FROM train)) AS {c}"
)
MODE_IMPUTE_TEMPLATE = """coalesce({c}, (
    SELECT {c} FROM train WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1
)) AS {c}"""

_MEDIAN_IMPUTED_COLUMNS = ["lotsizesquarefeet", "yearbuilt"]
_MODE_IMPUTED_COLUMNS = ["regionidzip", "propertycountylandusecode"]
_IMPUTED_FLAG_TEMPLATE = "(t.{c} IS NULL AND filled.{c} IS NOT NULL)::int"

IMPUTE_FROM_TRAIN = f"""{_WITH_SPLIT}, filled AS (
    SELECT id, split, coalesce(poolcnt, 0) AS poolcnt,
           coalesce(taxamount, (SELECT avg(taxamount) FROM train)) AS taxamount,
           {sql.for_each_column(MEDIAN_IMPUTE_TEMPLATE, _MEDIAN_IMPUTED_COLUMNS)}, {sql.for_each_column(MODE_IMPUTE_TEMPLATE, _MODE_IMPUTED_COLUMNS)}
    FROM t
)
SELECT filled.*,
       {sql.for_each_column(_IMPUTED_FLAG_TEMPLATE, ["poolcnt", "taxamount", *_MEDIAN_IMPUTED_COLUMNS, *_MODE_IMPUTED_COLUMNS], " + ")} AS n_filled
FROM filled JOIN t USING (id)
"""

_ORDINAL_ENCODED_COLUMNS = [
    "propertycountylandusecode",
    "propertyzoningdesc",
    "regionidcity",
    "regionidzip",
    "yearbuilt",
]

ORDINAL_ENCODE_FROM_TRAIN = f"""{_WITH_SPLIT}
SELECT id, split, {sql.for_each_column(sql.ordinal_code_template("train") + " AS {c}_code", _ORDINAL_ENCODED_COLUMNS)} FROM t
"""

_RANK_ENCODED_COLUMNS = ["taxamount", "taxvaluedollarcnt", "latitude", "longitude"]
_RANK_TEMPLATE = "CASE WHEN {c} IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY {c} NULLS LAST) - 1 END"

RANK_ENCODE_PROPERTIES = f"""
SELECT id, {sql.for_each_column(_RANK_TEMPLATE + " AS {c}_rank", _RANK_ENCODED_COLUMNS)} FROM properties_2017
"""

ONE_HOT_LAND_USE = """
SELECT id, propertylandusetypeid,
       [(level IS NOT DISTINCT FROM propertylandusetypeid)::int FOR level IN levels] AS indicators
FROM (
    SELECT *, (
        SELECT coalesce(list(DISTINCT propertylandusetypeid ORDER BY propertylandusetypeid), [])
        FROM properties_2017 WHERE propertylandusetypeid IS NOT NULL
    ) AS levels FROM properties_2017
)
"""

_STANDARD_SCALE_TEMPLATE = """({c} - (SELECT avg({c}) FROM train))
    / (SELECT CASE WHEN min({c}) = max({c}) THEN 1 ELSE stddev_pop({c}) END FROM train) AS {c}_z"""

STANDARD_SCALE_PROPERTIES = f"""
WITH t AS (SELECT *, {sql.split_expr("id", test=0.1, held_out=0.19)} AS split FROM properties_2017),
     train AS (FROM t WHERE split = 'train')
SELECT id, split,
       {sql.for_each_column(_STANDARD_SCALE_TEMPLATE, [_FLOOR_AREA, "taxvaluedollarcnt", "yearbuilt", "latitude", "poolcnt"])}
FROM t
"""

_SCALED_COLUMNS = [
    _FLOOR_AREA,
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
    "yearbuilt",
    "buildingqualitytypeid",
]

MINMAX_SCALE_BY_COUNTY = f"""
SELECT id, county, split,
       {sql.for_each_column(sql.minmax_scale_expr("PARTITION BY county") + " AS {c}_scaled", _SCALED_COLUMNS)}
FROM (SELECT *, {sql.split_expr("id", seed=13)} AS split FROM {COUNTY_PROPERTIES})
"""

_REQUIRED_COLUMNS = (
    f"""regionidzip propertylandusetypeid yearbuilt bathroomcnt bedroomcnt {_FLOOR_AREA}
    taxvaluedollarcnt taxamount fips latitude longitude""".split()
)
_TAX_FEATURES = f"""bathroomcnt bedroomcnt {_FLOOR_AREA} fireplace garage hottub_spa lotsizesquarefeet
    poolcnt zip_cc useid_cc year_cc""".split()

PREPARE_TAX_VALUE_MATRIX = f"""
WITH t AS (
    SELECT * REPLACE ({sql.for_each_column("coalesce({c}, 0) AS {c}", ["lotsizesquarefeet", "poolcnt"])}),
           coalesce(hashottuborspa, 0) AS hottub_spa, coalesce(fireplacecnt, 0) AS fireplace,
           coalesce(garagecarcnt, 0) AS garage, {_RANK_TEMPLATE.format(c="regionidzip")} AS zip_cc,
           {_RANK_TEMPLATE.format(c="propertylandusetypeid")} AS useid_cc,
           {_RANK_TEMPLATE.format(c="yearbuilt")} AS year_cc, {sql.split_expr("id")} AS split
    FROM properties_2017
)
SELECT id, split, taxvaluedollarcnt,
       {sql.for_each_column(sql.minmax_scale_expr(value="t.{c}") + " AS {c}", _TAX_FEATURES)}
FROM t WHERE {sql.for_each_column("{c} IS NOT NULL", _REQUIRED_COLUMNS, " AND ")}
"""

_SPARSE_ENCODED_COLUMNS = ["censustractandblock", "propertyzoningdesc", "regionidzip"]

SPARSE_ENCODE_PROPERTIES = f"""{_WITH_SPLIT}, coded AS (
    SELECT id, split, [{sql.for_each_column(sql.ordinal_code_template("train"), _SPARSE_ENCODED_COLUMNS)}] AS codes,
           (SELECT [{sql.for_each_column("count(DISTINCT {c})", _SPARSE_ENCODED_COLUMNS)}] FROM train) AS sizes
    FROM t
)
SELECT id, split, list_sum(sizes)::bigint AS n_positions,
       [codes[i] + [0, sizes[1], sizes[1] + sizes[2]][i] FOR i IN [1, 2, 3] IF codes[i] >= 0]
           AS positions
FROM coded
"""

# Assign codes to categories in the training split first, then to the remaining categories.
_STABLE_CODE_TEMPLATE = """coalesce((
    SELECT code FROM (
        SELECT {c} AS level,
               row_number() OVER (ORDER BY NOT bool_or(split = 'train'), {c}) - 1 AS code
        FROM t WHERE {c} IS NOT NULL GROUP BY {c}
    ) WHERE level = roll.{c}), -1) AS {c}_code"""

EXTEND_STORED_CODES = f"""{_WITH_SPLIT}
SELECT id, split, {sql.for_each_column(_STABLE_CODE_TEMPLATE, _SPARSE_ENCODED_COLUMNS)} FROM t roll
"""
