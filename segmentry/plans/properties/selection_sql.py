"""DuckDB reference queries for the row and column selection jobs."""

from segmentry.plans import common_sql as sql
from segmentry.plans.properties.acquire_sql import (
    COUNTY_PROPERTIES,
    PROPERTY_TYPES,
    SNAPSHOT_TYPES,
    WITH_SALES,
)
from segmentry.plans.properties.features_sql import DERIVED_FEATURES

_OUTLIER_MEASURES = (
    """bathroomcnt bedroomcnt calculatedfinishedsquarefeet lotsizesquarefeet
    taxvaluedollarcnt taxamount unitcnt""".split()
)
_RULES = {
    "land_use": "propertylandusetypeid IN (261, 263, 264, 266, 273, 275, 276, 279)",
    "bedrooms": "bedroomcnt > 0",
    "bathrooms": "bathroomcnt > 0",
    "garage": "garagecarcnt > 0",
    "rooms": "roomcnt > 0",
    "one_unit": "unitcnt = 1",
}
_ANY_RULE = " OR ".join(_RULES.values())
_MATCHED_RULE_COUNT = sql.for_each_column(
    "coalesce({c}, false)::int", _RULES.values(), " + "
)
_FIRST_RULE = " ".join(f"WHEN {rule} THEN '{name}'" for name, rule in _RULES.items())
_WITH_COHORT = f"{WITH_SALES}, cohort AS (FROM snapshot WHERE {_ANY_RULE})"

IS_PLAUSIBLE = """bathroomcnt > 0 AND bathroomcnt <= 7 AND bedroomcnt > 0 AND bedroomcnt <= 7
    AND regionidzip < 100000 AND acres < 10 AND calculatedfinishedsquarefeet < 7000
    AND taxrate < 0.05"""


def with_completeness(table: str, columns: list[str], min_fraction: float) -> str:
    """Build a subquery that adds column and row completeness metrics to ``table``.

    ``<column>_kept`` flags the columns that are non-null in at least ``min_fraction`` of the rows.
    ``n_kept`` counts those columns, and ``n_filled`` counts each row's non-null values in them.
    """
    flag_template = f"count({{c}}) OVER () >= round_even({min_fraction} * count(*) OVER (), 0) AS {{c}}_kept"
    return f"""(
        SELECT *, {sql.for_each_column("{c}_kept::int", columns, " + ")} AS n_kept,
               {sql.for_each_column("({c}_kept AND {c} IS NOT NULL)::int", columns, " + ")} AS n_filled
        FROM (SELECT *, {sql.for_each_column(flag_template, columns)} FROM {table})
    )"""


SINGLE_UNIT_COHORT = f"""{_WITH_COHORT}
SELECT transaction_id, parcelid, tdate, logerror, propertylandusetypeid,
       CASE {_FIRST_RULE} END AS first_rule
FROM cohort
"""

SINGLE_UNIT_COMPLETENESS = _WITH_COHORT + sql.for_each_column(
    """ SELECT '{c}' AS column_name, count({c}) AS n_present,
        round_even(100000 * count({c}) / nullif(count(*), 0), 0) / 1000 AS pct_present,
        count(*) - count({c}) AS n_missing
    FROM cohort""",
    SNAPSHOT_TYPES,
    " UNION ALL ",
)

SINGLE_UNIT_COMPLETE_CASES = f"""{_WITH_COHORT}
SELECT transaction_id, parcelid, tdate, n_kept AS n_kept_columns
FROM {with_completeness("cohort", list(SNAPSHOT_TYPES), 0.6)} WHERE n_filled = n_kept
"""

SINGLE_UNIT_OUTLIER_DISTANCES = f"""{_WITH_COHORT}
SELECT transaction_id, {sql.outlier_distances(_OUTLIER_MEASURES)} FROM cohort
"""

COHORT_RULE_GAIN = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, count(*) AS n_matched,
        count(*) FILTER (({_RULES["land_use"]}) IS NOT TRUE) AS n_gained,
        count(*) FILTER ({_MATCHED_RULE_COUNT} = 1) AS n_only
    FROM properties_2017 WHERE {rule}"""
    for name, rule in {**_RULES, "any": _ANY_RULE}.items()
)

STACK_EXTRACTS_FIRST_WINS = """
SELECT id, extract_no, (count(*) OVER (PARTITION BY id))::int AS n_extracts,
       bedroomcnt, bathroomcnt, garagecarcnt, unitcnt
FROM (
    SELECT 1 AS extract_no, id, bedroomcnt, bathroomcnt FROM properties_2017 WHERE bedroomcnt > 0
    UNION ALL BY NAME
    SELECT 2 AS extract_no, garagecarcnt, id, bathroomcnt
    FROM properties_2017 WHERE garagecarcnt > 0
    UNION ALL BY NAME
    SELECT 3 AS extract_no, unitcnt, bedroomcnt, id FROM properties_2017 WHERE unitcnt = 1
) QUALIFY extract_no = min(extract_no) OVER (PARTITION BY id)
"""

FILTER_PLAUSIBLE_PROPERTIES = f"""
SELECT id, parcelid, bathroomcnt, bedroomcnt, regionidzip, calculatedfinishedsquarefeet,
       acres, taxrate
FROM (SELECT *, {DERIVED_FEATURES} FROM properties_2017) WHERE {IS_PLAUSIBLE}
"""

FILTER_WITH_MISSING_VALUES = """
SELECT id, unitcnt, garagecarcnt, bedroomcnt, yearbuilt, fips FROM properties_2017
WHERE unitcnt IS DISTINCT FROM 1 AND (garagecarcnt > 0) IS NOT TRUE
  AND (bedroomcnt <= 3 OR yearbuilt < 1940 OR fips = 6059)
"""

SORT_BY_YEAR_BUILT = """
SELECT id, parcelid, yearbuilt, row_number() OVER (ORDER BY yearbuilt NULLS LAST, id) AS place
FROM properties_2017
"""

PREVIEW_COUNT_COLUMNS = """
SELECT id, bathroomcnt, bedroomcnt, fireplacecnt AS fireplace, garagecarcnt AS garage,
       poolcnt, roomcnt, unitcnt
FROM properties_2017 ORDER BY id LIMIT 5
"""

_EXCLUDED_COLUMNS = ["propertyzoningdesc", "calculatedbathnbr"]
_CANDIDATE_COLUMNS = [c for c in PROPERTY_TYPES if c not in _EXCLUDED_COLUMNS]
_CANDIDATE_COLUMN_STATUS = """SELECT '{c}' AS column_name,
    CASE WHEN NOT bool_and({c}_kept) THEN 'sparse' ELSE 'kept' END AS status,
    count({c}) AS n_present_before,
    CASE status WHEN 'kept' THEN count({c}) FILTER (survives) END AS n_present_after,
    count(*) FILTER (survives) AS n_rows_after FROM judged"""
_EXCLUDED_COLUMN_STATUS = (
    "SELECT '{c}', 'removed', count({c}), NULL, count(*) FILTER (survives) FROM judged"
)

PRUNE_SPARSE_PROPERTIES = f"""
WITH judged AS (
    SELECT *, n_filled >= round_even(0.75 * n_kept, 0) AS survives
    FROM {with_completeness("properties_2017", _CANDIDATE_COLUMNS, 0.5)}
)
{sql.for_each_column(_CANDIDATE_COLUMN_STATUS, _CANDIDATE_COLUMNS, " UNION ALL ")}
UNION ALL {sql.for_each_column(_EXCLUDED_COLUMN_STATUS, _EXCLUDED_COLUMNS, " UNION ALL ")}
"""

IQR_FILTER_PROPERTIES = f"""
SELECT id, fips, regionidzip, {", ".join(_OUTLIER_MEASURES)}
FROM properties_2017 QUALIFY NOT {sql.outlier_condition(_OUTLIER_MEASURES, 6)}
"""

IQR_MULTIPLIER_SWEEP = f"""
SELECT county, k, count(*) AS n_rows, count(*) FILTER (outside) AS n_removed,
       n_removed / n_rows AS frac_removed
FROM (
    SELECT county, k, {sql.outlier_condition(_OUTLIER_MEASURES, "k", "PARTITION BY county, k")} AS outside
    FROM (SELECT *, unnest([1.5, 3, 6]::double[]) AS k FROM {COUNTY_PROPERTIES})
) GROUP BY county, k
"""
