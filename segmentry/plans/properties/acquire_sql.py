"""DuckDB reference queries for the acquisition jobs."""

from segmentry.plans import common_sql as sql
from segmentry.sources.tables import SCHEMAS

COUNTY = """CASE fips
    WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END"""
COUNTY_PROPERTIES = (
    f"(SELECT *, {COUNTY} AS county FROM properties_2017 WHERE county IS NOT NULL)"
)

_DEDICATED_LOOKUPS = ["airconditioning", "heatingorsystem", "propertylanduse"]
_SHARED_LOOKUPS = ["architecturalstyle", "buildingclass", "story", "typeconstruction"]
_DEDICATED_JOIN_TEMPLATE = "LEFT JOIN {c}type USING ({c}typeid)"
_SHARED_JOIN_TEMPLATE = """LEFT JOIN (
    SELECT typeid AS {c}typeid, typedesc AS {c}desc FROM structure_codes WHERE codelist = '{c}'
) USING ({c}typeid)"""

PROPERTY_TYPES = sql.parse_schema_types(SCHEMAS["properties_2017"])
MEASURE_COLUMNS = [
    c
    for c, dtype in PROPERTY_TYPES.items()
    if dtype != "string" and c not in ("id", "parcelid")
]
SNAPSHOT_TYPES = {
    **sql.parse_schema_types(
        "transaction_id bigint, tdate date, logerror double, property_id bigint"
    ),
    **{c: dtype for c, dtype in PROPERTY_TYPES.items() if c != "id"},
    **{f"{name}desc": "string" for name in _DEDICATED_LOOKUPS + _SHARED_LOOKUPS},
}


def join_descriptions_query(table: str) -> str:
    """Build a query that left joins the lookup descriptions onto a sales table."""
    return f"""
    SELECT {table}.*, {sql.for_each_column("{c}desc", sorted(_DEDICATED_LOOKUPS + _SHARED_LOOKUPS))} FROM {table}
    {sql.for_each_column(_DEDICATED_JOIN_TEMPLATE, _DEDICATED_LOOKUPS, " ")} {sql.for_each_column(_SHARED_JOIN_TEMPLATE, _SHARED_LOOKUPS, " ")}
    """


WITH_SALES = f"""
WITH transactions AS (
    SELECT DISTINCT parcelid, id AS transaction_id, transactiondate AS tdate, logerror
    FROM predictions_2017 WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
), sales_of_any_year AS (
    SELECT * RENAME (id AS property_id)
    FROM (FROM transactions QUALIFY tdate = max(tdate) OVER (PARTITION BY parcelid))
    JOIN properties_2017 USING (parcelid)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), sales AS (
    FROM sales_of_any_year WHERE year(tdate) = 2017
), county_sales AS (
    SELECT *, {COUNTY} AS county FROM sales WHERE county IS NOT NULL
), county_errors AS (
    FROM county_sales WHERE logerror IS NOT NULL
), snapshot AS ({join_descriptions_query("sales")})"""

ACQUIRE_PROPERTY_SNAPSHOT = f"{WITH_SALES} FROM snapshot"

EXPORT_SNAPSHOT_CSV = ACQUIRE_PROPERTY_SNAPSHOT

CACHED_PROPERTY_SNAPSHOT = f"""{WITH_SALES}
SELECT transaction_id, parcelid, tdate, logerror, fips, latitude, longitude, propertyzoningdesc
FROM sales_of_any_year
"""

EXPORT_BY_COUNTY = f"""
SELECT county, id, parcelid, fips, regionidzip, propertycountylandusecode FROM {COUNTY_PROPERTIES}
"""

LATEST_SALE_DATES = f"""{WITH_SALES}
SELECT parcelid, max(tdate) AS tdate FROM transactions GROUP BY parcelid
"""

LATEST_TRANSACTION_PER_PARCEL = f"""{WITH_SALES}
SELECT *, count(*) OVER (PARTITION BY parcelid) AS n_transactions,
       count(*) OVER (PARTITION BY parcelid, tdate) AS n_on_latest_date
FROM transactions
QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY tdate DESC, transaction_id DESC) = 1
"""

REPEATED_TRANSACTIONS = (
    "FROM predictions_2017 EXCEPT ALL SELECT DISTINCT * FROM predictions_2017"
)

LISTED_UNSOLD_PROPERTIES = """
SELECT id, parcelid, fips, regionidzip, taxvaluedollarcnt
FROM properties_2017
SEMI JOIN unique_properties USING (parcelid) ANTI JOIN predictions_2017 USING (parcelid)
"""

AUDIT_SNAPSHOT_LOSSES = """
SELECT t.id AS transaction_id, parcelid, tdate, n_deliveries, CASE
    WHEN parcelid IS NULL THEN 'no_parcel'
    WHEN tdate IS NULL THEN 'no_date'
    WHEN tdate < max(tdate) OVER (PARTITION BY parcelid) THEN 'superseded'
    WHEN year(tdate) != 2017 THEN 'outside_2017'
    WHEN p.id IS NULL THEN 'no_property'
    WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
    ELSE 'kept' END AS outcome
FROM (
    SELECT id, parcelid, transactiondate AS tdate, count(*) AS n_deliveries
    FROM predictions_2017 GROUP BY ALL
) t LEFT JOIN properties_2017 p USING (parcelid)
"""
