"""DuckDB SQL equivalents of the property plot jobs."""

from segmentry.plans import common_sql as sql
from segmentry.plans.properties.acquire_sql import MEASURE_COLUMNS, WITH_SALES

_AREA = "calculatedfinishedsquarefeet"
_BINNED_COLUMNS = ["bedroomcnt", "yearbuilt", _AREA]

PROPERTY_HISTOGRAMS = sql.histogram_query(
    sql.unpivot_columns("properties_2017", MEASURE_COLUMNS), 20
)

COUNTY_HISTOGRAMS = WITH_SALES + sql.histogram_query(
    sql.unpivot_columns("county_sales", ["logerror", *_BINNED_COLUMNS], "county,"),
    10,
    "county, column_name",
)

COUNTY_ERROR_BOX_STATS = WITH_SALES + sql.box_plot_query(
    "(SELECT county, logerror AS x FROM county_errors)", "county"
)

_WITH_BINNED = f"""{WITH_SALES}, bins(column_name, lo, hi) AS (
    VALUES ('bedroomcnt', 0, 3), ('bedroomcnt', 3, 9),
           ('yearbuilt', 1940, 1960), ('yearbuilt', 1960, 1980),
           ('yearbuilt', 1980, 2000), ('yearbuilt', 2000, 2020),
           ('{_AREA}', 0, 4200), ('{_AREA}', 4200, 10000)
), binned AS (
    SELECT county, column_name, '(' || lo || ', ' || hi || ']' AS bin_label, transaction_id,
           logerror AS x
    FROM {sql.unpivot_columns("county_errors", _BINNED_COLUMNS, "county, transaction_id, logerror,")} cell
    JOIN bins USING (column_name) WHERE cell.x > lo AND cell.x <= hi
)"""

ERROR_BOX_STATS = _WITH_BINNED + sql.box_plot_query(
    "binned", "county, column_name, bin_label"
)

ERROR_BOX_STATS_BY_VALUE = f"""{WITH_SALES}, by_value AS (
    SELECT county, column_name, cell.x AS level, logerror AS x
    FROM {sql.unpivot_columns("county_errors", ["bedroomcnt", "yearbuilt"], "county, logerror,")} cell
)
{sql.box_plot_query("by_value", "county, column_name, level")}
"""

SAMPLE_ERRORS_BY_BIN = f"""{_WITH_BINNED}
SELECT * RENAME (x AS logerror), count(*) OVER strip AS n_in_bin
FROM binned WINDOW strip AS (PARTITION BY county, column_name, bin_label)
QUALIFY row_number() OVER (strip ORDER BY md5('sample:' || transaction_id), transaction_id) <= 200
"""

AREA_ERROR_GRID_BY_PERIOD = f"""{_WITH_BINNED}
SELECT *, count(*) AS n FROM (
    SELECT county, bin_label AS period,
           {sql.bin_expr(_AREA, 20, "PARTITION BY county")} AS area_bin,
           {sql.bin_expr("logerror", 20, "PARTITION BY county")} AS error_bin
    FROM county_errors JOIN binned USING (county, transaction_id)
    WHERE {_AREA} IS NOT NULL AND column_name = 'yearbuilt'
) GROUP BY ALL
"""

AREA_ERROR_GRID = f"""{WITH_SALES}
SELECT *, count(*) AS n FROM (
    SELECT county, CASE WHEN bedroomcnt <= 3 THEN '(0, 3]' ELSE '(3, 9]' END AS bedroom_bin,
           {sql.bin_expr(_AREA, 20, "PARTITION BY county")} AS area_bin,
           {sql.bin_expr("logerror", 20, "PARTITION BY county")} AS error_bin
    FROM county_errors WHERE {_AREA} IS NOT NULL AND bedroomcnt > 0 AND bedroomcnt <= 9
) GROUP BY ALL
"""

SAMPLE_ERRORS_BY_COUNTY = f"""{WITH_SALES}
SELECT county, transaction_id, logerror, count(*) OVER (PARTITION BY county) AS n_in_county
FROM county_errors
QUALIFY row_number() OVER (
    PARTITION BY county ORDER BY md5('sample:' || transaction_id), transaction_id
) <= 200
"""
