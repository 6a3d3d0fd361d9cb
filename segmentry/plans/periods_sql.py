"""DuckDB reference queries for the two-period study jobs."""

from segmentry.plans import common_sql as sql

WITH_READINGS = """
WITH lines AS (
    SELECT line_id, file_name,
           CASE WHEN suffix(line_text, chr(13)) THEN line_text[:-2] ELSE line_text END AS line,
           string_split(line, ',') AS fields,
           CASE WHEN regexp_full_match(fields[1], '-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(fields[1] AS double) END AS number,
           CASE WHEN len(fields) != 3 THEN 'field_count'
                WHEN fields[1] IN ('', 'NA') OR isfinite(number) THEN 'ok'
                ELSE 'bad_number' END AS status
    FROM period_csv
), readings AS (
    SELECT line_id, file_name, status,
           CASE status WHEN 'ok' THEN number END AS x,
           CASE status WHEN 'ok' THEN nullif(fields[2], '') END AS period,
           CASE status WHEN 'ok' THEN nullif(fields[3], '') END AS group_name
    FROM lines WHERE line NOT IN ('', 'x,time,group')
)"""

READ_PERIOD_FILES = f"""{WITH_READINGS}
SELECT line_id, file_name, status, x,
       CASE period WHEN 'one' THEN '1' WHEN 'two' THEN '2' ELSE period END AS period_label,
       group_name
FROM readings
"""

PERIOD_GROUP_COUNTS = f"""{WITH_READINGS}
SELECT group_name, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, group_name NULLS LAST) AS place
FROM readings WHERE x IS NOT NULL GROUP BY group_name
"""

PERIOD_SUMMARY = WITH_READINGS + " UNION ALL ".join(
    f" SELECT '{segment}' AS segment, count(x) AS n, {sql.STATISTICS} FROM readings WHERE {predicate}"
    for segment, predicate in [
        ("all", "true"),
        ("period_1", "period = 'one'"),
        ("period_2", "period = 'two'"),
        ("group_a", "group_name = 'a'"),
        ("group_b", "group_name = 'b'"),
    ]
)
