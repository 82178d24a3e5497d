WITH downwards AS (
    SELECT pid AS common_pid, related_pid AS unit_pid, count(*) AS n
    FROM relations WHERE rel_name = 'CONDO COMMON PARCEL' GROUP BY ALL
),
upwards AS (
    SELECT related_pid AS common_pid, pid AS unit_pid, count(*) AS n
    FROM relations WHERE rel_name = 'CONDO UNIT PARCEL' GROUP BY ALL
),
links AS (
    SELECT common_pid, unit_pid, coalesce(d.n, 0) AS n_from_common, coalesce(u.n, 0) AS n_from_unit
    FROM downwards d FULL JOIN upwards u USING (common_pid, unit_pid)
)
SELECT *, 'NOT_LISTED_BY_COMMON' AS problem FROM links WHERE n_from_common = 0
UNION ALL SELECT *, 'LISTED_TWICE' FROM links WHERE n_from_common > 1
UNION ALL SELECT *, 'NOT_LISTED_BY_UNIT' FROM links WHERE n_from_unit = 0
UNION ALL SELECT *, 'LISTED_TWICE_BY_UNIT' FROM links WHERE n_from_unit > 1
UNION ALL SELECT *, 'SEVERAL_COMMON_PARCELS' FROM links QUALIFY count(*) OVER (PARTITION BY unit_pid) > 1
