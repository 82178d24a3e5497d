WITH per_code AS (
    SELECT code, count(old_area) AS old_pids, count(new_area) AS new_pids,
           count(*) FILTER (only_old OR only_new OR frequency_differs OR area_differs) AS n_mismatches
    FROM road_codes LEFT JOIN compared_roads USING (code) GROUP BY code
)
SELECT *, if(n_mismatches = 0, 'MATCH', 'MISMATCH') AS verdict, sum(n_mismatches) OVER () = 0 AS all_match FROM per_code
