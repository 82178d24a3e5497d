-- The fragments summed per layer, pid and code.
SELECT layer, pid, if(trim(code, ' ') <> '', code, NULL) AS code, count(*) AS frequency, sum(area) AS area
FROM all_fragments GROUP BY ALL
