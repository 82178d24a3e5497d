SELECT aan, count(DISTINCT pid) AS n_pids,
       max(CASE WHEN rel_name LIKE '%CONDO%' THEN 'Condo' WHEN rel_name = 'INFANT PARCEL' THEN 'Infant'
                ELSE 'Regular' END) AS kind,
       count(*) FILTER (found) AS n_found, count(*) FILTER (NOT found) AS n_missing,
       CASE WHEN bool_and(found) THEN 'ALL' WHEN bool_or(found) THEN 'PARTIAL' ELSE 'NONE' END AS status,
       floor(1000 * count(*) FILTER (found) / count(*) + 0.5) / 10 AS percent_found
FROM looked_up_links GROUP BY aan
