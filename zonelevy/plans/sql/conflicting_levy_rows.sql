SELECT layer, pid, aan, count(*) AS n_rows, string_agg(DISTINCT code, ', ' ORDER BY code) AS codes,
       if(count(DISTINCT code) = 1, 'DUPLICATE', 'CONFLICT') AS problem
FROM final_rows WHERE layer <> 'priv_road' GROUP BY layer, pid, aan HAVING count(*) > 1
