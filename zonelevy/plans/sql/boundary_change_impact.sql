SELECT layer, pid, earlier.code AS old_code, later.code AS new_code,
       CASE WHEN old_code IS NULL THEN 'GAINED' WHEN new_code IS NULL THEN 'LOST' ELSE 'RECODED' END AS change,
       coalesce(n, 0) AS n_accounts
FROM last_years_winners earlier FULL JOIN dominant_zone later USING (layer, pid) LEFT JOIN account_counts USING (pid)
WHERE old_code IS DISTINCT FROM new_code
