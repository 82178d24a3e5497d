WITH subjects AS (
    SELECT aan, pid, 'CURRENT' AS pid_type FROM accounts WHERE aan IS NOT NULL
    UNION ALL
    SELECT aan, related_pid, 'PARENT' FROM account_relationships WHERE strategy = 'USE_PARENT'
)
SELECT *, (SELECT count(*) FROM layer_taxdes t WHERE t.pid = s.pid) AS n_final_rows,
       (SELECT string_agg(DISTINCT code, ', ' ORDER BY code) FROM layer_taxdes t WHERE t.pid = s.pid) AS final_codes,
       (SELECT count(*) FROM season_roll r WHERE r.pid = s.pid) AS n_roll_rows
FROM subjects s
