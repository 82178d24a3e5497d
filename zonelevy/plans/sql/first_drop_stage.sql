SELECT layer, pid, CASE
    WHEN EXISTS (FROM unremoved_rows t WHERE t.pid = k.pid AND t.layer = k.layer) THEN 'ON_ROLL'
    WHEN EXISTS (FROM final_rows t WHERE t.pid = k.pid AND t.layer = k.layer) THEN 'REMOVED'
    WHEN pid NOT IN (SELECT pid FROM parcels) THEN 'NO_POLYGON'
    WHEN pid NOT IN (SELECT pid FROM measured_parcels WHERE is_valid) THEN 'INVALID_SHAPE'
    WHEN NOT EXISTS (FROM overlay_all_layers t WHERE t.pid = k.pid AND t.layer = k.layer AND code IS NOT NULL)
        THEN 'NO_ZONE'
    WHEN NOT EXISTS (FROM assignments t WHERE t.pid = k.pid AND t.layer = k.layer) THEN 'NOT_ASSIGNED'
    WHEN pid NOT IN (SELECT pid FROM accounts) THEN 'NO_ACCOUNT_ROW'
    WHEN pid NOT IN (SELECT pid FROM account_counts) THEN 'BLANK_ACCOUNT'
    ELSE 'FILTERED' END AS outcome
FROM (SELECT pid, unnest((SELECT list(layer) FROM active_layers)) AS layer FROM known_pids) k
