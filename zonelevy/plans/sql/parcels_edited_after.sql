SELECT object_id, pid, edited_on, if(start_date > DATE '2026-01-22', 'CREATED', 'CHANGED') AS change,
       coalesce(n, 0) AS n_accounts
FROM parcels LEFT JOIN parcel_master USING (pid) LEFT JOIN account_counts USING (pid)
WHERE edited_on > DATE '2026-01-22'
