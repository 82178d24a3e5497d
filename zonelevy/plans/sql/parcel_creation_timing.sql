SELECT aan, pid, start_date, coalesce(start_date > DATE '2025-08-11', false) AS after_first_run,
       coalesce(start_date > DATE '2026-01-22', false) AS after_second_run
FROM accounts LEFT JOIN parcel_master USING (pid) WHERE aan IS NOT NULL
