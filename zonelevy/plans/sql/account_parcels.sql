SELECT aan, pid, tax_confirm, (SELECT count(*) FROM parcels p WHERE p.pid = a.pid) AS n_records
FROM accounts a WHERE aan IS NOT NULL
