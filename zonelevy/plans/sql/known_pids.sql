-- The pids of the fabric and of the account links.
SELECT pid FROM parcels UNION SELECT pid FROM accounts
