SELECT l.*, m.start_date AS parent_start_date, p.pid IS NOT NULL AS parent_in_fabric,
       a.aan AS parent_aan, a.aan IS NOT NULL AS parent_has_account
FROM (SELECT DISTINCT aan, related_pid AS parent_pid, rel_name, created_on
      FROM account_relationships WHERE strategy = 'USE_PARENT') l
LEFT JOIN parcels p ON p.pid = l.parent_pid
LEFT JOIN accounts a ON a.pid = l.parent_pid
LEFT JOIN parcel_master m ON m.pid = l.parent_pid
