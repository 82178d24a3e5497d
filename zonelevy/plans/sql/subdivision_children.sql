SELECT r.related_pid AS parent_pid, parent.start_date AS parent_start_date, r.pid AS child_pid, r.created_on,
       child.start_date AS child_start_date, a.aan AS child_aan, p.pid IS NOT NULL AS child_in_fabric
FROM relations r
LEFT JOIN accounts a ON a.pid = r.pid
LEFT JOIN parcels p ON p.pid = r.pid
LEFT JOIN parcel_master parent ON parent.pid = r.related_pid
LEFT JOIN parcel_master child ON child.pid = r.pid
WHERE r.rel_name = 'INFANT PARCEL'
  AND r.related_pid IN (SELECT related_pid FROM account_relationships WHERE rel_name = 'INFANT PARCEL')
