-- Each account link per relation, record of either parcel and account of the related one.
SELECT l.* EXCLUDE (parent_start_date), own.pid IS NOT NULL AS in_fabric, parent.pid IS NOT NULL AS parent_in_fabric,
       a.aan AS parent_aan, start_date > DATE '2025-08-11' AS late_pid, created_on > DATE '2025-08-11' AS late_link
FROM parcel_lineage l
LEFT JOIN parcels own ON own.pid = l.pid
LEFT JOIN parcels parent ON parent.pid = l.related_pid
LEFT JOIN accounts a ON a.pid = l.related_pid
