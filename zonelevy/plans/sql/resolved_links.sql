-- Each account link per relation and record of the related parcel, with the pid to look up.
SELECT l.*, if(strategy = 'USE_PARENT' AND p.pid IS NOT NULL, related_pid, l.pid) AS lookup_pid
FROM account_relationships l LEFT JOIN parcels p ON p.pid = l.related_pid
