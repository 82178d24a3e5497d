-- Each resolved link per record of the pid to look up.
SELECT l.*, p.object_id, p.pid IS NOT NULL AS found FROM resolved_links l LEFT JOIN parcels p ON p.pid = l.lookup_pid
