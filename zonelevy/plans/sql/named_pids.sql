-- The pids that accounts depend on, with those accounts and their number of records.
SELECT pid, string_agg(DISTINCT aan, ', ' ORDER BY aan) AS aans,
       (SELECT count(*) FROM parcels p WHERE p.pid = named.pid) AS n_records
FROM (SELECT aan, if(strategy = 'USE_PARENT', related_pid, pid) AS pid FROM account_relationships) named
GROUP BY pid
