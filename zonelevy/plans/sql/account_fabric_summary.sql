SELECT aan, count(DISTINCT pid) AS n_pids, count(DISTINCT lookup_pid) AS n_lookup_pids,
       string_agg(pid, ', ' ORDER BY pid) AS pids, string_agg(lookup_pid, ', ' ORDER BY lookup_pid) AS lookup_pids,
       bool_or(found) AS any_found
FROM looked_up_links GROUP BY aan
