SELECT 'checked' AS metric, count(*) AS n FROM named_pids
UNION ALL SELECT 'found', count(*) FROM named_pids WHERE n_records > 0
UNION ALL SELECT 'missing', count(*) FROM named_pids WHERE n_records = 0
UNION ALL SELECT 'duplicated', count(*) FROM named_pids WHERE n_records > 1
UNION ALL SELECT 'exactly_one', count(*) FROM named_pids WHERE n_records = 1
