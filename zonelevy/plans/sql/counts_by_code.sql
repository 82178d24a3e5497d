SELECT code, count(DISTINCT aan) FILTER (aan <> '') AS n_accounts, count(DISTINCT pid) AS n_pids, count(*) AS n_rows
FROM season_roll GROUP BY code
