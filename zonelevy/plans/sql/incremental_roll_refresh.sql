SELECT pid, aan, code, coalesce(earlier.n, 0) AS old_rows, coalesce(later.n, 0) AS new_rows
FROM (SELECT pid, aan, code, count(*) AS n FROM season_roll GROUP BY ALL) earlier
FULL JOIN (SELECT pid, aan, code, count(*) AS n FROM roll_after_edits GROUP BY ALL) later USING (pid, aan, code)
WHERE old_rows <> new_rows
