WITH levies AS (
    SELECT pid, aan, code, coalesce(waited.n, 0) AS waited_rows, coalesce(plain.n, 0) AS plain_rows
    FROM (SELECT pid, aan, code, count(*) AS n FROM roll_after_waiting GROUP BY ALL) waited
    FULL JOIN (SELECT pid, aan, code, count(*) AS n FROM season_roll GROUP BY ALL) plain USING (pid, aan, code)
)
SELECT *, CASE WHEN max(plain_rows) OVER account = 0 THEN 'RECOVERED'
               WHEN max(waited_rows) OVER account = 0 THEN 'LOST' ELSE 'KEPT' END AS account_change
FROM levies WINDOW account AS (PARTITION BY aan, code)
