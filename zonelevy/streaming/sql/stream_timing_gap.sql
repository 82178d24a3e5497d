WITH linked AS (
    SELECT pid, min(edited_at) AS linked_at FROM account_edits ANTI JOIN parcels USING (pid)
    WHERE op <> 'delete' AND trim(aan, ' ') <> '' GROUP BY pid
),
drawn AS (SELECT pid, min(edited_at) AS drawn_at FROM parcel_edits WHERE op <> 'delete' GROUP BY pid)
SELECT *, CASE WHEN drawn_at > linked_at + INTERVAL 1440 HOUR THEN 'CLOSED_LATE' WHEN drawn_at > linked_at THEN 'CLOSED'
               WHEN drawn_at IS NOT NULL THEN 'NO_GAP' ELSE 'WAITING' END AS status
FROM linked LEFT JOIN drawn USING (pid)
