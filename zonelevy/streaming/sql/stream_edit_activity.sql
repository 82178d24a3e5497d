SELECT edited_at::DATE AS edit_day, op, count(*) AS n_edits, count(DISTINCT pid) AS n_pids,
       count(*) FILTER (received_at > edited_at + INTERVAL 24 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM parcel_edits) GROUP BY ALL
