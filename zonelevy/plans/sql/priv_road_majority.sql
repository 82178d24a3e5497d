SELECT pid, trim(aan, ' ') AS aan, code
FROM private_road_overlay_split
JOIN (SELECT pid, sum(area) AS own_area FROM measured_parcels GROUP BY pid) USING (pid)
JOIN accounts USING (pid)
WHERE area >= own_area / 2 - 0.01 AND length(pid) <= 8 AND length(trim(aan, ' ')) <= 24
