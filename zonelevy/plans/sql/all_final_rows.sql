-- The final tables of all layers, the retired one included.
WITH billed AS (
    SELECT layer, pid, trim(aan, ' ') AS aan, code FROM all_winners JOIN accounts USING (pid)
    UNION ALL
    SELECT layer, a.pid, trim(aan, ' '), code
    FROM all_winners JOIN relations r USING (pid) JOIN accounts a ON a.pid = r.related_pid
    WHERE rel_name = 'CONDO COMMON PARCEL'
    UNION ALL
    SELECT 'priv_road', pid, trim(aan, ' '), code FROM private_road_overlay_split JOIN accounts USING (pid)
)
SELECT * FROM billed b
WHERE (aan <> '' OR layer = 'priv_road') AND length(pid) <= 8 AND length(aan) <= 24 AND length(code) <= 4
  AND NOT (layer = 'fire' AND EXISTS (FROM exemptions e WHERE e.aan = b.aan))
