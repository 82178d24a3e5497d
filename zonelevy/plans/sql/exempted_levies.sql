WITH owed AS (
    SELECT layer, pid, trim(aan, ' ') AS aan, code FROM dominant_zone JOIN accounts USING (pid)
    UNION ALL
    SELECT layer, unit_pid, aan, code FROM unit_levies
)
SELECT * FROM owed SEMI JOIN exemptions USING (aan)
ANTI JOIN (FROM manual_lists WHERE list_name = 'removal') USING (pid, code)
WHERE layer = 'fire' AND aan <> '' AND length(pid) <= 8 AND length(aan) <= 24 AND length(code) <= 4
