WITH links AS (SELECT DISTINCT pid, trim(aan, ' ') AS aan FROM accounts WHERE trim(aan, ' ') <> ''),
watched AS (SELECT DISTINCT trim(aan, ' ') AS aan FROM manual_lists WHERE list_name = 'watch'),
traced AS (SELECT DISTINCT pid FROM manual_lists WHERE list_name = 'trace'),
asked AS (
    SELECT 'AAN' AS kind, aan AS request, pid, aan FROM watched LEFT JOIN links USING (aan)
    UNION ALL
    SELECT 'PID', pid, pid, aan FROM traced LEFT JOIN links USING (pid)
)
SELECT *,
       (SELECT count(*) FROM parcels p WHERE p.pid = asked.pid) AS n_records,
       (SELECT string_agg(DISTINCT code, ', ' ORDER BY code) FROM assignments a WHERE a.pid = asked.pid) AS own_codes,
       (SELECT string_agg(DISTINCT code, ', ' ORDER BY code) FROM dominant_zone JOIN relations USING (pid)
        WHERE rel_name = 'CONDO COMMON PARCEL' AND related_pid = asked.pid) AS inherited_codes,
       (SELECT string_agg(DISTINCT code, ', ' ORDER BY code) FROM season_roll r
        WHERE r.pid = asked.pid AND r.aan = asked.aan) AS billed_codes
FROM asked WHERE trim(request, ' ') <> ''
