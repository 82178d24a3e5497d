WITH entries AS (SELECT DISTINCT pid, trim(aan, ' ') AS aan, code FROM manual_lists WHERE list_name = 'addition')
SELECT *, CASE
    WHEN (trim(pid, ' ') <> '' AND aan <> '' AND trim(code, ' ') <> ''
          AND length(pid) <= 8 AND length(aan) <= 24 AND length(code) <= 4) IS NOT TRUE THEN 'REJECTED'
    WHEN EXISTS (FROM season_roll r WHERE r.pid = e.pid AND r.aan = e.aan AND r.code = e.code) THEN 'PRESENT'
    ELSE 'ADDED' END AS outcome
FROM entries e
