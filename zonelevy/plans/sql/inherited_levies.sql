SELECT * FROM unit_levies u
WHERE NOT (layer = 'fire' AND EXISTS (FROM exemptions e WHERE e.aan = u.aan))
  AND NOT EXISTS (FROM manual_lists m WHERE list_name = 'removal' AND m.pid = u.unit_pid AND m.code = u.code)
  AND length(unit_pid) <= 8 AND length(aan) <= 24 AND length(code) <= 4
