SELECT list_name, pid, NULL::TEXT AS aan, code,
       if(EXISTS (FROM final_rows f WHERE f.pid = upper(trim(m.pid, ' ')) AND f.code = upper(trim(m.code, ' '))),
          'MISTYPED', 'NO_MATCH') AS problem
FROM manual_lists m ANTI JOIN final_rows USING (pid, code) WHERE list_name = 'removal'
UNION
SELECT 'exemption', NULL, aan, NULL,
       if(EXISTS (FROM accounts a WHERE trim(a.aan, ' ') = upper(trim(e.aan, ' '))), 'MISTYPED', 'NO_MATCH')
FROM exemptions e WHERE NOT EXISTS (FROM accounts a WHERE trim(a.aan, ' ') = e.aan)
