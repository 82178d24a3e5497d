WITH missed AS (SELECT pid FROM accounts WHERE tax_confirm = 'T' EXCEPT SELECT pid FROM season_roll)
SELECT DISTINCT pid, aan, code, if(code IS NULL, 'REVIEW', 'ASSIGN') AS action
FROM missed LEFT JOIN roll_on_live_fabric USING (pid)
