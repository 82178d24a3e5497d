SELECT aan, pid, tax_confirm, code, area,
       CASE WHEN pid IS NULL THEN 'NO_PID' WHEN layer IS NULL THEN 'NOT_IN_OVERLAY'
            WHEN code IS NULL THEN 'NO_CODE' ELSE 'CODED' END AS finding
FROM (SELECT DISTINCT aan FROM manual_lists WHERE list_name = 'watch' AND aan IS NOT NULL)
LEFT JOIN accounts USING (aan)
LEFT JOIN (FROM overlay_all_layers WHERE layer = 'taxdes') USING (pid)
