WITH designated AS (FROM overlay_all_layers WHERE layer = 'taxdes')
SELECT l.*, parent.pid IS NOT NULL AS parent_in_overlay, parent.code AS parent_code,
       infant.pid IS NOT NULL AS infant_in_overlay, infant.code AS infant_code, a.aan AS parent_aan,
       if(parent_in_overlay, if(a.aan IS NULL, 'JOIN_GAP', 'SHOULD_MATCH'),
          if(infant_in_overlay, 'INFANT_ONLY', 'NEITHER')) AS diagnosis
FROM (SELECT DISTINCT aan, pid, related_pid AS parent_pid FROM account_relationships WHERE rel_name = 'INFANT PARCEL') l
LEFT JOIN designated parent ON parent.pid = l.parent_pid
LEFT JOIN designated infant ON infant.pid = l.pid
LEFT JOIN accounts a ON a.pid = l.parent_pid
