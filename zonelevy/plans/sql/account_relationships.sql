SELECT aan, pid, tax_confirm, related_pid, rel_name, created_on,
       CASE rel_name WHEN 'CONDO UNIT PARCEL' THEN 'USE_PARENT' WHEN 'INFANT PARCEL' THEN 'USE_PARENT'
                     WHEN 'CONDO COMMON PARCEL' THEN 'IS_PARENT' ELSE 'USE_SELF' END AS strategy
FROM accounts LEFT JOIN relations USING (pid) WHERE aan IS NOT NULL
