WITH checked AS (FROM zones_in_force SEMI JOIN active_layers USING (layer))
SELECT 'NOT_IN_FABRIC' AS check_name, pid AS subject FROM accounts ANTI JOIN parcels USING (pid)
UNION SELECT 'INVALID_PARCEL', object_id::TEXT FROM measured_parcels WHERE NOT is_valid
UNION SELECT 'NO_ACCOUNT', pid FROM parcels ANTI JOIN (FROM accounts WHERE aan IS NOT NULL) USING (pid)
UNION SELECT 'NO_ZONE', pid
      FROM measured_parcels ANTI JOIN (FROM identity_overlay WHERE zone_id IS NOT NULL) USING (pid) WHERE is_valid
UNION SELECT 'ZONE_WITHOUT_CODE', zone_id::TEXT FROM checked WHERE coalesce(trim(code, ' '), '') = ''
UNION SELECT 'INVALID_ZONE', zone_id::TEXT FROM checked WHERE NOT is_valid
UNION SELECT 'UNIT_WITHOUT_ACCOUNT', related_pid FROM relations r ANTI JOIN accounts a ON a.pid = r.related_pid
      WHERE rel_name = 'CONDO COMMON PARCEL'
UNION SELECT 'EMPTY_LAYER', layer FROM active_layers ANTI JOIN (FROM checked WHERE is_valid) USING (layer)
