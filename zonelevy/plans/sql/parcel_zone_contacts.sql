SELECT object_id, zone_id, p.pid, code,
       CASE WHEN shared >= 0.01 THEN 'OVERLAPS' WHEN zone_id IS NOT NULL THEN 'TOUCHES' ELSE 'NONE' END AS contact,
       if(shared >= 0.01, shared, 0) AS overlap_area
FROM measured_parcels p LEFT JOIN (FROM all_contacts WHERE layer = 'taxdes') USING (object_id)
WHERE is_valid
