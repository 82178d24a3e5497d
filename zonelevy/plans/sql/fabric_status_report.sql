SELECT aan, l.pid, rel_name, related_pid, lookup_pid,
       CASE WHEN rel_name LIKE '%CONDO%' THEN 'CONDO' WHEN rel_name = 'INFANT PARCEL' THEN 'INFANT'
            WHEN rel_name IS NULL THEN 'REGULAR' ELSE 'OTHER' END AS kind,
       area,
       CASE WHEN related_pid IS NULL THEN if(found, 'DIRECT', 'MISSING') WHEN NOT found THEN 'MISSING_BOTH'
            WHEN related_pid = lookup_pid THEN 'VIA_PARENT' ELSE 'VIA_SELF' END AS status
FROM looked_up_links l LEFT JOIN measured_parcels USING (object_id)
