SELECT aan, pid, rel_name, related_pid, if(related_pid IS NULL, 'OWN', 'OWN_AND_PARENT') AS what_is_missing,
       CASE WHEN rel_name LIKE '%CONDO%' THEN 'CHECK_COMMON_PARCEL' WHEN rel_name = 'INFANT PARCEL' THEN 'CHECK_PARENT'
            ELSE 'CHECK_PARCEL' END AS action
FROM looked_up_links WHERE NOT found
