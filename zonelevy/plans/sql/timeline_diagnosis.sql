SELECT * EXCLUDE (late_pid, late_link), CASE
    WHEN rel_name IS NULL THEN if(late_pid, 'NEW_PID', 'CHECK_BOUNDARY')
    WHEN rel_name = 'CONDO UNIT PARCEL' THEN if(parent_in_fabric, 'COMMON_IN_FABRIC', 'COMMON_MISSING')
    WHEN rel_name <> 'INFANT PARCEL' THEN 'OTHER_RELATION'
    WHEN late_pid IS NOT TRUE OR late_link IS NULL THEN 'PREDATES_RUN'
    WHEN NOT late_link THEN if(parent_aan IS NULL, 'ACCOUNT_MOVED', 'ACCOUNT_ON_PARENT')
    WHEN parent_in_fabric THEN 'SPLIT_PARENT_IN_FABRIC'
    ELSE if(parent_aan IS NULL, 'SPLIT_PARENT_GONE', 'SPLIT_PARENT_HAS_ACCOUNT') END AS diagnosis
FROM parent_context
