SELECT aan, pid, start_date, rel_name, related_pid, created_on, in_fabric,
       if(related_pid IS NULL, NULL, mapped) AS parent_in_fabric, CASE
    WHEN rel_name IS NULL AND late_pid THEN 'NEW_PID'
    WHEN rel_name IS NULL AND NOT late_pid THEN 'INVESTIGATE'
    WHEN rel_name = 'CONDO UNIT PARCEL' THEN if(mapped, 'COMMON_IN_FABRIC', 'COMMON_MISSING')
    WHEN rel_name IS DISTINCT FROM 'INFANT PARCEL' OR late_link IS NULL THEN 'MANUAL_REVIEW'
    WHEN NOT late_link THEN 'SPLIT_BEFORE_RUN'
    WHEN parent_aan IS NULL THEN if(mapped, 'GAP_ACCOUNT_MOVED', 'GAP_BOTH_GONE')
    ELSE if(mapped, 'RERUN_FIXES', 'MANUAL_REVIEW') END AS cause
FROM (SELECT *, parent_in_fabric AS mapped FROM parent_context)
