SELECT aan, l.pid, own.start_date, rel_name, related_pid, created_on, parent.start_date AS parent_start_date
FROM account_relationships l
LEFT JOIN parcel_master own ON own.pid = l.pid
LEFT JOIN parcel_master parent ON parent.pid = l.related_pid
