SELECT r.pid AS common_pid, related_pid AS unit_pid, aan, coalesce(trim(aan, ' ') <> '', false) AS has_account
FROM relations r LEFT JOIN accounts a ON a.pid = r.related_pid WHERE rel_name = 'CONDO COMMON PARCEL'
