-- The levies that reach condo units through a common parcel, before exemptions.
SELECT layer, r.pid AS common_pid, a.pid AS unit_pid, trim(aan, ' ') AS aan, code
FROM dominant_zone JOIN relations r USING (pid) JOIN accounts a ON a.pid = r.related_pid
WHERE rel_name = 'CONDO COMMON PARCEL' AND trim(aan, ' ') <> ''
