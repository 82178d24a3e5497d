SELECT pid, core.area AS core_area, coalesce(sum(o.area) FILTER (o.code IS NULL), 0) AS undesignated_area,
       coalesce(sum(o.area) FILTER (o.code IS NOT NULL), 0) AS designated_area, coalesce(n, 0) AS n_accounts
FROM (FROM dominant_zone WHERE layer = 'stormwater') core
ANTI JOIN (FROM dominant_zone WHERE layer = 'taxdes') USING (pid)
LEFT JOIN (FROM overlay_all_layers WHERE layer = 'taxdes') o USING (pid)
LEFT JOIN account_counts USING (pid)
GROUP BY pid, core.area, n
