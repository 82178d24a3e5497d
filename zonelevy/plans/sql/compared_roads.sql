-- Every road code and pid of either year, with both years' figures.
SELECT code, pid, o.frequency AS old_frequency, n.frequency AS new_frequency, o.area AS old_area, n.area AS new_area,
       n.area IS NULL AS only_old, o.area IS NULL AS only_new,
       coalesce(o.frequency <> n.frequency, false) AS frequency_differs,
       coalesce(abs(o.area - n.area) > 1, false) AS area_differs
FROM last_years_roads o FULL JOIN private_road_overlay_split n USING (code, pid)
