-- Per zone, the records that lie wholly inside it and those that meet it at all, which bound any fair preview.
WITH met AS (
    SELECT zone_id, area, NOT rings_meet AND shared > area - 1e-6 AS inside
    FROM all_contacts JOIN measured_parcels USING (object_id)
)
SELECT zone_id, count(*) FILTER (inside) AS certain_records, count(inside) AS possible_records,
       coalesce(sum(met.area) FILTER (inside), 0) AS certain_area, coalesce(sum(met.area), 0) AS possible_area
FROM zones_in_force SEMI JOIN active_layers USING (layer) LEFT JOIN met USING (zone_id)
WHERE is_valid GROUP BY zone_id
