-- The zones of all layers that are in force, with the measures of those that are valid.
SELECT z.*, v.id IS NOT NULL AS is_valid, v.* EXCLUDE (kind, id)
FROM zones z LEFT JOIN valid_shapes v ON v.kind = 'zone' AND v.id = z.zone_id
WHERE coalesce(valid_from <= (FROM zone_day), true) AND coalesce((FROM zone_day) < valid_to, true)
  AND (layer <> 'transit' OR descrip = year((FROM zone_day)) || ' Local Transit')
