SELECT point_id, layer, zone_id, aan, code, zone_id IS NOT NULL AS inside
FROM (SELECT *, unnest((SELECT list(layer) FROM active_layers)) AS layer FROM account_points)
LEFT JOIN point_hits USING (point_id, layer)
WHERE isfinite(x) AND isfinite(y)
