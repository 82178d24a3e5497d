SELECT zone_id, layer, code, CASE
    WHEN valid_from > DATE '2026-07-06' THEN 'NOT_YET'
    WHEN valid_to <= DATE '2026-07-06' THEN 'EXPIRED'
    WHEN layer = 'transit' AND descrip IS DISTINCT FROM '2026 Local Transit' THEN 'OTHER_VINTAGE'
    WHEN code IN ('A060', 'A150', 'M020') THEN 'OMITTED'
    ELSE 'SELECTED' END AS status
FROM zones SEMI JOIN active_layers USING (layer)
