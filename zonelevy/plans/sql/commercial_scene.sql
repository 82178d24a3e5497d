-- One scene of all the zones that give a commercial code.
SELECT 0 AS scene, 'zone' AS kind, zone_id AS id, xmin, xmax, min(ymin) OVER () AS ymin, ymax, CASE
    WHEN layer = 'business_park' AND descrip = 'Business Park' THEN 'M100'
    WHEN layer = 'business_park' AND descrip = 'Industrial Park' THEN 'M110'
    WHEN layer = 'downtown' THEN 'M120'
    WHEN layer = 'taxdes' AND code IN ('M010', 'M020') THEN 'M130'
    WHEN layer = 'taxdes' AND code = 'M030' THEN 'M140' END AS gives
FROM zones_in_force WHERE is_valid AND gives IS NOT NULL
