SELECT layer, pid, a.code, a.area, b.code AS rival_code, b.area AS rival_area, 'NEAR_TIE' AS reason
FROM rank_overlaps a JOIN rank_overlaps b USING (layer, pid)
WHERE layer <> 'priv_road' AND a.area_rank = 1 AND b.area_rank = 2 AND abs(a.area - b.area) <= 1
UNION ALL
SELECT 'priv_road', pid, code, area, NULL, NULL, 'SLIVER' FROM private_road_overlay_split WHERE area <= 1
