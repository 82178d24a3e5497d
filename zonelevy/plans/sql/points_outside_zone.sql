WITH placed AS (
    SELECT DISTINCT layer, point_id, aan, zone_id IS NOT NULL AS inside
    FROM export_qc_tables LEFT JOIN point_hits USING (point_id, layer) WHERE isfinite(x) AND isfinite(y)
),
owners AS (
    SELECT DISTINCT layer, trim(aan, ' ') AS aan, true AS owns
    FROM overlay_all_layers JOIN accounts USING (pid) WHERE code IS NOT NULL
)
SELECT layer, point_id, aan,
       CASE WHEN has_point THEN 'OTHER_POINT_INSIDE' WHEN owns THEN 'OWNS_PARCEL_INSIDE' ELSE 'UNEXPLAINED' END
           AS verdict
FROM (SELECT *, bool_or(inside) OVER (PARTITION BY layer, aan) AS has_point FROM placed)
LEFT JOIN owners USING (layer, aan)
WHERE NOT inside
