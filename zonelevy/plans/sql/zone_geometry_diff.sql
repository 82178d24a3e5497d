-- replace scenes by code_scenes
WITH steps AS (
    SELECT scene, x, width, in_old, in_new, unnest([low, high]) AS y, unnest([1, -1]) AS step
    FROM scene_chords JOIN scenes USING (scene, id)
),
strips AS (
    SELECT scene, width * (lead(y) OVER upwards - y) AS area,
           sum(step * in_old::INT) OVER upwards > 0 AS was, sum(step * in_new::INT) OVER upwards > 0 AS now
    FROM steps WINDOW upwards AS (PARTITION BY scene, x ORDER BY y)
),
totals AS (
    SELECT scene, sum(area * was::INT) AS old_area, sum(area * now::INT) AS new_area,
           sum(area * (now AND NOT was)::INT) AS gained_area, sum(area * (was AND NOT now)::INT) AS lost_area
    FROM strips GROUP BY scene
)
SELECT scene[1] AS layer, scene[2] AS code,
       if(old_area < 1, 0, old_area) AS old_area, if(new_area < 1, 0, new_area) AS new_area,
       if(gained_area < 1, 0, gained_area) AS gained_area, if(lost_area < 1, 0, lost_area) AS lost_area
FROM totals
