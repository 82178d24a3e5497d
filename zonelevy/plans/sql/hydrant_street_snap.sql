WITH protecting AS (
    FROM hydrants WHERE fire_flag = 'Y' AND isfinite(x) AND isfinite(y)
      AND coalesce(installed_on <= DATE '2026-07-06', true) AND coalesce(retired_on > DATE '2026-07-06', true)
),
pairs AS (
    SELECT hydrant_id, street_id,
           if(length = 0, 0, least(greatest(((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / length ^ 2, 0), 1)) AS t,
           sqrt((x1 - x + t * (x2 - x1)) ^ 2 + (y1 - y + t * (y2 - y1)) ^ 2) AS distance, t * length AS along
    FROM protecting JOIN drawn_streets
        ON x BETWEEN least(x1, x2) - 50 AND greatest(x1, x2) + 50
       AND y BETWEEN least(y1, y2) - 50 AND greatest(y1, y2) + 50
),
tied AS (FROM pairs WHERE distance <= 50 QUALIFY distance <= min(distance) OVER (PARTITION BY hydrant_id) + 0.001)
SELECT hydrant_id, street_id, if(distance < 0.001, 0, distance) AS distance, if(along < 0.001, 0, along) AS along
FROM protecting LEFT JOIN tied USING (hydrant_id)
QUALIFY row_number() OVER (PARTITION BY hydrant_id ORDER BY street_id) = 1
