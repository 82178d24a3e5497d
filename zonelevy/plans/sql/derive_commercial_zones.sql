-- A code's ground is the union of its zones and all stronger ones, less the union of the stronger ones.
-- replace scenes by commercial_scene
WITH codes AS (SELECT unnest(['M100', 'M110', 'M120', 'M130', 'M140']) AS code),
chords AS (
    SELECT code, width, low, high, max(high) OVER below AS reached
    FROM codes LEFT JOIN (FROM scene_chords JOIN scenes USING (scene, kind, id)) ON gives <= code
    WINDOW below AS (PARTITION BY code, x ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
unions AS (
    SELECT code, coalesce(sum(width * greatest(high - greatest(low, reached), 0)), 0) AS total FROM chords GROUP BY code
)
SELECT code, if(own < 1, 0, own) AS area
FROM (SELECT code, total - lag(total, 1, 0) OVER (ORDER BY code) AS own FROM unions)
