-- The streets with four finite coordinates.
SELECT *, sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS length
FROM streets WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
