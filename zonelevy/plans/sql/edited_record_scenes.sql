-- One scene per edited record.
-- replace shapes by edited_shapes
SELECT id AS scene, kind, id, min(xmin) OVER same AS xmin, max(xmax) OVER same AS xmax,
       min(ymin) OVER same AS ymin, max(ymax) OVER same AS ymax
FROM valid_shapes WINDOW same AS (PARTITION BY id)
