-- The old and the new shape of each edited record.
SELECT 'old' AS kind, object_id AS id, pid, geom FROM parcels SEMI JOIN winning_edits USING (object_id)
UNION ALL
SELECT 'new', object_id, pid, geom FROM redrawn_parcels
