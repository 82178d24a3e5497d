-- The fabric after the feed.
SELECT * FROM parcels ANTI JOIN winning_edits USING (object_id)
UNION ALL
SELECT * FROM redrawn_parcels
