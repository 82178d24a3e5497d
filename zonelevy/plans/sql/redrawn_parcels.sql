-- The records that the feed creates or replaces.
SELECT object_id, pid, geom, edited_at::DATE AS edited_on FROM winning_edits WHERE op <> 'delete'
