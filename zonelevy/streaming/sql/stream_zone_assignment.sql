-- replace parcels by redrawn_records_alone
SELECT object_id, layer, edit_id, w.pid, code, area
FROM dominant_zone d JOIN winning_edits w ON d.pid = w.object_id::TEXT
