-- The latest usable edit of each record.
SELECT * FROM decoded_edits WHERE op = 'delete' OR status = 'OK'
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY edited_at DESC, edit_id DESC) = 1
