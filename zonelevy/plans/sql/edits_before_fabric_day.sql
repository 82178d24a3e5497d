-- The parcel edits that a season sees if it waits two months.
SELECT * FROM parcel_edits WHERE received_at::DATE < DATE '2026-09-06'
