-- The fabric after waiting.
-- replace parcel_edits by edits_before_fabric_day
SELECT * FROM live_parcels
