-- The final tables if only the parcel feed were applied.
-- replace parcels by live_parcels
SELECT * FROM final_rows
