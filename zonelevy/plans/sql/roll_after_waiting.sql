-- The links of the snapshot day, billed on the later fabric.
-- replace parcels by caught_up_parcels
SELECT * FROM season_roll
