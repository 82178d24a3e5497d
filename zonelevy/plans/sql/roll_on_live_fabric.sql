-- The roll if the fabric were not frozen.
-- replace parcels by live_parcels
SELECT * FROM season_roll
