-- A full rerun after both feeds.
-- replace parcels by live_parcels
-- replace accounts by merge_account_edits
SELECT * FROM season_roll
