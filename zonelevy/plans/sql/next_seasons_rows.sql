-- The final tables after both feeds, under next year's zones.
-- replace parcels by live_parcels
-- replace accounts by merge_account_edits
-- replace zone_day by new_years_day
SELECT * FROM final_rows
