-- The final tables if only the zones were next year's.
-- replace zone_day by new_years_day
SELECT * FROM final_rows
