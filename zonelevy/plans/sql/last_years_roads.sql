-- The private-road summary under last year's zones.
-- replace zone_day by last_years_run_day
SELECT * FROM private_road_overlay_split
