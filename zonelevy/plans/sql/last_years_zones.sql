-- The zones in force at last year's run.
-- replace zone_day by last_years_run_day
SELECT * FROM zones_in_force
