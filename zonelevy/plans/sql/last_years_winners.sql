-- The dominant codes under last year's zones.
-- replace zone_day by last_years_run_day
SELECT * FROM dominant_zone
