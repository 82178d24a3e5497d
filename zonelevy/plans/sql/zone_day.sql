-- The day on which zones must be in force.
SELECT DATE '2026-07-06' AS day
