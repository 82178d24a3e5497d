-- The day of last year's run.
SELECT DATE '2025-08-11' AS day
