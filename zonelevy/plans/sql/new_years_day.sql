-- The day whose zones the next season uses.
SELECT DATE '2027-01-01' AS day
