-- The private-road codes that are billed.
SELECT printf('R%03d', n) AS code FROM range(0, 211, 10) AS numbers(n)
