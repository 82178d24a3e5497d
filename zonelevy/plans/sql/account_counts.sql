-- The number of distinct accounts of each pid that has any.
SELECT pid, count(DISTINCT trim(aan, ' ')) AS n FROM accounts WHERE trim(aan, ' ') <> '' GROUP BY pid
