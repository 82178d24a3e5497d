-- replace steps by infant_steps
SELECT pid, target AS root_pid, n AS generations
FROM (SELECT DISTINCT pid FROM steps)
LEFT JOIN (FROM fewest_steps WHERE target NOT IN (SELECT pid FROM steps)) USING (pid)
